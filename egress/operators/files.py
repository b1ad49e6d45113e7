"""File releases: listings, manifests, diffs and promotion plans.

A file store is read as a listing with one row per file: ``path``,
``modified_at`` and ``content`` (the bytes), the shape Spark's ``binaryFile``
source returns for a folder. Each file is hashed once, on the executor that
reads it; joins and comparisons then move only digests and sizes, never
file contents.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.functions.paths import RELEASE, RELEASE_FILE, parse_release_paths

DIGEST_BITS = 512


def with_digest(files: DataFrame, bits: int = DIGEST_BITS) -> DataFrame:
    """Add ``hash_value`` (lower-case hex SHA-2) and ``total_bytes``; drop the bytes."""
    return files.withColumns(
        {"hash_value": F.sha2(F.col("content"), bits), "total_bytes": F.length("content").cast("bigint")}
    ).drop("content")


def release_files(listing: DataFrame) -> DataFrame:
    """Files inside release folders, with their release, zone and manifest path."""
    return parse_release_paths(listing)


def zone_files(listing: DataFrame, zone: str) -> DataFrame:
    """Release files of one zone; the plain path test reaches the scan as a pushed filter."""
    return release_files(listing.where(F.col("path").contains(f"/{zone}/"))).where(F.col("zone") == zone)


def release_inventory(listing: DataFrame) -> DataFrame:
    """File count, bytes and latest change per release and zone."""
    files = release_files(listing)
    return files.groupBy("root", "zone", "project", "start_time").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.length("content")).cast("bigint").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def package_report(listing: DataFrame) -> DataFrame:
    """What a package run left in staging, as paths below the release root."""
    return zone_files(listing, "staging").select(*RELEASE_FILE).dropDuplicates()


def files_of(listing: DataFrame, zone: str, releases: DataFrame) -> DataFrame:
    """The files that ``releases`` have in one zone.

    ``releases`` should be a stored list, which Spark broadcasts; contents then stay where they are.
    """
    return zone_files(listing, zone).join(releases, RELEASE, "left_semi")


def checksum_manifest(listing: DataFrame, bits: int = DIGEST_BITS) -> DataFrame:
    """SHA-2 digest and size of every production file, keyed by its manifest path."""
    return with_digest(zone_files(listing, "production"), bits).select(*RELEASE_FILE, "hash_value", "total_bytes")


def _zone_digests(listing: DataFrame, zone: str) -> DataFrame:
    return with_digest(zone_files(listing, zone)).select(
        *RELEASE_FILE,
        F.col("hash_value").alias(f"{zone}_hash"),
        F.col("total_bytes").alias(f"{zone}_bytes"),
    )


def diff_staging_production(listing: DataFrame) -> DataFrame:
    """Each release file present in either zone: staging only, production only, same or different."""
    s = _zone_digests(listing, "staging")
    p = _zone_digests(listing, "production")
    both = s.join(p, RELEASE_FILE, "full_outer")
    status = (
        F.when(F.col("production_hash").isNull(), F.lit("staging_only"))
        .when(F.col("staging_hash").isNull(), F.lit("production_only"))
        .when(
            (F.col("staging_hash") == F.col("production_hash")) & (F.col("staging_bytes") == F.col("production_bytes")),
            F.lit("same"),
        )
        .otherwise(F.lit("different"))
    )
    return both.select(*RELEASE_FILE, status.alias("status"))


def verify_release_checksums(listing: DataFrame) -> DataFrame:
    """For files in both zones, whether production holds the staged bytes."""
    s = _zone_digests(listing, "staging")
    p = _zone_digests(listing, "production")
    return s.join(p, RELEASE_FILE).select(
        *RELEASE_FILE,
        "staging_hash",
        "production_hash",
        ((F.col("staging_hash") == F.col("production_hash")) & (F.col("staging_bytes") == F.col("production_bytes"))).alias(
            "matches"
        ),
    )


def staged_releases(listing: DataFrame) -> DataFrame:
    """Releases with at least one staging file."""
    return zone_files(listing, "staging").select(*RELEASE).distinct()


def stale_production_files(listing: DataFrame) -> DataFrame:
    """Production files of a staged release that its current staging does not contain."""
    staging_paths = zone_files(listing, "staging").select(*RELEASE_FILE).distinct()
    prod = zone_files(listing, "production").join(staged_releases(listing), RELEASE)
    return prod.join(staging_paths, RELEASE_FILE, "left_anti").select(*RELEASE_FILE, "modified_at")


def glob_regex(patterns: list[str]) -> str:
    """One regular expression for file-name globs; ``*`` also matches a leading dot.

    It ends at the very end of a name: a line break there is part of the name.
    """
    return "|".join(rf"(?:^{fnmatch.translate(p)[:-2]}\z)" for p in patterns)


def scan_stored_files(listing: DataFrame, folder: str, patterns: list[str]) -> DataFrame:
    """Files below ``folder`` at any depth whose name matches a pattern, with relative paths."""
    base = folder.rstrip("/") + "/"
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    under = listing.where(F.col("path").startswith(base))
    return under.where(name.rlike(glob_regex(patterns))).select(
        F.expr(f"substring(path, {len(base) + 1})").alias("relative_path"),
        F.length("content").cast("bigint").alias("total_bytes"),
    )


def production_path(path: str = "path") -> Column:
    """The production path of a staging file."""
    return F.regexp_replace(path, r"^((?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/+[^/]+/[^/]+)/staging/", "$1/production/")


def promotion_plan(staging: DataFrame, production: DataFrame) -> DataFrame:
    """The copies that promote staged releases: one row per staging file.

    Both arguments are release files with their digests (:func:`with_digest`).

    Each row carries the release, manifest path, the production path it goes
    to, its digest, whether production already holds that path
    (``replaced``) and whether production already holds the same bytes
    (``unchanged``).
    """
    held = production.select(*RELEASE_FILE, F.col("hash_value").alias("_prod_hash"))
    plan = staging.join(held, RELEASE_FILE, "left")
    return plan.select(
        *RELEASE_FILE,
        "path",
        production_path().alias("target_path"),
        "modified_at",
        "hash_value",
        "total_bytes",
        F.col("_prod_hash").isNotNull().alias("replaced"),
        (F.coalesce(F.col("_prod_hash") == F.col("hash_value"), F.lit(False))).alias("unchanged"),
    )
