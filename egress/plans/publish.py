"""Route every publish request by destination type and publish it.

File releases are promoted and checksummed; SQL releases are registered on
the access registry; other destination types are rejected. Requests are
handled as if one after another in order of submission: the first request
for a file release promotes it, and a later request for the same release
finds its staging empty. That order is decided with a window over the
requests of each release, so all releases are promoted in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from egress.functions import names as nm
from egress.functions.paths import RELEASE
from egress.operators import files as fo
from egress.plans.access import open_registry, publish_sql_releases
from egress.plans.files import open_store, publish_files
from egress.session import materialize
from egress.sources.tables import read_table


def publish_routes(requests: DataFrame) -> DataFrame:
    """One row per publish request: its release, route and any rejection."""
    fields = ("project_name", "start_time", "destination_type", "destination_name", "submitted_at")
    heads = requests.where(F.col("kind") == "publish").groupBy("request_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("line_id"))).alias(c) for c in fields]
    )
    dest = F.lower("destination_type")
    route = F.when(dest == "filestore", F.lit("files")).when(dest == "postgresql", F.lit("sql")).otherwise(F.lit("rejected"))
    safe = F.coalesce(nm.is_safe_name(F.col("project_name")) & nm.is_safe_name(F.col("start_time")), F.lit(False))
    error = F.when(route == "rejected", F.lit("unsupported destination")).when(~safe, F.lit("invalid name"))
    return heads.select(
        "request_id",
        F.lower("destination_name").alias("root"),
        F.col("project_name").alias("project"),
        "start_time",
        "submitted_at",
        F.when(error == "invalid name", F.lit("rejected")).otherwise(route).alias("route"),
        error.alias("error"),
    )


def publish_dataset(
    spark: SparkSession, folder: str, registry_dir: str | None = None, manifest_dir: str | None = None
) -> DataFrame:
    """``request_id, route, items, error`` of every publish request.

    ``registry_dir`` holds what earlier calls registered and ``manifest_dir`` gets
    the checksum manifests; each is a new folder by default.
    """
    routes = publish_routes(read_table(spark, folder, "release_requests"))
    store = open_store(spark, folder)
    registry = open_registry(spark, folder, registry_dir)

    files_reqs = routes.where((F.col("route") == "files") & F.col("error").isNull())
    w = Window.partitionBy(*RELEASE).orderBy("submitted_at", "request_id")
    firsts = files_reqs.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select("request_id", *RELEASE)
    staged = fo.staged_releases(store.listing(lambda rows: rows.drop("content")))
    promoting = firsts.join(staged, RELEASE).select("request_id", *RELEASE)
    promoting = materialize(spark, promoting)
    if promoting.isEmpty():
        files = fo.zone_files(store.listing(), "production")
    else:
        files = publish_files(store, promoting.select(*RELEASE), manifest_dir)
    prod_counts = files.groupBy(*RELEASE).agg(F.count(F.lit(1)).alias("_files"))
    files_items = promoting.join(prod_counts, RELEASE, "left").select(
        "request_id", F.coalesce("_files", F.lit(0)).cast("bigint").alias("_items")
    )

    # Only accepted requests reach the registry: a refused one must not gain access.
    accepted = routes.where((F.col("route") == "sql") & F.col("error").isNull()).select(
        F.lit("publish").alias("kind"),
        F.lit("postgresql").alias("destination_type"),
        F.col("project").alias("project_name"),
        "start_time",
    )
    sql_rows = publish_sql_releases(spark, folder, registry, materialize(spark, accepted))
    sql_counts = sql_rows.groupBy(F.col("project_name").alias("project"), "start_time").agg(F.count(F.lit(1)).alias("_sql"))

    out = routes.join(files_items, "request_id", "left").join(sql_counts, ["project", "start_time"], "left")
    is_files = (F.col("route") == "files") & F.col("error").isNull()
    is_sql = (F.col("route") == "sql") & F.col("error").isNull()
    items = (
        F.when(is_files, F.col("_items"))
        .when(is_sql, F.coalesce(F.col("_sql"), F.lit(0)))
        .cast("bigint")
    )
    error = F.when(is_files & F.col("_items").isNull(), F.lit("empty staging")).otherwise(F.col("error"))
    return out.select("request_id", "route", items.alias("items"), error.alias("error"))
