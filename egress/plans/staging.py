"""Jobs that stage releases as real files and publish them.

Each job writes below a fresh work folder of the run (under the session's
checkpoint folder), laid out as a storage root: ``staging/``,
``production/`` and ``superseded/``.

Publishing a staged file release copies its files beside production on
executors, reads the copies back to compare SHA-512 digests, puts them in
place, writes the manifest, and only then clears staging by moving the release
folder to ``superseded/``. Nothing is deleted.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.functions.paths import OUTPUTS
from egress.operators import conform as cf
from egress.operators.checks import missing_rows
from egress.plans.deployment import RESEARCH_CATALOG, RESEARCH_SCHEMA, RESEARCH_SERVER
from egress.plans.files import EmptyStagingError
from egress.plans.package import (
    InvalidRequestError,
    PackageRequest,
    StagedTable,
    TableRequest,
    catalog_with_nullability,
    check_columns,
    check_names,
    package_release,
    release_dirs,
    staged_report,
    typed_table,
)
from egress.plans.research import PERSON_COLUMNS, RECORD_COLUMNS, RESEARCH_RELEASE, folder_reader
from egress.session import materialize, new_work_dir
from egress.sinks import csv as csvsink
from egress.sinks.formats import read_named, write_named
from egress.sinks.jdbc import Database
from egress.sources import hadoop_fs
from egress.sources.files import copy_files, csv_headers, file_digests, list_files, place_files
from egress.sources.tables import read_table


# What follows a table's name in its CSV file or files.
TABLE_FILE = re.compile(r"(\.\d{5})?\.csv\Z")


def _release_root(spark: SparkSession) -> str:
    return hadoop_fs.qualify(spark, new_work_dir(spark, "release"))


def _package(spark: SparkSession, folder: str, request: PackageRequest, root: str, source: str = RESEARCH_SERVER):
    catalog = catalog_with_nullability(read_table(spark, folder, "source_columns"), read_table(spark, folder, "lakehouse_tables"))
    return package_release(spark, request, folder_reader(spark, folder), catalog, source, root)


def outputs_dir(root: str, request: PackageRequest) -> str:
    return f"{release_dirs(root, request, '')['staging']}/{OUTPUTS.rstrip('/')}"


def package_dataset(spark: SparkSession, folder: str, release_root: str | None = None) -> DataFrame:
    """Package the research release as CSV; one row per table with rows and columns.

    The release is staged below ``release_root``, by default a new folder. A second
    call with the same folder replaces what is staged and keeps the earlier files aside.
    """
    root = hadoop_fs.qualify(spark, release_root) if release_root else _release_root(spark)
    staged = _package(spark, folder, RESEARCH_RELEASE, root)
    return staged_report(spark, staged)


def _typed_schema(spark: SparkSession, folder: str, request: PackageRequest, table: str) -> T.StructType:
    from egress.plans.research import typed_research_table

    return typed_research_table(spark, folder, table, request).schema


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the records as release CSV and read every file of theirs back with the declared types."""
    request = PackageRequest(RESEARCH_RELEASE.project, RESEARCH_RELEASE.start_time, RESEARCH_SCHEMA, (TableRequest("study_records", RECORD_COLUMNS),))
    root = _release_root(spark)
    [staged] = _package(spark, folder, request, root)
    schema = _typed_schema(spark, folder, request, "study_records")
    return csvsink.read_csv(spark, [f"{outputs_dir(root, request)}/{name}" for name in staged.files], schema)


def sink_typed_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both research tables as a typed bundle; per table its rows and column types read back."""
    request = PackageRequest(RESEARCH_RELEASE.project, RESEARCH_RELEASE.start_time, RESEARCH_SCHEMA, RESEARCH_RELEASE.tables, "duckdb")
    root = _release_root(spark)
    staged = _package(spark, folder, request, root)
    parts = []
    for s in staged:
        back = spark.read.parquet(f"{outputs_dir(root, request)}/{RESEARCH_SCHEMA}/{s.table_name}")
        types = [f"{f.name}:{f.dataType.simpleString()}" for f in back.schema.fields]
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(f"{RESEARCH_SCHEMA}.{s.table_name}").alias("table_name"),
                "rows",
                F.array(*[F.lit(t) for t in types]).alias("column_types"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_named_format(spark: SparkSession, folder: str) -> DataFrame:
    """Write the persons' columns as JSON and as ORC and read each back."""
    src = cf.extract_columns(read_table(spark, folder, "study_persons"), "study_persons", list(PERSON_COLUMNS))
    root = _release_root(spark)
    parts = []
    for fmt in ("json", "orc"):
        path = f"{root}/staging/{RESEARCH_RELEASE.project}/{RESEARCH_RELEASE.start_time}/{OUTPUTS}{fmt}/{RESEARCH_SCHEMA}/study_persons"
        write_named(src, path, fmt)
        parts.append(read_named(spark, path, fmt, src.schema).select(F.lit(fmt).alias("format"), *src.columns))
    return parts[0].unionByName(parts[1])


def _plain_path(c):
    """A file URI without its scheme and with one leading slash, for comparisons."""
    return F.regexp_replace(c, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/")


def file_report(spark: SparkSession, outputs: str, schema: T.StructType, csv_paths: list[str]) -> DataFrame:
    """``relative_path, rows, bytes`` for each staged CSV file, counted by reading it back."""
    files = list_files(spark, outputs).where(F.col("relative_path").endswith(".csv"))
    files = files.withColumn("_p", _plain_path(F.col("path")))
    back = csvsink.read_csv(spark, f"{outputs}/*/*.csv", schema).select(_plain_path(F.input_file_name()).alias("_p"))
    counts = back.groupBy("_p").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "_p", "left").select(
        F.concat(F.lit(OUTPUTS), F.col("relative_path")).alias("relative_path"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("total_bytes").alias("bytes"),
    )


def sink_rotated(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the records as CSV rotated at 100 MiB and report every file."""
    request = PackageRequest(RESEARCH_RELEASE.project, RESEARCH_RELEASE.start_time, RESEARCH_SCHEMA, (TableRequest("study_records", RECORD_COLUMNS),))
    root = _release_root(spark)
    staged = _package(spark, folder, request, root)
    schema = _typed_schema(spark, folder, request, "study_records")
    return file_report(spark, outputs_dir(root, request), schema, staged[0].files)


def sink_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Package the research release, then only ``study_persons.person_key``; list what staging holds."""
    root = _release_root(spark)
    _package(spark, folder, RESEARCH_RELEASE, root)
    narrow = PackageRequest(RESEARCH_RELEASE.project, RESEARCH_RELEASE.start_time, RESEARCH_SCHEMA, (TableRequest("study_persons", ("person_key",)),))
    _package(spark, folder, narrow, root)
    staging = release_dirs(root, narrow, "")["staging"]
    return csv_headers(list_files(spark, staging)).join(list_files(spark, staging), "path").select(
        "relative_path", "header"
    )


def check_disclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Columns found in staged file headers that the request did not ask for (none, when correct)."""
    root = _release_root(spark)
    _package(spark, folder, RESEARCH_RELEASE, root)
    staging = release_dirs(root, RESEARCH_RELEASE, "")["staging"]
    files = list_files(spark, staging)
    requested = spark.createDataFrame(
        [(t.name, c) for t in RESEARCH_RELEASE.merged_tables() for c in t.columns], "table_name string, column_name string"
    )
    found = (
        csv_headers(files)
        .join(files, "path")
        .select(
            "relative_path",
            F.regexp_extract("relative_path", r"([^/.]+)(\.\d{5})?\.csv$", 1).alias("table_name"),
            F.explode("columns").alias("column_name"),
        )
    )
    return found.join(requested, ["table_name", "column_name"], "left_anti").select(
        F.col("relative_path").alias("file_path"), "column_name"
    )


# ---------------------------------------------------------------------------
# Publishing staged file releases


def table_of(relative_path: str) -> str:
    """The table a release file belongs to, as ``schema/table``; other files stand for themselves."""
    name = relative_path.removeprefix(OUTPUTS)
    if name == relative_path or "/" not in name:
        return relative_path
    schema, table = name.split("/")[:2]
    return f"{schema}/{TABLE_FILE.sub('', table)}"


def publish_folder_release(spark: SparkSession, root: str, project: str, start_time: str) -> DataFrame:
    """Promote one staged release folder and return its production manifest.

    Staged files are copied beside production and read back. Once all digests
    agree, they take the place of the same tables' earlier files, which move to
    ``superseded/``; other production files stay. Then the manifest is written and
    staging moves to ``superseded/``. As staging is cleared last, a promotion that
    was stopped starts again and copies only what is missing. Fails with no
    change on empty staging.
    """
    base = hadoop_fs.qualify(spark, root).rstrip("/")
    release, run = f"{project}/{start_time}", uuid.uuid4().hex[:8]
    staging, production, arriving = (f"{base}/{zone}/{release}" for zone in ("staging", "production", "arriving"))
    staged = {path.removeprefix(f"{staging}/"): size for path, size in hadoop_fs.list_files_recursive(spark, staging)}
    if not staged:
        raise EmptyStagingError(f"No files found in Staging: {release}")
    arrived = {path.removeprefix(f"{arriving}/"): size for path, size in hadoop_fs.list_files_recursive(spark, arriving)}
    tasks = max(1, min(4 * spark.sparkContext.defaultParallelism, len(staged)))
    pairs = spark.createDataFrame(
        [(f"{staging}/{n}", f"{arriving}/{n}", arrived.get(n) == size) for n, size in staged.items()],
        "path string, target_path string, there boolean",
    )
    copied = copy_files(pairs.where(~F.col("there")), tasks).select("target_path", "hash_value")
    earlier = file_digests(pairs.where("there"), 512, tasks).join(pairs, "path").select("target_path", "hash_value")
    expected = materialize(spark, copied.unionByName(earlier))
    back = materialize(spark, file_digests(expected.select(F.col("target_path").alias("path")), 512, tasks))
    bad = expected.join(back.toDF("target_path", "back", "total_bytes"), "target_path", "left").where(
        F.col("back").isNull() | (F.col("back") != F.col("hash_value"))
    )
    if not bad.isEmpty():
        raise RuntimeError("copied bytes differ from the staged files; staging and production were left as they were")

    tables = {table_of(n) for n in staged}
    present = [path.removeprefix(f"{production}/") for path, _ in hadoop_fs.list_files_recursive(spark, production)]
    replaced = [n for n in present if table_of(n) in tables]
    place_files(spark, [([f"{production}/{n}"], f"{base}/superseded/{release}-replaced-{run}/{n}") for n in replaced])
    place_files(spark, [([f"{arriving}/{n}"], f"{production}/{n}") for n in staged])

    kept = [(f"{production}/{n}",) for n in set(present) - set(replaced)]
    digests = back.withColumn("path", F.concat(F.lit(f"{production}/"), F.substring("path", len(arriving) + 2, 1 << 30)))
    if kept:
        digests = digests.unionByName(file_digests(spark.createDataFrame(kept, "path string"), 512, tasks))
    relative = F.substring("path", len(production) + 2, 1 << 30)
    manifest = materialize(spark, digests.select(relative.alias("file_path"), "hash_value", "total_bytes"))
    manifest.write.mode("errorifexists").parquet(f"{base}/manifests/{release}-{run}")
    hadoop_fs.rename(spark, staging, f"{base}/superseded/{release}-published-{run}")
    return manifest


SLICE_RELEASE = PackageRequest(
    project="Pr004",
    start_time="20250205_010101",
    schema="tpch",
    tables=(
        TableRequest("customer", ("c_custkey", "c_nationkey", "c_mktsegment")),
        TableRequest("orders", ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")),
    ),
    format="csv",
)


def shared_table_catalog(spark: SparkSession, folder: str, schema: str, tables: list[str]) -> DataFrame:
    """A catalog for plain tables, from their own Parquet schemas (type names are Spark's)."""
    rows = []
    for t in tables:
        for i, f in enumerate(read_table(spark, folder, t).schema.fields, start=1):
            rows.append(("folder", "databrickssql", schema, t, f.name, f.dataType.simpleString().upper(), f.dataType.simpleString(), None, None, f.nullable, i))
    return spark.createDataFrame(
        rows,
        "source string, dialect string, schema_name string, table_name string, column_name string, type_name string, "
        "type_text string, numeric_precision int, numeric_scale int, is_nullable boolean, position int",
    )


def minimum_slice_release(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Package two shared tables' chosen columns as CSV, publish them, and return the manifest."""
    root = root or _release_root(spark)
    request = SLICE_RELEASE
    catalog = shared_table_catalog(spark, folder, request.schema, [t.name for t in request.tables])
    staged = package_release(spark, request, folder_reader(spark, folder), catalog, "folder", root)
    manifest = publish_folder_release(spark, root, request.project, request.start_time)
    counts = spark.createDataFrame(
        [(f"{OUTPUTS}{f}", s.rows) for s in staged for f in s.files], "file_path string, rows bigint"
    )
    return manifest.join(counts, "file_path").select(
        "file_path", "rows", "hash_value", "total_bytes"
    )


def verify_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents and events as release CSV, read them back, count rows that changed."""
    root = _release_root(spark)
    parts = []
    for table, cols in (
        ("documents", ["doc_id", "text", "lang", "source", "n_chars"]),
        ("events", ["event_id", "ts", "user_id", "event_type", "value", "props"]),
    ):
        src = read_table(spark, folder, table, cols)
        out = f"{root}/roundtrip/{table}"
        csvsink.write_csv_table(src, out, table)
        back = csvsink.read_csv(spark, out, src.schema)
        parts.append(missing_rows(src, back).select(F.lit(table).alias("table_name"), "mismatches"))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("mismatches") > 0)


# ---------------------------------------------------------------------------
# Packaging every research request


def research_package_requests(requests: DataFrame) -> DataFrame:
    """Package lines on the research schema of its SQL server or lakehouse catalog."""
    lake = F.lower("source_type") == "databrickssql"
    return requests.where(
        (F.col("kind") == "package")
        & (F.col("schema_name") == RESEARCH_SCHEMA)
        & ((~lake & (F.col("source_server") == RESEARCH_SERVER)) | (lake & (F.col("source_catalog") == RESEARCH_CATALOG)))
    )


@dataclass(frozen=True)
class ResearchRequests:
    """The package requests on the research schema in submission order, with the catalog facts to check them."""

    requests: list[Row]
    catalog: DataFrame
    facts: dict

    def request(self, row: Row) -> PackageRequest:
        """What a request asks for, its columns in the order of ``operators.requests.extract_dataset``."""
        tables: dict[str, dict[str, tuple]] = {}
        for c in row["cols"]:
            if c["table_name"] is not None and c["column_name"] is not None:
                columns = tables.setdefault(c["table_name"], {})
                position = math.inf if c["position"] is None else c["position"]
                best, line = columns.get(c["column_name"], (math.inf, math.inf))
                columns[c["column_name"]] = (min(best, position), min(line, c["line_id"]))
        named = tuple(TableRequest(t, tuple(sorted(c, key=c.get))) for t, c in tables.items())
        return PackageRequest(row["project"], row["start_time"], RESEARCH_SCHEMA, named, (row["format"] or "").lower())

    def source(self, row: Row) -> str:
        """The catalog that describes the tables of a request."""
        return RESEARCH_CATALOG if (row["source_type"] or "").lower() == "databrickssql" else RESEARCH_SERVER

    def typed_tables(self, spark: SparkSession, folder: str, row: Row) -> dict[str, DataFrame] | None:
        """The tables a request asks for, to be loaded into a database; ``None`` if it must be rejected."""
        request = replace(self.request(row), format=PackageRequest.format)  # a database has no file format to check
        plans, read = self.facts[self.source(row)], folder_reader(spark, folder)
        try:
            check_names(request)
            check_columns(plans, request.merged_tables())
            typed = {t.name: typed_table(read, request.schema, t, plans[t.name]) for t in request.merged_tables()}
        except (InvalidRequestError, cf.MissingColumnsError):
            return None
        return None if row["bad"] else typed

    def package(self, spark: SparkSession, folder: str, row: Row, root: str) -> list[StagedTable] | None:
        """Stage a request below ``root``; nothing is written for a request that must be rejected (``None``)."""
        if row["bad"]:
            return None
        source = self.source(row)
        try:
            return package_release(
                spark, self.request(row), folder_reader(spark, folder), self.catalog, source, root, plans=self.facts[source]
            )
        except (InvalidRequestError, cf.MissingColumnsError):
            return None


def research_requests(spark: SparkSession, folder: str) -> ResearchRequests:
    """Look up the research schema's catalog once and check the names of all requests against it."""
    from egress.operators import requests as rq
    from egress.plans.package import column_plans

    lines = research_package_requests(rq.resolve_headers(read_table(spark, folder, "release_requests")))
    lake_tables = read_table(spark, folder, "lakehouse_tables")
    columns_index = rq.catalog_column_index(read_table(spark, folder, "source_columns"), lake_tables)
    tables_index = rq.catalog_table_index(read_table(spark, folder, "source_tables"), lake_tables)
    bad = rq.unmatched_names(rq.request_selection_lines(lines), tables_index, columns_index).select("request_id").distinct()
    plan = (
        lines.join(bad.withColumn("_bad", F.lit(True)), "request_id", "left")
        .groupBy("request_id")
        .agg(
            F.min_by("project_name", "line_id").alias("project"),
            F.min_by("start_time", "line_id").alias("start_time"),
            F.min_by("source_type", "line_id").alias("source_type"),
            F.min_by("destination_format", "line_id").alias("format"),
            F.min("submitted_at").alias("submitted_at"),
            F.max("_bad").alias("bad"),
            F.collect_list(F.struct("position", "line_id", "table_name", "column_name")).alias("cols"),
        )
        .orderBy("submitted_at", "request_id")
        .collect()
    )
    catalog = catalog_with_nullability(read_table(spark, folder, "source_columns"), lake_tables)
    tables = sorted({c["table_name"] for r in plan for c in r["cols"] if c["table_name"] is not None})
    facts = {
        source: column_plans(catalog, source, RESEARCH_SCHEMA, [TableRequest(t, ()) for t in tables])
        for source in (RESEARCH_SERVER, RESEARCH_CATALOG)
    }
    return ResearchRequests(plan, catalog, facts)


def package_research_requests(spark: SparkSession, folder: str, max_parallel: int = 4) -> DataFrame:
    """Package every research request into its own staging folder; reject unknown names.

    Releases run concurrently, one Spark job per table; requests that share
    a staging folder (same project and start time) run in submission order,
    so the later one replaces the earlier.
    """
    from concurrent.futures import ThreadPoolExecutor

    log = research_requests(spark, folder)
    root = _release_root(spark)

    def run(group: Sequence[Row]) -> list[tuple]:
        out = []
        for r in group:
            staged = log.package(spark, folder, r, root)
            if staged is None:
                out.append((r["request_id"], None, "rejected", None, None))
            else:
                out += [(r["request_id"], s.table_name, "staged", s.rows, s.n_columns) for s in staged]
        return out

    groups: dict[tuple, list] = {}
    for r in log.requests:
        groups.setdefault((r["project"], r["start_time"]), []).append(r)
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        results = [row for rows in pool.map(run, groups.values()) for row in rows]
    return spark.createDataFrame(results, "request_id bigint, table_name string, status string, rows bigint, n_columns int")


# ---------------------------------------------------------------------------
# SQL releases


def load_sql_release(spark: SparkSession, folder: str, database: Database, request: PackageRequest = RESEARCH_RELEASE) -> DataFrame:
    """Load the request's typed tables into ``lower(<project>_<start>_<schema>)``; rows counted in each table."""
    from egress.plans.research import typed_research_table

    check_names(request)
    target = f"{request.project}_{request.start_time}_{request.schema}".lower()
    tables = {t.name: typed_research_table(spark, folder, t.name, request) for t in request.merged_tables()}
    rows = database.load_release(target, tables)
    return spark.createDataFrame([(f"{target}.{name}", n) for name, n in rows.items()], "table_name string, rows bigint")
