"""Package a release: check the request, extract, type and stage every table.

Order of work, so that a bad request never touches earlier output:

1. names are checked (project and start time become folder names);
2. every requested column is checked against the source catalog, exactly
   and case-sensitively; any miss fails the job before a byte is written;
3. each table is read, projected to the requested columns in request
   order, cast to its catalog types and written by executors into a new
   ``incoming`` folder beside staging;
4. the new folder is swapped in for ``staging/<project>/<start_time>``; the
   earlier staging folder is moved, not deleted, to
   ``superseded/<project>/<start_time>-<run>``.

Tables are written concurrently, one Spark job each; rows never pass through
the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from egress.functions import types as ty
from egress.operators.conform import ColumnPlan, MissingColumnsError, conform_types, extract_columns
from egress.sinks.csv import write_csv_table_counted
from egress.sinks.formats import write_bundle_table, write_named
from egress.sources import hadoop_fs

SAFE_NAME = re.compile(r"[A-Za-z0-9_-]+")

FILE_FORMATS = ("csv", "duckdb", "parquet", "json", "orc")


class InvalidRequestError(ValueError):
    pass


@dataclass(frozen=True)
class TableRequest:
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class PackageRequest:
    project: str
    start_time: str
    schema: str
    tables: tuple[TableRequest, ...]
    format: str = "csv"
    root: str = "core"

    def merged_tables(self) -> list[TableRequest]:
        """Repeated tables merge; a repeated column keeps its first place."""
        order: dict[str, list[str]] = {}
        for t in self.tables:
            cols = order.setdefault(t.name, [])
            cols.extend(c for c in t.columns if c not in cols)
        return [TableRequest(n, tuple(c)) for n, c in order.items()]


@dataclass
class StagedTable:
    table_name: str
    rows: int
    n_columns: int
    files: list[str] = field(default_factory=list)


SourceReader = Callable[[str, str], DataFrame]


def check_names(request: PackageRequest) -> None:
    for label, value in (("project", request.project), ("start time", request.start_time)):
        if not SAFE_NAME.fullmatch(value or ""):
            raise InvalidRequestError(f"{label} {value!r} may only use A-Z, a-z, 0-9, '_' and '-'")
    for value in [request.schema, *[t.name for t in request.tables]]:
        if "/" in value or "\\" in value or ".." in value:
            raise InvalidRequestError(f"name {value!r} may not hold '/', '\\' or '..'")
    if request.format.lower() not in FILE_FORMATS:
        raise InvalidRequestError(f"unsupported destination format {request.format!r}")


def column_plans(
    catalog_columns: DataFrame, source: str, schema: str, tables: Sequence[TableRequest]
) -> dict[str, dict[str, ColumnPlan]]:
    """Catalog facts of the requested tables: ``{table: {column: ColumnPlan}}``.

    ``catalog_columns`` has the shape of :func:`catalog_with_nullability`.
    Only the requested tables' rows reach the driver.
    """
    names = [t.name for t in tables]
    wanted = catalog_columns.where(
        (F.col("source") == source) & (F.col("schema_name") == schema) & F.col("table_name").isin(names)
    )
    rows = ty.with_spark_type(wanted).select(
        "table_name", "column_name", "type_name", "spark_type", "is_nullable", "position"
    ).collect()
    rows = sorted(rows, key=lambda r: (r["table_name"], r["position"] if r["position"] is not None else 1 << 30))
    out: dict[str, dict[str, ColumnPlan]] = {n: {} for n in names}
    for r in rows:
        out[r["table_name"]][r["column_name"]] = ColumnPlan(
            r["column_name"], r["spark_type"], r["type_name"] or "", bool(r["is_nullable"])
        )
    return out


def catalog_with_nullability(source_columns: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    """Type-plan inputs of every catalog column, with nullability and position.

    One projection per catalog (no join), so a lookup for a few tables
    prunes to those tables' rows at the scan.
    """
    from egress.operators.catalog import lakehouse_column_rows, sql_type_name

    sql = source_columns.select(
        F.col("server").alias("source"),
        "dialect",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        sql_type_name(F.col("dialect"), F.col("data_type"), F.col("udt_name")).alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
        (F.col("is_nullable") == "YES").alias("is_nullable"),
        F.col("ordinal_position").cast("int").alias("position"),
    )
    lake = lakehouse_column_rows(lakehouse_tables).select(
        F.col("catalog_name").alias("source"),
        F.lit(ty.LAKEHOUSE_DIALECT).alias("dialect"),
        "schema_name",
        "table_name",
        "column_name",
        F.col("data_type").alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
        "is_nullable",
        "position",
    )
    return sql.unionByName(lake)


def check_columns(plans: dict[str, dict[str, ColumnPlan]], tables: Sequence[TableRequest]) -> None:
    """Fail on the first table with requested columns its catalog lacks."""
    for t in tables:
        have = plans.get(t.name, {})
        missing = [c for c in t.columns if c not in have]
        if missing:
            raise MissingColumnsError(t.name, missing, list(have))


def typed_table(read: SourceReader, schema: str, table: TableRequest, plans: dict[str, ColumnPlan]) -> DataFrame:
    """The requested columns of one table, in request order, with catalog types."""
    src = read(schema, table.name)
    return conform_types(extract_columns(src, table.name, table.columns), [plans[c] for c in table.columns])


def release_dirs(release_root: str, request: PackageRequest, run: str) -> dict[str, str]:
    base = release_root.rstrip("/")
    return {
        "staging": f"{base}/staging/{request.project}/{request.start_time}",
        "incoming": f"{base}/incoming/{request.project}/{request.start_time}-{run}",
        "superseded": f"{base}/superseded/{request.project}/{request.start_time}-{run}",
    }


def write_table(df: DataFrame, outputs: str, schema: str, table: str, fmt: str) -> tuple[int, list[str]]:
    """Write one typed table under ``outputs``; returns its row count and file names."""
    fmt = fmt.lower()
    if fmt == "csv":
        files, rows = write_csv_table_counted(df, f"{outputs}/{schema}", table)
        return rows, [f"{schema}/{n}" for n, _ in files]
    obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "duckdb":
        write_bundle_table(counted, outputs, schema, table)
    else:
        write_named(counted, f"{outputs}/{schema}/{table}", fmt)
    return int(obs.get["rows"]), [f"{schema}/{table}"]


def package_release(
    spark: SparkSession,
    request: PackageRequest,
    read: SourceReader,
    catalog_columns: DataFrame,
    source: str,
    release_root: str,
    max_parallel_tables: int = 4,
    plans: dict[str, dict[str, ColumnPlan]] | None = None,
) -> list[StagedTable]:
    """Check, extract, type and stage every requested table; swap the result into staging.

    ``plans`` may carry catalog facts already looked up (see :func:`column_plans`).
    """
    check_names(request)
    tables = request.merged_tables()
    if plans is None:
        plans = column_plans(catalog_columns, source, request.schema, tables)
    check_columns(plans, tables)

    run = uuid.uuid4().hex[:12]
    dirs = release_dirs(release_root, request, run)
    outputs = f"{dirs['incoming']}/data/outputs"
    typed = [(t, typed_table(read, request.schema, t, plans[t.name])) for t in tables]

    def stage(item):
        t, df = item
        rows, files = write_table(df, outputs, request.schema, t.name, request.format)
        return StagedTable(t.name, rows, len(t.columns), files)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel_tables, len(typed)))) as pool:
        staged = list(pool.map(stage, typed))

    if hadoop_fs.exists(spark, dirs["staging"]):
        hadoop_fs.rename(spark, dirs["staging"], dirs["superseded"])
    hadoop_fs.rename(spark, dirs["incoming"], dirs["staging"])
    return staged


def staged_report(spark: SparkSession, staged: Sequence[StagedTable]) -> DataFrame:
    return spark.createDataFrame(
        [(s.table_name, s.rows, s.n_columns) for s in staged], "table_name string, rows bigint, n_columns int"
    )
