"""Jobs on the research schema: extraction, typing and checks for request R0.

The research schema (``study_records``, ``study_persons``) is described by
the SQL catalog of its server and mirrored in the lakehouse catalog. Its rows
are read from the folder's tables of the same names. ``RESEARCH_RELEASE`` is
the standing request these jobs work from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.operators import catalog as cat
from egress.operators import checks as ck
from egress.operators import conform as cf
from egress.operators import ranges as rg
from egress.plans.deployment import RESEARCH_SCHEMA, RESEARCH_SERVER
from egress.plans.package import (
    PackageRequest,
    TableRequest,
    catalog_with_nullability,
    check_columns,
    column_plans,
    typed_table,
)
from egress.sinks.csv import WRITE_OPTIONS
from egress.sources.tables import read_table

RECORD_COLUMNS = (
    "record_id",
    "site_code",
    "recorded_at",
    "recorded_local",
    "amount",
    "measure",
    "note",
    "tags",
    "attributes",
    "blob",
    "record_uuid",
    "flag",
    "unused",
)
PERSON_COLUMNS = ("person_key", "person_id", "age")

RESEARCH_RELEASE = PackageRequest(
    project="Pr0demo",
    start_time="20250105_120000",
    schema=RESEARCH_SCHEMA,
    tables=(TableRequest("study_records", RECORD_COLUMNS), TableRequest("study_persons", PERSON_COLUMNS)),
    format="csv",
    root="core",
)

KEYS = {"study_records": ("record_id",), "study_persons": ("person_key",)}


def folder_reader(spark: SparkSession, folder: str):
    """Read a schema's tables from the folder's Parquet tables of the same names."""

    def read(schema: str, table: str) -> DataFrame:
        return read_table(spark, folder, table)

    return read


def research_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_with_nullability(read_table(spark, folder, "source_columns"), read_table(spark, folder, "lakehouse_tables"))


def research_plans(spark: SparkSession, folder: str, request: PackageRequest = RESEARCH_RELEASE):
    tables = request.merged_tables()
    plans = column_plans(research_catalog(spark, folder), RESEARCH_SERVER, request.schema, tables)
    check_columns(plans, tables)
    return tables, plans


def typed_research_table(spark: SparkSession, folder: str, table: str, request: PackageRequest = RESEARCH_RELEASE) -> DataFrame:
    tables, plans = research_plans(spark, folder, request)
    t = next(x for x in tables if x.name == table)
    return typed_table(folder_reader(spark, folder), request.schema, t, plans[t.name])


def extract_columns(spark: SparkSession, folder: str) -> DataFrame:
    """``note, record_id, site_code`` of every record, unchanged, in request order."""
    src = read_table(spark, folder, "study_records")
    return cf.extract_columns(src, "study_records", ["note", "record_id", "site_code"])


EXTRACT_COLUMNS_SQL = "SELECT note, record_id, site_code FROM study_records"


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return typed_research_table(spark, folder, "study_records")


def conform_timestamps_utc(spark: SparkSession, folder: str) -> DataFrame:
    src = read_table(spark, folder, "study_records", ["record_id", "recorded_at", "recorded_local"])
    return src.select(
        "record_id",
        cf.utc_text(F.col("recorded_at")).alias("recorded_at_utc"),
        cf.wall_clock_text(F.col("recorded_local")).alias("recorded_local_text"),
    )


CONFORM_TIMESTAMPS_UTC_SQL = """
SELECT record_id,
       strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS recorded_at_utc,
       strftime(recorded_local, '%Y-%m-%d %H:%M:%S.%f') AS recorded_local_text
FROM study_records
"""


def conform_nested(spark: SparkSession, folder: str) -> DataFrame:
    src = read_table(spark, folder, "study_records", ["record_id", "tags", "attributes"])
    return src.select("record_id", cf.json_text(F.col("tags")).alias("tags_json"), "attributes")


def keep_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every output column with its declared type and null count, all-null ones included."""
    typed = conform_types(spark, folder)
    types = F.create_map(*[x for f in typed.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return cf.null_counts(typed, typed.columns).select(
        "column_name", F.element_at(types, F.col("column_name")).alias("spark_type"), "nulls"
    )


def lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    src = read_table(spark, folder, "study_persons", ["person_key", "person_id"])
    return cf.row_ids(src, ["person_key"], "L20250105")


LINEAGE_COLUMNS_SQL = """
SELECT person_key, person_id, 'L20250105' AS _dlt_load_id,
       sha256('{"person_key":' || CAST(person_key AS VARCHAR) || '}') AS _dlt_id
FROM study_persons
"""


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = read_table(spark, folder, "study_records", ["amount", "measure"])
    return cf.cast_failure_counts(src, {"amount": "decimal(12,2)", "measure": cf.FINITE_DOUBLE})


CAST_FAILURE_COUNTS_SQL = """
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NOT NULL AND round(abs(amount), 2) >= 10000000000) AS failures
FROM study_records
UNION ALL
SELECT 'measure', count(*) FILTER (WHERE isnan(measure) OR isinf(measure)) FROM study_records
"""


def approx_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        ck.key_uniqueness_estimate(read_table(spark, folder, t, list(k)), t, k) for t, k in KEYS.items()
    ]
    return parts[0].unionByName(parts[1])


def research_keys(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Primary-key columns of the research tables, in key order (catalog metadata)."""
    pk = cat.catalog_primary_keys(read_table(spark, folder, "source_constraints"), read_table(spark, folder, "source_key_usage"))
    rows = (
        pk.where((F.col("server") == RESEARCH_SERVER) & (F.col("schema_name") == RESEARCH_SCHEMA))
        .orderBy("table_name", "key_position")
        .collect()
    )
    keys: dict[str, list[str]] = {}
    for r in rows:
        keys.setdefault(r["table_name"], []).append(r["column_name"])
    return keys


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    tables, plans = research_plans(spark, folder)
    parts = []
    for t in tables:
        not_null = [c for c in t.columns if not plans[t.name][c].nullable]
        src = read_table(spark, folder, t.name)
        parts.append(ck.check_not_null(cf.extract_columns(src, t.name, not_null), t.name, not_null))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate key values of each requested table whose whole key is requested."""
    keys = research_keys(spark, folder)
    parts = []
    for t in RESEARCH_RELEASE.merged_tables():
        key = keys.get(t.name)
        if key and all(k in t.columns for k in key):
            parts.append(ck.duplicate_keys(read_table(spark, folder, t.name, key), t.name, key))
    if not parts:
        return spark.createDataFrame([], "table_name string, key_value string, occurrences bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_PRIMARY_KEY_SQL = """
SELECT 'study_records' AS table_name, CAST(record_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM study_records GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'study_persons', CAST(person_key AS VARCHAR), count(*) FROM study_persons GROUP BY person_key HAVING count(*) > 1
"""


def plan_extract_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return rg.plan_key_ranges(read_table(spark, folder, "study_records", ["record_id"]), "record_id")


def estimate_file_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean encoded CSV row size of the release's records and the rows that fit 100 MiB."""
    encoded = cf.flat_encoding(conform_types(spark, folder))
    avg, _ = rg.estimate_csv_row_bytes(encoded, WRITE_OPTIONS)
    return spark.createDataFrame([(avg, rg.rows_per_file(avg))], "avg_row_bytes double, rows_per_file bigint")


def table_column_plans(spark: SparkSession, folder: str, table: str, source: str = RESEARCH_SERVER):
    """All catalog columns of a research table in ordinal order, with their plans."""
    catalog = research_catalog(spark, folder)
    rows = (
        catalog.where((F.col("source") == source) & (F.col("schema_name") == RESEARCH_SCHEMA) & (F.col("table_name") == table))
        .select("column_name", "position")
        .orderBy("position")
        .collect()
    )
    names = tuple(r["column_name"] for r in rows)
    plans = column_plans(catalog, source, RESEARCH_SCHEMA, [TableRequest(table, names)])[table]
    return [plans[n] for n in names]


CONFORM_NESTED_SQL = "SELECT record_id, CAST(to_json(tags) AS VARCHAR) AS tags_json, attributes FROM study_records"
