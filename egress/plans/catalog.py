"""Catalog jobs: read the catalog tables of a folder and flatten, key and type them.

Each job takes a Spark session and the folder holding the catalog tables
(``source_tables``, ``source_columns``, ``source_constraints``,
``source_key_usage``, ``lakehouse_tables``). The ``*_SQL`` constants state
the same results in plain SQL over those tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from egress.operators import catalog as cat
from egress.plans.deployment import DESTINATION_SERVER
from egress.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_tables(_t(spark, folder, "source_tables"), _t(spark, folder, "lakehouse_tables"))


CATALOG_TABLES_SQL = """
SELECT server AS source, table_schema AS schema_name, table_name, table_type,
       coalesce(table_comment, '') AS description, '' AS schema_description
FROM source_tables
UNION ALL
SELECT catalog_name, schema_name, name, table_type, coalesce(comment, ''), coalesce(schema_comment, '')
FROM lakehouse_tables
"""


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_columns(_t(spark, folder, "source_columns"))


CATALOG_COLUMNS_SQL = """
SELECT server, table_schema AS schema_name, table_name, column_name,
       CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN dialect = 'postgresql' THEN udt_name ELSE data_type END AS data_type,
       is_nullable = 'YES' AS is_nullable,
       coalesce(column_comment, '') AS description
FROM source_columns
"""


def lakehouse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.lakehouse_columns(_t(spark, folder, "lakehouse_tables"))


LAKEHOUSE_COLUMNS_SQL = """
SELECT catalog_name, schema_name, name AS table_name, c.name AS column_name,
       CAST(i AS INTEGER) AS position, c.type_name AS data_type, c.type_text AS type_text,
       c.nullable AS is_nullable, coalesce(c.comment, '') AS description
FROM (SELECT catalog_name, schema_name, name,
             unnest(columns) AS c, generate_subscripts(columns, 1) AS i
      FROM lakehouse_tables)
"""


def catalog_base_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_base_tables(_t(spark, folder, "source_tables"), DESTINATION_SERVER)


CATALOG_BASE_TABLES_SQL = f"""
SELECT DISTINCT table_schema AS schema_name, table_name
FROM source_tables
WHERE server = '{DESTINATION_SERVER}' AND table_type = 'BASE TABLE'
  AND table_schema NOT IN ('information_schema', 'pg_catalog', 'pg_toast', 'cron')
"""


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_primary_keys(_t(spark, folder, "source_constraints"), _t(spark, folder, "source_key_usage"))


CATALOG_PRIMARY_KEYS_SQL = """
SELECT DISTINCT k.server, k.table_schema AS schema_name, k.table_name, k.column_name,
       CAST(k.ordinal_position AS INTEGER) AS key_position
FROM source_constraints c
JOIN source_key_usage k
  ON c.server = k.server AND c.table_schema = k.table_schema
 AND c.table_name = k.table_name AND c.constraint_name = k.constraint_name
WHERE c.constraint_type = 'PRIMARY KEY'
"""


def lakehouse_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cat.lakehouse_primary_keys(_t(spark, folder, "lakehouse_tables"))


LAKEHOUSE_PRIMARY_KEYS_SQL = """
WITH pk AS (
  SELECT catalog_name, schema_name, name AS table_name,
         list_filter(table_constraints, lambda x: x.primary_key_constraint IS NOT NULL)[1]
           .primary_key_constraint.child_columns AS cols
  FROM lakehouse_tables
)
SELECT catalog_name, schema_name, table_name, col AS column_name, CAST(i AS INTEGER) AS key_position
FROM (SELECT catalog_name, schema_name, table_name, unnest(cols) AS col, generate_subscripts(cols, 1) AS i
      FROM pk WHERE cols IS NOT NULL)
"""


def catalog_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_type_plan(_t(spark, folder, "source_columns"), _t(spark, folder, "lakehouse_tables"))


def conform_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return cat.conform_decimal(_t(spark, folder, "source_columns"), _t(spark, folder, "lakehouse_tables"))


CONFORM_DECIMAL_SQL = r"""
WITH cols AS (
  SELECT server AS source, table_schema AS schema_name, table_name, column_name,
         data_type AS type_name, type_text, numeric_precision AS p0, numeric_scale AS s0
  FROM source_columns
  UNION ALL
  SELECT catalog_name, schema_name, name, c.name, c.type_name, c.type_text, c.type_precision, c.type_scale
  FROM (SELECT catalog_name, schema_name, name, unnest(columns) AS c FROM lakehouse_tables)
), parsed AS (
  SELECT *,
    regexp_matches(type_text, '^\s*(decimal|numeric|dec)\s*\(\s*(\d+)\s*(,\s*(\d+)\s*)?\)\s*$', 'i') AS has_text,
    regexp_extract(type_text, '^\s*(decimal|numeric|dec)\s*\(\s*(\d+)\s*(,\s*(\d+)\s*)?\)\s*$', 2, 'i') AS tp,
    regexp_extract(type_text, '^\s*(decimal|numeric|dec)\s*\(\s*(\d+)\s*(,\s*(\d+)\s*)?\)\s*$', 4, 'i') AS ts
  FROM cols WHERE upper(type_name) IN ('DECIMAL', 'NUMERIC')
), ps AS (
  SELECT *,
    CASE WHEN coalesce(has_text, false) THEN TRY_CAST(tp AS BIGINT) ELSE p0 END AS p,
    CASE WHEN coalesce(has_text, false) THEN coalesce(TRY_CAST(nullif(ts, '') AS BIGINT), 0) ELSE coalesce(s0, 0) END AS s
  FROM parsed
)
SELECT source, schema_name, table_name, column_name,
  CASE WHEN p BETWEEN 1 AND 38 AND s BETWEEN 0 AND p THEN 'decimal(' || p || ',' || s || ')' ELSE 'string' END AS spark_type
FROM ps
"""


def unmapped_source_types(spark: SparkSession, folder: str) -> DataFrame:
    return cat.unmapped_source_types(_t(spark, folder, "source_columns"), _t(spark, folder, "lakehouse_tables"))


def catalog_unreadable_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cat.catalog_unreadable_tables(
        _t(spark, folder, "source_tables"),
        _t(spark, folder, "source_columns"),
        _t(spark, folder, "lakehouse_tables"),
        DESTINATION_SERVER,
    )


CATALOG_UNREADABLE_TABLES_SQL = f"""
SELECT DISTINCT t.server AS source, t.table_schema AS schema_name, t.table_name, 'no columns' AS reason
FROM source_tables t
WHERE t.server <> '{DESTINATION_SERVER}'
  AND NOT EXISTS (SELECT 1 FROM source_columns c
                  WHERE c.server = t.server AND c.table_schema = t.table_schema AND c.table_name = t.table_name)
UNION
SELECT catalog_name, schema_name, name, 'no columns'
FROM lakehouse_tables WHERE columns IS NULL OR len(columns) = 0
"""


def shared_constraint_names(spark: SparkSession, folder: str) -> DataFrame:
    return cat.shared_constraint_names(_t(spark, folder, "source_constraints"))


SHARED_CONSTRAINT_NAMES_SQL = """
SELECT server, table_schema AS schema_name, constraint_name,
       count(DISTINCT table_name) AS tables,
       CASE WHEN count(DISTINCT constraint_type) = 1 THEN min(constraint_type) ELSE 'mixed' END AS constraint_type
FROM source_constraints
GROUP BY server, table_schema, constraint_name
HAVING count(DISTINCT table_name) >= 2
"""


def refresh_source_catalog(
    spark: SparkSession, folder: str, store_path: str | None = None, live: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Rebuild the unified catalog with keys, store it as a new snapshot, and return its columns.

    ``live`` adds further sources by name, each as ``sources.live_catalog.harvest_catalog`` gives it.
    """
    from egress.session import new_work_dir
    from egress.sources.catalog_store import CatalogStore

    lake = _t(spark, folder, "lakehouse_tables")
    constraints = _t(spark, folder, "source_constraints")
    usage = _t(spark, folder, "source_key_usage")
    columns = cat.unified_columns(_t(spark, folder, "source_columns"), constraints, usage, lake)
    tables = cat.catalog_tables(_t(spark, folder, "source_tables"), lake)
    for source, harvested in (live or {}).items():
        columns = columns.unionByName(cat.live_columns(harvested, source))
        tables = tables.unionByName(cat.live_tables(harvested, source))
    keys = (
        cat.catalog_primary_keys(constraints, usage)
        .withColumnRenamed("server", "source")
        .unionByName(cat.lakehouse_primary_keys(lake).withColumnRenamed("catalog_name", "source"))
    )
    store = CatalogStore(spark, store_path or new_work_dir(spark, "catalog"))
    n = store.write(tables, columns, keys)
    return store.read("columns", n)


def scan_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``lake_main.research.study_persons`` through its catalog entry.

    The lakehouse table's rows are the folder's ``study_persons`` table.
    """
    from egress.sources.lakehouse import read_catalog_table

    def read(full_name: str) -> DataFrame:
        return _t(spark, folder, full_name.rsplit(".", 1)[-1])

    return read_catalog_table(spark, "lake_main.research.study_persons", _t(spark, folder, "lakehouse_tables"), read)
