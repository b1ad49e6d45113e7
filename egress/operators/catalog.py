"""Source and destination catalogs as DataFrames.

SQL sources are described by ``information_schema`` rows (tables, columns,
constraints, key usage) gathered from every server; lakehouse sources by one
catalog answer per table, with its columns and constraints nested. These
operators flatten both into the control tables the release steps join
against: one row per table, per column, per key column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.functions import types as ty

SYSTEM_SCHEMAS = ("information_schema", "pg_catalog", "pg_toast", "cron")


def _blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def sql_type_name(dialect: Column, data_type: Column, udt_name: Column) -> Column:
    """PostgreSQL reports the usable type in ``udt_name``; other dialects in ``data_type``."""
    return F.when(dialect == "postgresql", udt_name).otherwise(data_type)


def catalog_tables(source_tables: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    """One row per SQL and lakehouse table with its and its schema's description."""
    sql = source_tables.select(
        F.col("server").alias("source"),
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "table_type",
        _blank_if_null(F.col("table_comment")).alias("description"),
        F.lit("").alias("schema_description"),
    )
    lake = lakehouse_tables.select(
        F.col("catalog_name").alias("source"),
        "schema_name",
        F.col("name").alias("table_name"),
        "table_type",
        _blank_if_null(F.col("comment")).alias("description"),
        _blank_if_null(F.col("schema_comment")).alias("schema_description"),
    )
    return sql.unionByName(lake)


def catalog_columns(source_columns: DataFrame) -> DataFrame:
    """One row per SQL column, as describe and package read it."""
    return source_columns.select(
        "server",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("position"),
        sql_type_name(F.col("dialect"), F.col("data_type"), F.col("udt_name")).alias("data_type"),
        (F.col("is_nullable") == "YES").alias("is_nullable"),
        _blank_if_null(F.col("column_comment")).alias("description"),
    )


def lakehouse_column_rows(lakehouse_tables: DataFrame) -> DataFrame:
    """Explode the nested column lists: one row per element, position 1-based."""
    exploded = lakehouse_tables.select(
        "catalog_name",
        "schema_name",
        F.col("name").alias("table_name"),
        F.posexplode("columns").alias("pos", "c"),
    )
    return exploded.select(
        "catalog_name",
        "schema_name",
        "table_name",
        F.col("c.name").alias("column_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.type_name").alias("data_type"),
        F.col("c.type_text").alias("type_text"),
        F.col("c.type_precision").alias("numeric_precision"),
        F.col("c.type_scale").alias("numeric_scale"),
        F.col("c.nullable").alias("is_nullable"),
        _blank_if_null(F.col("c.comment")).alias("description"),
    )


def lakehouse_columns(lakehouse_tables: DataFrame) -> DataFrame:
    return lakehouse_column_rows(lakehouse_tables).select(
        "catalog_name",
        "schema_name",
        "table_name",
        "column_name",
        "position",
        "data_type",
        "type_text",
        "is_nullable",
        "description",
    )


def catalog_base_tables(source_tables: DataFrame, destination_server: str) -> DataFrame:
    """The destination database's own base tables: no views, no system schemas."""
    return (
        source_tables.where(
            (F.col("server") == destination_server)
            & (F.col("table_type") == "BASE TABLE")
            & ~F.col("table_schema").isin(*SYSTEM_SCHEMAS)
        )
        .select(F.col("table_schema").alias("schema_name"), "table_name")
        .dropDuplicates(["schema_name", "table_name"])
    )


def catalog_primary_keys(source_constraints: DataFrame, source_key_usage: DataFrame) -> DataFrame:
    """Primary-key columns per SQL table, in key order.

    The join includes the table name, so tables whose constraints share a
    name (MySQL calls every primary key ``PRIMARY``) never share key columns.
    """
    keys = ["server", "table_schema", "table_name", "constraint_name"]
    pk = source_constraints.where(F.col("constraint_type") == "PRIMARY KEY").select(*keys).dropDuplicates()
    return pk.join(source_key_usage.select(*keys, "column_name", "ordinal_position"), keys).select(
        "server",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("key_position"),
    )


def lakehouse_primary_keys(lakehouse_tables: DataFrame) -> DataFrame:
    """Child columns of the first listed primary-key constraint, 1-based."""
    first_pk = F.try_element_at(
        F.filter(F.col("table_constraints"), lambda c: c["primary_key_constraint"].isNotNull()), F.lit(1)
    )
    with_pk = lakehouse_tables.select(
        "catalog_name",
        "schema_name",
        F.col("name").alias("table_name"),
        first_pk["primary_key_constraint"]["child_columns"].alias("key_columns"),
    )
    return with_pk.select(
        "catalog_name", "schema_name", "table_name", F.posexplode("key_columns").alias("pos", "column_name")
    ).select(
        "catalog_name",
        "schema_name",
        "table_name",
        "column_name",
        (F.col("pos") + 1).cast("int").alias("key_position"),
    )


def sql_type_inputs(source_columns: DataFrame) -> DataFrame:
    """SQL columns with the fields the type plan reads."""
    return source_columns.select(
        F.col("server").alias("source"),
        "dialect",
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        sql_type_name(F.col("dialect"), F.col("data_type"), F.col("udt_name")).alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
    )


def lakehouse_type_inputs(lakehouse_tables: DataFrame) -> DataFrame:
    return lakehouse_column_rows(lakehouse_tables).select(
        F.col("catalog_name").alias("source"),
        F.lit(ty.LAKEHOUSE_DIALECT).alias("dialect"),
        "schema_name",
        "table_name",
        "column_name",
        F.col("data_type").alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
    )


def type_inputs(source_columns: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    return sql_type_inputs(source_columns).unionByName(lakehouse_type_inputs(lakehouse_tables))


def catalog_type_plan(source_columns: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    """The portable Spark type of every SQL and lakehouse column."""
    cols = ty.with_spark_type(type_inputs(source_columns, lakehouse_tables))
    return cols.select("source", "schema_name", "table_name", "column_name", "spark_type")


def conform_decimal(source_columns: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    """Exact decimal types for decimal and numeric columns, or string beyond Spark's range."""
    sql = source_columns.select(
        F.col("server").alias("source"),
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("data_type").alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
    )
    lake = lakehouse_column_rows(lakehouse_tables).select(
        F.col("catalog_name").alias("source"),
        "schema_name",
        "table_name",
        "column_name",
        F.col("data_type").alias("type_name"),
        "type_text",
        "numeric_precision",
        "numeric_scale",
    )
    cols = sql.unionByName(lake).where(F.upper("type_name").isin(*ty.DECIMAL_NAMES))
    return cols.select(
        "source",
        "schema_name",
        "table_name",
        "column_name",
        ty.decimal_type(F.col("type_text"), F.col("numeric_precision"), F.col("numeric_scale")).alias("spark_type"),
    )


def unmapped_source_types(source_columns: DataFrame, lakehouse_tables: DataFrame) -> DataFrame:
    """Type names that reach ``string`` only through the default, with column counts."""
    cols = ty.with_spark_type(type_inputs(source_columns, lakehouse_tables), default_flag="_default")
    unmapped = cols.where(F.col("_default"))
    return (
        unmapped.groupBy(ty.normalise_dialect(F.col("dialect")).alias("dialect"), F.upper("type_name").alias("type_name"))
        .agg(F.count(F.lit(1)).alias("columns"))
    )


def catalog_unreadable_tables(
    source_tables: DataFrame, source_columns: DataFrame, lakehouse_tables: DataFrame, destination_server: str
) -> DataFrame:
    """Source tables with no readable column, so describe can warn about them."""
    keys = ["server", "table_schema", "table_name"]
    sql = (
        source_tables.where(F.col("server") != destination_server)
        .select(*keys)
        .join(source_columns.select(*keys).distinct(), keys, "left_anti")
        .select(F.col("server").alias("source"), F.col("table_schema").alias("schema_name"), "table_name")
    )
    lake = lakehouse_tables.where(F.coalesce(F.size("columns"), F.lit(-1)) <= 0).select(
        F.col("catalog_name").alias("source"), "schema_name", F.col("name").alias("table_name")
    )
    return sql.unionByName(lake).dropDuplicates().withColumn("reason", F.lit("no columns"))


def shared_constraint_names(source_constraints: DataFrame) -> DataFrame:
    """Constraint names that several tables of one schema use."""
    grouped = source_constraints.groupBy("server", F.col("table_schema").alias("schema_name"), "constraint_name").agg(
        F.countDistinct("table_name").alias("tables"),
        F.min("constraint_type").alias("min_type"),
        F.max("constraint_type").alias("max_type"),
    )
    return grouped.where(F.col("tables") >= 2).select(
        "server",
        "schema_name",
        "constraint_name",
        "tables",
        F.when(F.col("min_type") == F.col("max_type"), F.col("min_type")).otherwise(F.lit("mixed")).alias("constraint_type"),
    )


def unified_columns(
    source_columns: DataFrame,
    source_constraints: DataFrame,
    source_key_usage: DataFrame,
    lakehouse_tables: DataFrame,
) -> DataFrame:
    """All SQL and lakehouse columns in one shape, with key positions."""
    sql = source_columns.select(
        F.col("server").alias("source"),
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("position"),
        F.upper(sql_type_name(F.col("dialect"), F.col("data_type"), F.col("udt_name"))).alias("data_type"),
        (F.col("is_nullable") == "YES").alias("is_nullable"),
        _blank_if_null(F.col("column_comment")).alias("description"),
    )
    sql_keys = catalog_primary_keys(source_constraints, source_key_usage).withColumnRenamed("server", "source")
    lake = lakehouse_column_rows(lakehouse_tables).select(
        F.col("catalog_name").alias("source"),
        "schema_name",
        "table_name",
        "column_name",
        "position",
        F.upper("data_type").alias("data_type"),
        F.coalesce(F.col("is_nullable"), F.lit(False)).alias("is_nullable"),
        "description",
    )
    lake_keys = lakehouse_primary_keys(lakehouse_tables).withColumnRenamed("catalog_name", "source")
    cols = sql.unionByName(lake)
    keys = sql_keys.unionByName(lake_keys).groupBy("source", "schema_name", "table_name", "column_name").agg(
        F.min("key_position").alias("key_position")
    )
    return cols.join(keys, ["source", "schema_name", "table_name", "column_name"], "left").select(
        "source",
        "schema_name",
        "table_name",
        "column_name",
        "position",
        "data_type",
        "is_nullable",
        "key_position",
        "description",
    )


def live_columns(harvested: DataFrame, source: str) -> DataFrame:
    """Readable columns of a live catalog in the shape of ``unified_columns``; it declares no keys."""
    return harvested.where("error is null").select(
        F.lit(source).alias("source"),
        "schema_name",
        "table_name",
        "column_name",
        "position",
        F.upper("data_type").alias("data_type"),
        "is_nullable",
        F.lit(None).cast("int").alias("key_position"),
        "description",
    )


def live_tables(harvested: DataFrame, source: str) -> DataFrame:
    """Tables of a live catalog in the shape of ``catalog_tables``."""
    described = F.col("table_description").alias("description")
    return (
        harvested.where("error is null")
        .select(F.lit(source).alias("source"), "schema_name", "table_name", F.lit(None).cast("string").alias("table_type"), described)
        .distinct()
        .withColumn("schema_description", F.lit(""))
    )
