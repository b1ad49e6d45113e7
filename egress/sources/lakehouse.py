"""Read a lakehouse table by its catalog entry.

A table addressed as ``catalog.schema.table`` is read through the session's
catalog (or any reader given) and shaped by its catalog answer: columns in
catalog position order, each cast to the portable type of its catalog type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.functions import types as ty
from egress.operators.catalog import lakehouse_column_rows
from egress.operators.conform import ColumnPlan, conform_types, extract_columns


def catalog_table_plan(lakehouse_tables: DataFrame, full_name: str) -> list[ColumnPlan]:
    """The table's columns in position order with their types (catalog metadata only)."""
    cols = lakehouse_column_rows(lakehouse_tables.where(F.col("full_name") == full_name))
    typed = ty.with_spark_type(cols.withColumn("dialect", F.lit(ty.LAKEHOUSE_DIALECT)), type_name="data_type")
    rows = sorted(
        typed.select("column_name", "position", "data_type", "is_nullable", "spark_type").collect(),
        key=lambda r: r["position"],
    )
    if not rows:
        raise LookupError(f"no columns for lakehouse table {full_name!r}")
    return [ColumnPlan(r["column_name"], r["spark_type"], r["data_type"] or "", bool(r["is_nullable"])) for r in rows]


def read_catalog_table(
    spark: SparkSession,
    full_name: str,
    lakehouse_tables: DataFrame,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Every row of ``catalog.schema.table``, typed and ordered by its catalog entry."""
    plan = catalog_table_plan(lakehouse_tables, full_name)
    src = (read or spark.read.table)(full_name)
    return conform_types(extract_columns(src, full_name, [p.name for p in plan]), plan)
