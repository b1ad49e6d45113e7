"""Describe tables from the session's live catalog, without reading any row.

The driver asks the catalog for each schema's tables and their columns, several
schemas at a time; only descriptions travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

UNREADABLE = "unreadable"
COLUMNS = (
    "schema_name string, table_name string, table_description string, column_name string, position int, "
    "data_type string, is_nullable boolean, description string, error string"
)


def _schema_rows(spark: SparkSession, schema: str) -> list[tuple]:
    catalog, rows = spark.catalog, []
    try:
        for table in catalog.listTables(schema):
            if table.isTemporary:
                continue
            name = ".".join(f"`{part.replace('`', '``')}`" for part in (schema, table.name))
            for position, c in enumerate(catalog.listColumns(name), 1):
                described = (schema, table.name, table.description or "", c.name, position)
                rows.append((*described, c.dataType.lower(), c.nullable, c.description or "", None))
    except PySparkException:
        return [(schema, *[None] * 7, UNREADABLE)]
    return rows


def harvest_catalog(spark: SparkSession, schemas: Sequence[str], at_once: int = 8) -> DataFrame:
    """One row per column of each schema; a schema that cannot be read gives one row that says so."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        found = pool.map(lambda schema: _schema_rows(spark, schema), dict.fromkeys(schemas))
        return spark.createDataFrame([row for rows in found for row in rows], COLUMNS)
