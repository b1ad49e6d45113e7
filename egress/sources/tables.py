"""Read the named Parquet tables of a folder.

A folder of ``<name>.parquet`` tables stands for one source: the catalog
tables (``source_columns`` and friends), the release control tables and the
research schema's data. Columns are selected by name so that only they reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
