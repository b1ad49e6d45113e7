"""Checks on extracted rows: NOT NULL, primary-key uniqueness, key estimates.

Files enforce no constraints, so the catalog's constraints are checked on the
data before release. Each check is one aggregation whose partial results
combine on the executors before any shuffle; a key value repeated by a third
of all rows still moves only one partial count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.operators.conform import null_counts

# Relative standard deviation asked of the distinct-count sketch (2^13
# registers, about 1.15% error): a 5% error is about four standard errors.
DISTINCT_RSD = 0.015


def check_not_null(df: DataFrame, table: str, not_null_columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, nulls`` for columns the source declares NOT NULL."""
    if not not_null_columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, nulls bigint")
    return null_counts(df, not_null_columns).select(F.lit(table).alias("table_name"), "column_name", "nulls")


def key_text(key: Sequence[str]):
    """Key values as decimal text joined by commas (nulls as empty)."""
    return F.concat_ws(",", *[F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("")) for k in key])


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once: ``table_name, key_value, occurrences``."""
    counted = df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), key_text(key).alias("key_value"), "occurrences"
    )


def key_uniqueness_estimate(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Exact row count and a sketch estimate of distinct key values, in one pass."""
    k = F.col(f"`{key[0]}`") if len(key) == 1 else F.xxhash64(*[F.col(f"`{c}`") for c in key])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(k, DISTINCT_RSD).cast("double").alias("distinct_keys_est"),
    ).select(F.lit(table).alias("table_name"), "rows", "distinct_keys_est")


def row_fingerprint(df: DataFrame):
    """A 96-bit fingerprint of each whole row (two independent hashes).

    The row's null pattern is hashed with its values (Spark's hashes skip
    nulls), so nulls, empty strings and shifted nulls all differ; values are
    hashed in their typed form, so timestamps compare to the microsecond.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("h1"), F.hash(nulls, *cols).alias("h2"))


def missing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """How many source rows have no equal row in ``copy``, each copy row matching once.

    Rows are compared by fingerprint: each side is reduced to counts per
    fingerprint (combined on the executors before the shuffle), so only
    fingerprints and counts move, never the rows themselves.
    """
    a = source.groupBy(row_fingerprint(source).alias("f")).agg(F.count(F.lit(1)).alias("n_src"))
    b = copy.groupBy(row_fingerprint(copy).alias("f")).agg(F.count(F.lit(1)).alias("n_copy"))
    joined = a.join(b, "f", "left")
    short = F.greatest(F.col("n_src") - F.coalesce(F.col("n_copy"), F.lit(0)), F.lit(0))
    return joined.agg(F.coalesce(F.sum(short), F.lit(0)).cast("bigint").alias("mismatches"))
