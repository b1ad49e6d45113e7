"""Profile the columns of tables without showing any value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longer values are counted by their digest.
LONG_VALUE = 64


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Text that two values of a column share exactly when they are equal; null stays null."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # 0.0 and -0.0 are equal
    elif isinstance(data_type, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(data_type, T.BinaryType):
        c = F.hex(c)
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        c = F.to_json(c, {"ignoreNullFields": "false"})
    text = c.cast("string")
    return F.when(F.octet_length(text) > LONG_VALUE, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(F.concat(F.lit("="), text))


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, rows, null_rows, distinct_values, single_values, top_rows`` for every column of ``df``.

    All columns are counted in one pass. Equal values are combined before they
    are shuffled, so a value that most rows share costs one row per task. Columns
    that are null throughout are included, and an empty table gives zeros.
    """
    fields = df.schema.fields
    values = F.array(*[F.struct(F.lit(i).alias("at"), value_text(F.col(f"`{f.name}`"), f.dataType).alias("value")) for i, f in enumerate(fields)])
    counts = df.select(F.inline(values)).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    profile = counts.groupBy("at").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("null_rows"),
        F.count_if(present).alias("distinct_values"),
        F.count_if(present & (F.col("n") == 1)).alias("single_values"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_rows"),
    )
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "at int, column_name string")
    measures = ["rows", "null_rows", "distinct_values", "single_values", "top_rows"]
    return names.join(profile, "at", "left").select(
        "column_name", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures]
    )
