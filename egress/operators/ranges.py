"""Plan bounded pieces of a large table and size its output files.

``plan_key_ranges`` cuts a table's key range into contiguous pieces of about
a target row count, so a database table can be read by many tasks at once,
each with its own ``WHERE lower <= key < upper``. It range-partitions the
keys once and gives each partition the running total of the partitions
before it (one number per partition reaches the driver); no step sees more
than its own partition. The final window runs over one row per piece.

``estimate_csv_row_bytes`` measures encoded CSV rows on a sample to choose
how many rows fit into one output file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from egress.session import materialize

PIECE_ROWS = 200_000
FILE_BYTES = 100 * 1024 * 1024
SAMPLE_ROWS = 200_000


# Keys per range partition when planning pieces; bounds a task's sort.
KEYS_PER_PARTITION = 4_000_000


def plan_key_ranges(df: DataFrame, key: str, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``piece, lower, upper, rows``: contiguous key ranges of about ``piece_rows`` rows.

    ``lower`` is inclusive, ``upper`` exclusive and null for the last piece.
    All rows of one key value fall into one piece. Keys are counted before they
    are shuffled by range, so a frequent key is one row there; each partition
    then knows how many rows come before it.
    """
    spark = df.sparkSession
    counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(spark, counted)
    parts = max(1, spark.sparkContext.defaultParallelism, math.ceil(counted.count() / KEYS_PER_PARTITION))
    ranged = materialize(
        spark,
        counted.repartitionByRange(parts, "key").sortWithinPartitions("key").withColumn("pid", F.spark_partition_id()),
    )
    totals = {r["pid"]: r["t"] for r in ranged.groupBy("pid").agg(F.sum("n").alias("t")).collect()}
    offsets, running = {}, 0
    for pid in sorted(totals):
        offsets[pid] = running
        running += totals[pid]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Keys arrive sorted within the partition; a key's first row decides its piece.
        seen = 0
        for b in batches:
            if b.empty:
                continue
            before = offsets[int(b["pid"].iloc[0])] + seen + b["n"].cumsum() - b["n"]
            seen += int(b["n"].sum())
            yield pd.DataFrame({"key": b["key"], "n": b["n"], "slot": before // piece_rows})

    slots = ranged.mapInPandas(assign, f"key {df.schema[key].dataType.simpleString()}, n bigint, slot bigint")
    pieces = slots.groupBy("slot").agg(F.min("key").alias("lower"), F.sum("n").alias("rows"))
    w = Window.orderBy("slot")
    return pieces.select(
        (F.row_number().over(w) - 1).cast("int").alias("piece"),
        "lower",
        F.lead("lower").over(w).alias("upper"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def _csv_row_bytes(encoded: DataFrame, csv_options: dict[str, str]) -> Column:
    """UTF-8 bytes of each row of ``encoded`` as CSV, line end included."""
    opts = {k: v for k, v in csv_options.items() if k not in ("header", "compression")}
    # A row of nulls renders as a blank line, which to_csv returns as null
    # although it declares a non-null result; a fixed last field (",x", two
    # bytes) keeps every rendered line non-blank.
    padded = F.struct(*[F.col(f"`{c}`") for c in encoded.columns], F.lit("x").alias("_pad"))
    return F.octet_length(F.to_csv(padded, opts)) - 2 + 1


def estimate_csv_row_bytes(
    encoded: DataFrame, csv_options: dict[str, str], sample_rows: int = SAMPLE_ROWS
) -> tuple[float, int]:
    """``(mean UTF-8 bytes of one CSV row, line end included; row count)``.

    The mean comes from a uniform sample of about ``sample_rows`` rows, the whole
    table when smaller. ``encoded`` must hold only flat values (see ``flat_encoding``).
    """
    line_bytes = _csv_row_bytes(encoded, csv_options)
    total = encoded.count()
    if total == 0:
        return 1.0, 0
    fraction = min(1.0, sample_rows / total)
    sample = encoded if fraction >= 1.0 else encoded.sample(fraction=fraction, seed=17)
    row = sample.agg(F.avg(line_bytes).alias("b")).first()
    return float(row["b"] or 1.0), total


def rows_per_file(avg_row_bytes: float, file_bytes: int = FILE_BYTES) -> int:
    return max(1, int(math.floor(file_bytes / max(avg_row_bytes, 1.0))))
