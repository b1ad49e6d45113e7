"""Helpers the operators share: stored intermediate tables, row numbers, text mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.session import new_work_dir, ship_package

# Rows whose texts are worked on at once.
SLICE_ROWS = 2_000
# Anything but ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on
    the executors that made it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 0, without gaps, in the given order.

    Rows are sorted by range, so no task sees more than its own range; only
    the row count of each range is summed up in one place.
    """
    at = free_name(df, "_at")
    placed = store(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()),
        "row-number",
    )
    part = F.shiftright(at, 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    position = F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(starts), part == F.col("_part"))  # one row per partition of the sort
        .withColumn(name, F.col("_start") + position)
        .drop(at, "_part", "_start")
    )


def map_texts(
    df: DataFrame,
    function: Callable[[list[str | None]], list[pa.Array]],
    schema: T.StructType,
    into: str,
    text: str = "text",
) -> DataFrame:
    """Add a struct column ``into`` that ``function`` computes from each batch of texts.

    ``function`` takes a list of texts and returns one Arrow array per field of
    ``schema``. Every other column passes through unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(df.sparkSession)
    fields = list(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Short slices bound what a task holds besides the batch itself.
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            made = function(batch.column(names.index(text)).to_pylist())
            arrays = [a.cast(f.type) if a.type != f.type else a for a, f in zip(made, fields)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(arrays, fields=fields)], names=[*names, into]
            )

    names = df.columns
    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(into, schema)]))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
