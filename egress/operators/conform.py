"""Extract requested columns and give them their portable types.

The catalog, not the data, decides every output type. Casts run in ANSI
mode, so a value that does not fit its declared type fails the job before
anything is published. All of it is one projection: it pipelines with the
scan and the write in a single stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UUID_TYPE_NAMES = ("UUID", "UNIQUEIDENTIFIER")
FINITE_DOUBLE = "finite double"


class MissingColumnsError(ValueError):
    """Requested columns the source table lacks."""

    def __init__(self, table: str, missing: Sequence[str], available: Sequence[str]):
        self.table, self.missing, self.available = table, list(missing), list(available)
        super().__init__(f"table {table!r} has no column(s) {self.missing}; available: {self.available}")


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


@dataclass(frozen=True)
class ColumnPlan:
    """How one output column is produced: its name, Spark type and source type name."""

    name: str
    spark_type: str
    source_type: str = ""
    nullable: bool = True


def extract_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Exactly the requested columns, in request order; names match case-sensitively."""
    have = df.columns
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(table, missing, have)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def _text_changes(c: Column, out: Column, spark_type: str) -> Column:
    """Whether readable text loses something in its declared type: digits, a time of day or a zone."""
    if spark_type.startswith("decimal"):
        scale = int(spark_type.rstrip(")").split(",")[1]) if "," in spark_type else 0
        digits = c.rlike(rf"^[^eE]*\.\d{{{scale}}}\d*[1-9]")
        return digits | (c.rlike("[eE]") & (out.cast("double") != c.try_cast("double")))
    if spark_type == "date":
        return c.rlike(r"\d[T ].*[1-9]")
    if spark_type == "timestamp":
        return c.rlike(r"\.\d{6}\d*[1-9]")
    if spark_type == "timestamp_ntz":
        return c.rlike(r"\.\d{6}\d*[1-9]") | c.rlike(r":\d+(\.\d*)?\s*([+-]|[A-Za-z])")
    return F.lit(False)


def _changes(c: Column, out: Column, source: T.DataType, spark_type: str) -> Column:
    """Whether a value that could be cast is another one now."""
    if isinstance(source, T.StringType):
        return _text_changes(c, out, spark_type)
    if isinstance(source, T.NumericType) and spark_type.split("(")[0] in NUMERIC_TYPES:
        same = out.eqNullSafe(c)
        # A float handed over as a double is the same value if both read alike.
        return ~(same | (out.cast("string") == c.cast("string"))) if spark_type == "float" else ~same
    if isinstance(source, T.NumericType) and spark_type == "boolean":
        return ~out.cast("int").eqNullSafe(c)
    if isinstance(source, (T.TimestampType, T.TimestampNTZType)) and spark_type == "date":
        return ~out.cast(source).eqNullSafe(c)
    return F.lit(False)


def conform_column(c: Column, plan: ColumnPlan, source: T.DataType | None = None) -> Column:
    """The column in its declared type; a value that the type cannot hold unchanged fails the run.

    ``source`` is the column's present type. This holds whatever the session
    says about casts. Text may be written in other ways (``007``, ``1.50``), but
    none of its digits, times or zones may be lost. A double fits ``float`` if it is
    one, or if it reads like one (``0.1``).
    """
    out = c.cast(plan.spark_type)
    if source is not None and source.simpleString() != plan.spark_type:
        out = c.try_cast(plan.spark_type)
        changed = out.isNull() | _changes(c, out, source, plan.spark_type)
        message = F.concat(F.lit(f"column {plan.name}: value does not fit {plan.spark_type}: "), c.cast("string"))
        out = F.when(c.isNotNull() & changed, F.raise_error(message)).otherwise(out)
    if plan.source_type.upper() in UUID_TYPE_NAMES:
        out = F.lower(out)
    return out.alias(plan.name)


def conform_types(df: DataFrame, plans: Sequence[ColumnPlan]) -> DataFrame:
    """Cast each column to its declared type; UUIDs are lower-cased; nulls stay null."""
    return df.select(*[conform_column(F.col(f"`{p.name}`"), p, df.schema[p.name].dataType) for p in plans])


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time, whatever the session time zone.

    Built from epoch microseconds and interval arithmetic on a zoneless
    timestamp, so no time-zone rule is consulted.
    """
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = (micros - days.cast("bigint") * F.lit(86_400_000_000)).cast("decimal(18,6)") / F.lit(1_000_000)
    return _epoch_ntz() + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)



def wall_clock_text(ts_ntz: Column) -> Column:
    """A zoneless timestamp's own wall-clock value as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Built from the zone-free cast to text with the fraction padded to six
    digits; formatting functions would pass through the session time zone
    and move wall clocks that fall in a daylight-saving gap.
    """
    s = ts_ntz.cast("string")
    base = F.substring_index(s, ".", 1)
    frac = F.when(s.contains("."), F.substring_index(s, ".", -1)).otherwise(F.lit(""))
    return F.concat(base, F.lit("."), F.rpad(frac, 6, "0"))


def utc_text(ts: Column) -> Column:
    """An instant as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return wall_clock_text(utc_wall_clock(ts))


def json_text(c: Column) -> Column:
    """Compact JSON text for arrays, maps and structs; null stays null."""
    return F.to_json(c)


def flat_encoding(df: DataFrame) -> DataFrame:
    """Values flat files can hold: nested values as JSON text, binary as upper-case hex."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = json_text(c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, nulls``: one pass over the table, one row per column."""
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    return agg.select(F.explode(pairs).alias("p")).select("p.column_name", F.col("p.nulls").cast("bigint").alias("nulls"))


def cast_failure_counts(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Per column, non-null values that would not fit a narrower type.

    A target is a Spark type, or ``finite double`` for doubles that must not
    be NaN or infinite. Nulls never fail; repeated rows count each time.
    """
    aggs = []
    for i, (name, target) in enumerate(targets.items()):
        c = F.col(f"`{name}`")
        if target == FINITE_DOUBLE:
            bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        else:
            bad = c.isNotNull() & c.try_cast(target).isNull()
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"f{i}"))
    agg = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"f{i}").alias("failures")) for i, n in enumerate(targets)])
    return agg.select(F.explode(pairs).alias("p")).select("p.column_name", F.col("p.failures").cast("bigint").alias("failures"))


def row_ids(df: DataFrame, key: Sequence[str] | None, load_id: str) -> DataFrame:
    """Add ``_dlt_load_id`` and a stable ``_dlt_id``.

    With a key the id is the SHA-256 of the key as compact JSON. Without one,
    identical rows are numbered 1..n and the number joins the row's own
    hash; identical rows are counted per input partition first, so even a
    group holding a third of the table is split across tasks.
    """
    if key:
        return df.withColumns(
            {"_dlt_load_id": F.lit(load_id), "_dlt_id": F.sha2(F.to_json(F.struct(*[F.col(f"`{k}`") for k in key])), 256)}
        )
    cols = df.columns
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols])), 256)
    tagged = df.withColumns({"_h": row_hash, "_part": F.spark_partition_id()})
    counted = tagged.groupBy("_h", "_part", *cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_h").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(w), F.lit(0))
    numbered = counted.withColumn("_off", offset).withColumn(
        "_i", F.explode(F.sequence(F.col("_off") + 1, F.col("_off") + F.col("_n")))
    )
    return numbered.select(
        *cols,
        F.lit(load_id).alias("_dlt_load_id"),
        F.sha2(F.concat_ws(":", "_h", F.col("_i").cast("string")), 256).alias("_dlt_id"),
    )
