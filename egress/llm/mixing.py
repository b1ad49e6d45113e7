"""Mix sources towards target weights by hash thresholds.

Every document has a fixed hash. A source takes all its documents as often as
its target holds its whole size, and once more those below a hash threshold.
The threshold comes from histograms: words are summed by source and leading
hash bits, the bucket in which the budget ends is cut into smaller buckets, and
so on until it holds one hash. No step sorts documents, and a smaller target
takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from egress.llm.frames import WORD, free_name, store, with_row_number

HASH_BITS = 60
STEP_BITS = 12


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source_no, source_size``: ``share`` of all words, dealt by weight.

    No target passes ``most`` times its source's size; what is cut off goes to
    the other sources by weight. ``share`` must be below ``most``.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(float(most))
    rate = 0.0
    while True:
        full = F.col("weight") * F.lit(rate) >= limit
        sums = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.sum("source_size").alias("words"),
        ).first()
        if not sums["weight"]:
            break
        new = (sums["words"] * share - sums["held"]) / sums["weight"]
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate))).drop("weight")


def hash_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source_no, threshold``: documents with a smaller ``hash`` come nearest to ``budget`` words.

    ``docs`` has ``source_no, hash, size`` and ``budgets`` has ``source_no, budget``.
    """
    done = None
    # ``base`` is the first hash of the bucket in which the budget ends.
    open_ = budgets.select("source_no", F.lit(0).cast("long").alias("base"), F.col("budget").alias("left"))
    inside = docs
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        bucket = F.shiftright("hash", shift)
        sums = inside.groupBy("source_no", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        upto = Window.partitionBy("source_no").orderBy("bucket")  # at most 2 ** STEP_BITS rows a source
        ends = (
            sums.join(open_, "source_no")
            .withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
            .withColumn("left", F.col("left") - F.col("before"))
        )
        ends = store(ends.select("source_no", "bucket", "words", "low", "high", "left"), "mix-bucket")
        single = ends.where("low = high").select(
            "source_no", (F.col("low") + F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0)).alias("threshold")
        )
        done = single if done is None else done.union(single)
        several = ends.where("low < high")
        if several.isEmpty():
            break
        open_ = several.select("source_no", F.shiftleft("bucket", shift).alias("base"), "left")
        keys = several.select("source_no", "bucket")
        inside = inside.withColumn("bucket", bucket).join(keys, ["source_no", "bucket"], "left_semi").drop("bucket")
    return done


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, into: str = "mix"
) -> DataFrame:
    """Add ``into``, a struct of ``size, source_size, target, times, taken``, to every row of ``docs``.

    ``size`` counts a text's words, ``times`` is how often the mix takes the
    document, and ``taken`` its words times that. Sources are weighed in order of
    their name, null last; a null source is a source of its own. Null and empty
    texts have size 0. Equal rows are taken alike, so each source comes as near to
    its target as whole documents allow.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mark = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = store(docs.select("source", size.alias("size"), mark.alias("hash")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_row_number(sizes, [F.asc_nulls_last("source")], "source_no")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(numbered, weights, share, most).withColumn("whole", whole)
    targets = store(targets.withColumnRenamed("source", "of_source"), "mix-targets")
    budgets = targets.select("source_no", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    narrow = rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select("source_no", "hash", "size")
    cuts = targets.join(hash_thresholds(narrow, budgets), "source_no", "left")
    cut = free_name(docs, "cut")
    cuts = store(cuts.select(F.struct(*cuts.columns).alias(cut)), "mix-cuts")
    part = F.when(mark < F.col(f"{cut}.threshold"), 1).otherwise(0)
    times = F.least(F.col(f"{cut}.whole") + part, F.lit(int(most))).cast("int")
    made = F.struct(
        size.alias("size"),
        F.col(f"{cut}.source_size").alias("source_size"),
        F.col(f"{cut}.target").alias("target"),
        times.alias("times"),
        (size * times).alias("taken"),
    )
    return docs.join(cuts, F.col("source").eqNullSafe(F.col(f"{cut}.of_source"))).withColumn(into, made).drop(cut)
