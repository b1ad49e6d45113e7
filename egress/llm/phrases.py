"""Find phrases whose words occur together more often than by chance.

Frequent phrases are mined by partitioning. Each shard of documents is mined on
its own, at a support lowered to its share of the documents: a phrase that is
frequent in the whole must reach that in one shard at least. Longer phrases are
looked for only where all their parts may be frequent. What the shards find is
united, and a last pass over all documents counts these phrases exactly.

Until that last pass phrases are known by a hash. The hashes that are still
possible are kept in a bitmap of fixed size, which every task gets. A hash
that falls on another's bit only costs a useless count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.llm.frames import store
from egress.session import ship_package

# Bits in the bitmap of possible phrases: 16 MiB.
BITMAP_BITS = 1 << 27
# Bits of a phrase's hash. Phrases with the same hash are counted together until the last pass.
HASH_BITS = 40
# Bytes of text read before its languages are mined, each as one shard; a longer text is mined whole.
SHARD_BYTES = 12_000_000
# Rows read at once.
SLICE_ROWS = 1_000
# Parts of a language whose phrases are ranked on their own first.
RANKED_PARTS = 64
# A language's name where documents have none.
UNKNOWN = "und"

# ASCII letters are lower-cased, tabs separate words like spaces, and punctuation ends a piece.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, to spread hashes

FOUND = T.StructType([T.StructField("lang", T.StringType()), T.StructField("hash", T.LongType()), T.StructField("over", T.LongType())])
COUNTED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("count", T.LongType())])


class Shard:
    """The words of some documents of one language as numbers, with the end of each piece marked."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        pieces = b"\n".join(t.translate(_FOLD) for t in texts).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([b"\n " + pieces], pa.large_binary()), b" ").flatten().dictionary_encode()
        self.known = words.dictionary.to_numpy(zero_copy_only=False)
        codes = words.indices.to_numpy().astype(np.int64)
        ends, blank = (np.flatnonzero(self.known == w) for w in (b"\n", b""))
        codes = codes[~np.isin(codes, blank)]
        self.codes = np.where(np.isin(codes, ends), -1, codes)
        seed = pd.util.hash_array(np.array([lang.encode("utf-8", "surrogatepass")], dtype=object))[0]
        self.hashes = pd.util.hash_array(self.known) ^ seed

    def phrases(self, words: int) -> np.ndarray:
        """Where phrases of ``words`` words start."""
        inside = self.codes >= 0
        whole = inside[: len(inside) - words + 1].copy()
        for k in range(1, words):
            whole &= inside[k : len(inside) - words + 1 + k]
        return np.flatnonzero(whole)

    def hash(self, starts: np.ndarray, words: int) -> np.ndarray:
        """The hash of the phrase at each start."""
        value = np.full(len(starts), words, dtype=np.uint64)
        for k in range(words):
            value = (value ^ self.hashes[self.codes[starts + k]]) * _FACTOR
            value ^= value >> np.uint64(32)
        return value & np.uint64((1 << HASH_BITS) - 1)


def _possible(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _starts(shard: Shard, words: int, bitmap: np.ndarray) -> np.ndarray:
    """Where phrases start whose parts of one word less are all possible."""
    starts = shard.phrases(words)
    for part in (0, 1) if words > 1 else ():
        starts = starts[_possible(bitmap, shard.hash(starts + part, words - 1))]
    return starts


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[bytes]]]:
    """Language, number of its documents in all, and the texts of each shard of a task."""
    waiting: dict[str, tuple[int, list[bytes]]] = {}
    size = 0
    for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
        for text, lang, total in zip(*(batch.column(n).to_pylist() for n in ("text", "lang", "total"))):
            data = (text or "").encode("utf-8", "surrogatepass")
            if size and size + len(data) > SHARD_BYTES:
                yield from ((name, *part) for name, part in waiting.items())
                waiting, size = {}, 0
            waiting.setdefault(lang, (total, []))[1].append(data)
            size += len(data)
    yield from ((name, *part) for name, part in waiting.items())


def _mine(batches: Iterator[pa.RecordBatch], words: int, min_count: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases that reach a shard's lowered support, by how much they exceed what the shard could hide."""
    for lang, total, texts in _shards(batches):
        shard = Shard(lang, texts)
        support = math.ceil(min_count * len(texts) / total)
        hashes, counts = np.unique(shard.hash(_starts(shard, words, bitmap), words), return_counts=True)
        frequent = counts >= support
        hashes, over = hashes[frequent].view(np.int64), counts[frequent] - (support - 1)
        # One row without a hash says how many occurrences of any phrase this shard may hide.
        columns = [pa.array(np.append(hashes, 0), mask=np.append(np.zeros(len(hashes), bool), True)), pa.array(np.append(over, support - 1))]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(hashes) + 1), pa.string()), *columns], names=FOUND.names)


def _count(batches: Iterator[pa.RecordBatch], longest: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each possible phrase occurs in a shard; the empty phrase stands for any word."""
    for lang, _, texts in _shards(batches):
        shard = Shard(lang, texts)
        phrases, counts = [b""], [np.array([np.count_nonzero(shard.codes >= 0)])]
        for words in range(1, longest + 1):
            starts = _starts(shard, words, bitmap)
            hashes = shard.hash(starts, words)
            keep = _possible(bitmap, hashes)
            starts = starts[keep]
            # Numbers of the words tell phrases apart, not their hashes.
            columns = [shard.codes[starts + k] for k in range(words)]
            order = np.lexsort(columns)
            new = np.zeros(len(order), dtype=bool)
            new[:1] = True
            for column in columns:
                new[1:] |= column[order[1:]] != column[order[:-1]]
            first = np.flatnonzero(new)
            counts.append(np.diff(np.append(first, len(order))))
            parts = [shard.known[c[order[first]]] for c in columns]
            phrases += [b" ".join(p) for p in zip(*parts)]
        text = [p.decode("utf-8", "replace") for p in phrases]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(text), pa.string()), pa.array(text, pa.string()), pa.array(np.concatenate(counts))],
            names=COUNTED.names,
        )


def _bitmap_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the column ``hash``; at most ``BITMAP_BITS / 64`` rows reach the driver."""
    bit = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    parts = hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype="<i8")
    bitmap[parts.column("at").to_numpy()] = parts.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, phrase, count`` of all phrases of up to ``longest`` words that occur ``min_count`` times or more.

    ``docs`` needs ``text`` and ``lang``. Occurrences may overlap but never cross
    punctuation or a line's end. The empty phrase counts all words of a language.
    A null text counts as empty, a null language as ``und``; repeated rows count
    each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    slim = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    totals = store(slim.groupBy("lang").agg(F.count(F.lit(1)).alias("total")), "phrase-languages")
    rows = slim.join(totals, "lang")
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for words in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(bitmap)
        found = rows.mapInArrow(lambda batches, n=words, s=shared: _mine(batches, n, min_count, s.value), FOUND)
        # A shard names each hash once, so combining rows before they are shuffled would only cost memory.
        sums = store(found.repartition("hash").groupBy("lang", "hash").agg(F.sum("over").alias("over")), "phrase-hashes")
        hidden = sums.where("hash is null").select("lang", F.col("over").alias("hidden"))
        united = sums.where("hash is not null").join(F.broadcast(hidden), "lang")  # one row per language
        bitmap = bitmap | _bitmap_of(united.where(F.col("over") + F.col("hidden") >= min_count))
        shared.unpersist()
    shared = spark.sparkContext.broadcast(bitmap)
    counted = rows.mapInArrow(lambda batches: _count(batches, longest, shared.value), COUNTED)
    exact = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return store(exact.where((F.col("count") >= min_count) | (F.col("phrase") == "")), "phrases")


def _floor_score(both: Column, first: Column, rest: Column) -> Column:
    """``floor(1000000 * both**2 / (first * rest))`` without rounding; the products may pass 64 bits."""
    a, l, r = (c.cast("decimal(19,0)") for c in (both, first, rest))
    return F.call_function("div", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def _cuts(phrase: Column) -> Column:
    """Both parts of a phrase for every place to cut it."""
    words = F.split(phrase, " ")

    def cut(k: Column) -> Column:
        return F.struct(
            k.alias("k"),
            F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
            F.array_join(F.slice(words, k + 1, F.size(words) - k), " ").alias("rest"),
        )

    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)


def _inner(phrase: Column) -> Column:
    """The phrases of at least two words inside a phrase of three or more."""
    words = F.split(phrase, " ")

    def of_size(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))

    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_size))


def collocations(
    docs: DataFrame, longest: int = 3, min_count: int = 10, most: int = 2_000, covered_percent: int = 50
) -> DataFrame:
    """The best collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``min_count`` at
    least, is cut where its parts, which occur ``l`` and ``r`` times, explain it
    best; its score is ``a * a / (l * r)`` in millionths, rounded down. Phrases
    inside a longer one with ``covered_percent`` of their count or more are left
    out. Returns the first ``most`` of each language by score, then ``a``, then
    the phrase's UTF-8 bytes; ``n`` counts all words of the language. Null and
    empty texts add nothing, and tables without words give no rows.
    """
    counts = frequent_phrases(docs, longest, min_count)
    words = F.size(F.split("phrase", " "))
    parts = counts.where(F.col("phrase") != "")
    phrases = parts.where(words > 1).withColumnRenamed("count", "a")
    cuts = (
        phrases.select("lang", "phrase", "a", F.inline(_cuts(F.col("phrase"))))
        .join(parts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", _floor_score(F.col("a"), F.col("l"), F.col("r")))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = (
        phrases.where(words > 2)
        .select("lang", F.explode(_inner(F.col("phrase"))).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))
    )
    # Each of several parts of a language gives its first phrases, so that no task sorts a whole language.
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        free = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    ranked = free
    sizes = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
