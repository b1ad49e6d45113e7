"""Fingerprint texts by consistent weighted sampling of their words.

A text is a set of words weighted by how often they occur. For each sample every
word gets random numbers that depend on the word alone: two gamma variables ``r``
and ``c`` and a uniform ``b``. With weight ``w``, let ``t = floor(ln w / r + b)``;
the word with the smallest ``ln c - r (t - b) - r`` is the sample. Two texts draw
the same sample with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import bind, store, with_row_number

SAMPLES = 32
# Hexadecimal digits per sample in a fingerprint.
DIGITS = 4


def word_weights(text: Column) -> Column:
    """Pairs of word hash ``h`` and count ``w``, each word once."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))

    def ends(h: Column) -> Column:
        """The last position of each hash."""
        placed = F.transform(h, lambda x, at: F.struct(x.alias("h"), at.alias("at")))
        return F.filter(placed, lambda p: ~p["h"].eqNullSafe(F.get(h, p["at"] + 1)))

    def counts(last: Column) -> Column:
        return F.transform(
            last,
            lambda p, i: F.struct(
                p["h"].alias("h"), (p["at"] - F.coalesce(F.get(last, i - 1)["at"], F.lit(-1))).alias("w")
            ),
        )

    return bind(bind(hashes, ends), counts)


def _uniform(bits: Column, low: int, width: int) -> Column:
    """A number between 0 and 1, both exclusive, from ``width`` bits above ``low``."""
    part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def draw(word: Column, log_weight: Column, sample: int) -> Column:
    """What a word offers for one sample; the smallest offer of a text is taken."""
    first, second = F.xxhash64(word, F.lit(2 * sample)), F.xxhash64(word, F.lit(2 * sample + 1))
    r = -F.log(_uniform(first, 0, 21) * _uniform(first, 21, 21))
    b = _uniform(first, 42, 22)
    log_c = F.log(-F.log(_uniform(second, 0, 32) * _uniform(second, 32, 32)))
    return (log_c - r * (F.floor(log_weight / r + b) - b) - r).cast("float")


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys, copies, signature`` for each combination of ``keys`` in ``texts``, which has a column ``text``.

    Rows with equal keys must have equal texts; ``copies`` counts them. The
    signature has two bytes per sample, all zero for a text without words.
    """
    words = texts.select(*keys, F.posexplode_outer(word_weights(F.col("text"))).alias("at", "word"))
    words = words.select(
        *keys, F.coalesce("at", F.lit(0)).alias("at"), F.col("word.h").alias("h"), F.log("word.w").alias("log_w")
    )
    drawn = words.groupBy(*keys).agg(
        F.sum(F.when(F.col("at") == 0, 1).otherwise(0)).alias("copies"),
        *(F.min(draw(F.col("h"), F.col("log_w"), k)).alias(f"s{k}") for k in range(samples)),
    )
    digits = [
        F.lpad(F.hex(F.pmod(F.xxhash64(f"s{k}"), F.lit(16**DIGITS))), DIGITS, "0") for k in range(samples)
    ]
    blank = F.lit("0" * DIGITS * samples)
    signature = F.when(F.col("s0").isNull(), blank).otherwise(F.concat(*digits))
    return drawn.select(*keys, "copies", F.unhex(signature).alias("signature"))


def fingerprint(signature: Column) -> Column:
    return F.lower(F.hex(signature))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples that two fingerprints have in common."""
    at = [F.lit(DIGITS * k + 1) for k in range(samples)]
    same = [F.when(F.substring(a, k, F.lit(DIGITS)) == F.substring(b, k, F.lit(DIGITS)), 1.0).otherwise(0.0) for k in at]
    return sum(same[1:], same[0]) / samples


def followers(keys: DataFrame) -> DataFrame:
    """``key, cut, next_key``: each key of ``keys`` (``key, cut``) with the next larger one, after the largest the smallest."""
    rows = store(with_row_number(keys, [F.col("key")], "row"), "followers")
    total = max(rows.count(), 1)
    following = rows.select(F.col("key").alias("next_key"), F.pmod(F.col("row") - 1, F.lit(total)).alias("row"))
    return store(rows.join(following, "row").drop("row"), "followers")


def compare_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How far fingerprints tell an edited text from another document, for every row of ``docs``.

    A text is edited by replacing its last quarter with as many characters from
    the start of the next document by ``doc_id`` (all of them, if it has fewer).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty, and texts without words
    are alike. Where several rows share a ``doc_id``, the smallest start and the
    smallest fingerprint stand for the next document. A null ``doc_id`` comes first.
    """
    # Both joins below take the same columns, partitioned by a key that is never
    # null, so the texts are shuffled once.
    no_id = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce("doc_id", no_id).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.char_length("text") / 4).cast("int")
    links = followers(docs.groupBy("key").agg(F.max(cut).alias("cut")))
    starts = (
        docs.join(links.withColumnRenamed("key", "of").hint("shuffle_hash"), F.col("key") == F.col("next_key"))
        .select("of", F.substring("text", F.lit(1), F.col("cut")).alias("start"))
        .groupBy("of")
        .agg(F.min("start").alias("start"))
    )
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - cut), F.substring("start", F.lit(1), cut)
    )
    sides = F.array(
        F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text"))
    )
    texts = (
        docs.join(starts.hint("shuffle_hash"), F.col("key") == F.col("of"))
        .withColumn("edited", edited)
        .select(
            "key",
            F.char_length("text").cast("long").alias("n_chars"),
            F.xxhash64("text").alias("text_key"),
            F.unhex(F.sha2("edited", 256)).alias("edited_sha"),
            F.explode(sides).alias("one"),
        )
    )
    row = ["key", "n_chars", "text_key", "edited_sha"]
    made = store(signatures(texts.select(*row, "one.*"), [*row, "side"], samples), "signatures")
    own = made.where("side = 0").drop("side")
    changed = made.where("side = 1").select(*row, F.col("signature").alias("edited_signature"))
    following = (
        own.groupBy(F.col("key").alias("next_key"))
        .agg(F.min("signature").alias("next_signature"))
        .join(links, "next_key")
        .select("key", "next_signature")
    )
    result = own.join(changed, row).join(following, "key")
    one, other, next_ = (fingerprint(F.col(c)) for c in ("signature", "edited_signature", "next_signature"))
    return result.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(
        F.nullif("key", no_id).alias("doc_id"),
        "n_chars",
        F.lower(F.hex("edited_sha")).alias("edited_sha256"),
        one.alias("fingerprint"),
        other.alias("edited_fingerprint"),
        likeness(one, other, samples).alias("near_edited"),
        likeness(one, next_, samples).alias("near_next"),
    )
