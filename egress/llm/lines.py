"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and with ASCII letters
in lower case. Keys are hashed and counted per document before anything is
shuffled, so a line that a third of all documents hold is one row per task.
The result is one run-length encoded bitmap per document that tells which lines
stay; texts are only put together again where a caller asks for them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import bind, free_name, store

BLANKS = " \t\n\x0b\f\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def kept_runs(dropped: Column, lines: Column) -> Column:
    """Runs (``start, length``) of the ``lines`` positions that the sorted ``dropped`` leave."""
    def runs(ends: Column) -> Column:
        # Between each pair of neighbouring ends lies a run.
        return F.transform(
            F.slice(ends, F.lit(2), F.size(ends) - 1),
            lambda end, i: F.struct((F.get(ends, i) + 1).alias("start"), (end - F.get(ends, i) - 1).alias("length")),
        )

    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(lines))
    return F.filter(bind(ends, runs), lambda r: r["length"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` in the runs ``keep``, joined again; all of them where ``keep`` is null."""
    kept = bind(
        split_lines(text),
        lambda lines: F.flatten(F.transform(keep, lambda r: F.slice(lines, r["start"] + 1, r["length"]))),
    )
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))


def drop_shared_lines(
    docs: DataFrame, into: str = "lines", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add ``into``, a struct of ``n_lines, n_dropped, keep``, to every row of ``docs``.

    Lines whose key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` rows stay only in the largest ``doc_id`` that holds the key,
    there as often as they occur. ``keep`` lists the runs of lines that stay and is
    null where all do. A null text has one empty line. Rows without ``doc_id``
    come before all others; if only they hold a key, its lines stay.
    """
    doc_id, text_key, gone, count = (free_name(docs, n) for n in ("of_doc_id", "of_text", "gone", "line_count"))

    def long_lines(text: Column) -> Column:
        placed = F.transform(split_lines(text), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
        keyed = F.transform(
            F.filter(placed, lambda p: F.char_length(p["line"]) >= min_chars),
            lambda p: F.struct(p["at"].alias("at"), line_key(p["line"]).alias("key")),
        )
        return F.transform(
            F.filter(keyed, lambda p: F.char_length(p["key"]) >= min_chars),
            lambda p: F.struct(p["at"].alias("at"), F.xxhash64(p["key"]).alias("k1"), F.hash(p["key"]).alias("k2")),
        )

    rows = store(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), long_lines(F.col("text")).alias("held")).where(
            F.size("held") > 0
        ),
        "line-keys",
    )
    keys = F.array_distinct(F.transform("held", lambda h: F.struct(h["k1"].alias("k1"), h["k2"].alias("k2"))))
    shared = store(
        rows.select("doc_id", F.explode(keys).alias("key"))
        .groupBy("key.k1", "key.k2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where((F.col("documents") >= min_documents) & F.col("keeper").isNotNull())
        .drop("documents"),
        "shared-lines",
    )
    dropped = store(
        rows.select("doc_id", "text_key", F.explode("held").alias("line"))
        .select("doc_id", "text_key", "line.*")
        .join(shared, ["k1", "k2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set("at")).alias(gone)),
        "dropped-lines",
    )
    dropped = dropped.withColumnsRenamed({"doc_id": doc_id, "text_key": text_key})
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_key))
    n = F.size(split_lines(F.col("text")))
    return (
        docs.join(dropped, same, "left")
        .withColumn(count, n)
        .withColumn(
            into,
            F.struct(
                F.col(count).cast("long").alias("n_lines"),
                F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
                F.when(F.col(gone).isNotNull(), kept_runs(F.col(gone), F.col(count))).alias("keep"),
            ),
        )
        .drop(doc_id, text_key, gone, count)
    )


def line_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every row of ``docs``."""
    found = drop_shared_lines(docs.select("doc_id", "text"))
    kept = kept_text(F.col("text"), F.col("lines.keep"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(kept, 256).alias("kept_sha256"))
