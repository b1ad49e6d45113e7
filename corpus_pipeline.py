"""Prepare a training corpus from a table of documents.

The stages run in order. Each takes all documents that the one before kept and
is written as Parquet before the next one starts, so a run that loses executors
repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.llm import bpe, language, lines, mixing, simhash
from egress.llm.frames import free_name, store
from egress.sources.tables import read_table


def label_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Write each text's main language into ``lang`` and keep the ``languages`` asked for, by default all.

    Languages are learnt from the documents that carry a label. A text may mix
    any number of them; one without a letter has none and is dropped.
    """
    into = free_name(docs, "language")
    found = language.detect(docs, language.train_or_blank(docs), into)
    known = F.col(f"{into}.spans").isNotNull() & (F.size(f"{into}.spans") > 0)
    wanted = known if languages is None else known & F.col(f"{into}.lang").isin(*languages)
    return found.where(wanted).withColumn("lang", F.col(f"{into}.lang")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that five or more documents share, except in one of them.

    ``n_chars`` follows the text. Documents stay, also when no line is left.
    """
    into = free_name(docs, "lines")
    found = lines.drop_shared_lines(docs, into)
    changed = F.col(f"{into}.keep").isNotNull()
    text = F.when(changed, lines.kept_text(F.col("text"), F.col(f"{into}.keep"))).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    return found.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the smallest ``doc_id``."""
    return simhash.keep_first(docs, words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target share of words."""
    into = free_name(docs, "mix")
    mixed = mixing.mix_sources(docs, into=into)
    return mixed.withColumn(into, F.explode(F.array_repeat(F.lit(1), F.col(f"{into}.times")))).drop(into)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; returns ``doc_id, source, lang, n_tokens, ids``."""
    into = free_name(docs, "tokens")
    found = bpe.encode(docs.select("doc_id", "source", "lang", "text"), into=into)
    ids = F.col(f"{into}.ids")
    return found.select("doc_id", "source", "lang", F.size(ids).alias("n_tokens"), ids.alias("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", label_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
