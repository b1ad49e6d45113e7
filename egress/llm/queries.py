"""The operators applied to the tables of a folder, with production settings.

Each function takes a Spark session and a folder that holds ``documents``,
``labels``, ``pages`` or ``embeddings`` as Parquet, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.llm import (
    bpe,
    language,
    lines,
    main_text,
    mixing,
    near_vectors,
    phrases,
    sharding,
    simhash,
    toxicity,
    urls,
    weighted_sampling,
)
from egress.sources.tables import read_table

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes, equal texts together."""
    found = sharding.shard_by_bytes(read_table(spark, folder, "documents", ["doc_id", "text"]), shards=8)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by its nearest labelled examples."""
    return toxicity.score_documents(
        read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "labels", ["doc_id", "toxic"])
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's main language and label its spans."""
    return language.predict_languages(read_table(spark, folder, "documents", ["doc_id", "text", "lang"]))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return urls.judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), URL_RULES)


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), cosine=0.9)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them."""
    return weighted_sampling.compare_edits(read_table(spark, folder, "documents", ["doc_id", "text"]))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and return digests of both."""
    return bpe.token_digests(read_table(spark, folder, "documents", ["doc_id", "text"]))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that five or more documents share from all but one of them."""
    return lines.line_digests(read_table(spark, folder, "documents", ["doc_id", "text"]))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), words=4, distance=4)
    return found.select("doc_id", "fingerprint", "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources towards their weights, at one and a half times the words there are."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    mixed = mixing.mix_sources(documents, weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.times")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 best collocations of two and three words over all documents."""
    return phrases.collocations(read_table(spark, folder, "documents", ["text", "lang"]))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "content.text", "content.n_chars")
