"""What each stage of the corpus pipeline does to its documents."""

from __future__ import annotations

import json
import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def mixed_languages(spark):
    # Made up for the test: one word each of Latin, Greek and Cyrillic letters, some labels missing or wrong.
    words = {"en": "water ", "el": "νερό ", "ru": "вода "}
    rows = [(10 * k + n, w * 50, lang, "a", 0) for k, (lang, w) in enumerate(words.items()) for n in range(4)]
    rows += [(50, "νερό " * 60, None, "a", 0), (51, "вода " * 60, "en", "a", 0), (52, "12 !", "en", "a", 0)]
    rows += [(53, "".join(w * 50 for w in words.values()), None, "a", 0)]
    return spark.createDataFrame(rows, COLUMNS)


def test_language_stage_labels_and_chooses(spark, mixed_languages):
    found = corpus_pipeline.label_languages(spark, mixed_languages, "")
    langs = {r["doc_id"]: r["lang"] for r in found.collect()}
    assert found.columns == mixed_languages.columns
    assert langs[50] == "el" and langs[51] == "ru" and 52 not in langs and 53 in langs
    chosen = corpus_pipeline.label_languages(spark, mixed_languages, "", languages=["el"])
    assert {50, 10, 11, 12, 13} <= {r["doc_id"] for r in chosen.collect()} <= {50, 53, 10, 11, 12, 13}


def test_shared_lines_leave_the_text(spark):
    line = "this line of more than forty characters stands in many documents"
    rows = [(k, f"own {k}\n{line}\nend", "en", "a", 99) for k in range(5)] + [(9, None, "en", "a", None)]
    kept = corpus_pipeline.drop_shared_lines(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept}
    assert texts[4] == (f"own 4\n{line}\nend", 99) and texts[9] == (None, None)
    assert all(texts[k] == (f"own {k}\nend", 9) for k in range(4))


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(7, text, "en", "a", 0), (3, text, "en", "b", 0), (5, text + " more", "en", "a", 0), (8, "quite another text", "en", "a", 0)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {r["doc_id"] for r in kept} == {3, 8}


def test_mix_repeats_whole_documents(spark):
    rows = [(k, "some words here", "en", "ab"[k % 2], 0) for k in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    times = {s: sum(r["source"] == s for r in mixed) for s in "ab"}
    # Weights 5 and 2 share 600 documents, but no source gives more than twice its own.
    assert times == pytest.approx({"a": 400, "b": 200}, abs=3)


def test_encoding_stage_gives_the_tokens(spark, odd_documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(json.dumps(json.load(f)))
    encoded = corpus_pipeline.encode(spark, odd_documents, "")
    assert encoded.columns == ["doc_id", "source", "lang", "n_tokens", "ids"]
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    for row in encoded.collect():
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["ids"])
