"""Collocations against counting every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from egress.llm import phrases

COLUMNS = "text string, lang string"


def all_collocations(rows, min_count=10, most=2_000):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        around = Counter()
        for p, a in frequent.items():
            for inner in (p[:2], p[1:]) if len(p) == 3 else ():
                around[inner] = max(around[inner], a)
        scored = []
        for p, a in frequent.items():
            if 100 * around[p] < 50 * a:
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def invented_rows():
    """Invented texts over a small vocabulary, with odd rows: nulls, blanks, tabs, non-ASCII capitals."""
    rng = random.Random(5)
    vocabulary = ["red", "Red", "house", "ÉTÉ", "été", "of", "the", "a\x00b", "x-y", "tall", "tree", "9"]
    rows = []
    for _ in range(600):
        words = rng.choices(vocabulary, weights=range(1, 13), k=rng.randint(0, 30))
        rows.append((rng.choice([" ", "\t", "  "]).join(words).replace("tree ", rng.choice(["tree. ", "tree\n", "tree "])), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", "de"), (" .,;\n", None), ("alone", "it")]


@pytest.mark.parametrize("parts", [1, 7])
def test_collocations_match_brute_force(spark, invented_rows, parts):
    docs = spark.createDataFrame(invented_rows, COLUMNS).repartition(parts)
    got = sorted(tuple(r) for r in phrases.collocations(docs).collect())
    assert got == all_collocations(invented_rows) and len(got) > 50


def test_small_shards_lose_nothing(spark, invented_rows, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 500)
    docs = spark.createDataFrame(invented_rows, COLUMNS)
    got = sorted(tuple(r) for r in phrases.collocations(docs, most=5).collect())
    assert got == all_collocations(invented_rows, most=5)


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, l, r = 4 * 10**12 + 1, 5 * 10**12 + 3, 4 * 10**12 + 7
    score = spark.range(1).select(phrases._floor_score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
    assert score == 10**6 * a * a // (l * r)


def test_no_words_give_no_rows(spark, odd_documents):
    assert phrases.collocations(odd_documents.limit(0)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("", "en")], COLUMNS)).count() == 0
    assert {r["lang"] for r in phrases.collocations(odd_documents).collect()} == {"en"}
