"""Runs of repeated words against a brute-force search over all periods."""

from __future__ import annotations

import random

import pytest

from egress.llm import runs


def all_runs(words, min_words=runs.MIN_WORDS):
    """Every maximal repetition as ``start, length, period``, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(min_words, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def invented_text(rng):
    """A text of few different words in which some stretches repeat earlier ones."""
    n = rng.randint(0, 250)
    words = [str(rng.randrange(rng.choice([1, 2, 3, 20]))) for _ in range(n)]
    for _ in range(rng.randint(0, 4) if n else 0):
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 2))
        for at in range(start + period, rng.randint(start, n)):
            words[at] = words[at - period]
    return " ".join(words)


@pytest.mark.parametrize("seed", range(40))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [invented_text(rng) for _ in range(12)]
    assert [[tuple(r) for r in t.runs.tolist()] for t in runs.text_runs(texts)] == [all_runs(t.split()) for t in texts]


def test_many_runs_at_one_place():
    # Two stretches of alternating words meet: every odd period has a run there.
    words = ("a b " * 15 + "a " + "a b " * 15).split()
    found = [tuple(r) for r in next(iter(runs.text_runs([" ".join(words)]))).runs.tolist()]
    assert found == all_runs(words) and len(found) > 10


def test_fibonacci_words():
    a, b = "0", "01"
    while len(b) < 600:
        a, b = b, b + a
    assert [tuple(r) for r in next(iter(runs.text_runs([" ".join(b)]))).runs.tolist()] == all_runs(list(b))


def test_texts_do_not_reach_into_each_other():
    half = "one two three four five six"
    assert [len(t.runs) for t in runs.text_runs([half, half, f"{half} {half}"])] == [0, 0, 1]


def test_marked_frame_keeps_rows_and_columns(spark, odd_documents):
    marked = runs.mark_runs(odd_documents)
    assert marked.columns == [*odd_documents.columns, "repeats"]
    rows = {r["doc_id"]: r["repeats"] for r in marked.collect()}
    assert rows[1]["runs"] == rows[2]["runs"] == [] and rows[1]["collapsed"] == rows[3]["collapsed"] == ""
    assert [tuple(r) for r in rows[6]["runs"]] == [(0, 50_000, 10)]
    assert rows[6]["collapsed"] == "one two three four five six seven eight nine ten"
    assert runs.run_digests(odd_documents).count() == odd_documents.count()
    assert runs.run_digests(odd_documents.limit(0)).count() == 0
