"""Find the runs of a text: stretches of words that repeat themselves with some period.

The words of a batch of texts are sorted into a suffix array by doubling. The
ranks of every doubling are kept: two positions have equal ranks at level ``k``
exactly when the same ``2**k`` words start there. A block of ``2**k`` words that
lies inside a run occurs again one period later. So blocks at half-overlapping
dyadic positions look for their next occurrences in the neighbouring window,
by range successor queries on a wavelet matrix over the suffix array.
Occurrences close to each other form arithmetic progressions, which stand for
stretches of a smaller period; their ends give the candidate periods. Each
candidate is extended to both sides with the ranks, which proves or rejects it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from egress.llm.frames import WORD, map_texts

# Shortest run, in words.
MIN_WORDS = 12
# Words worked on at once; a longer text is worked on whole.
BATCH_WORDS = 250_000
# Words in the blocks of the first level: two blocks and a half fit into the shortest run.
FIRST_LEVEL = 2

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
RESULT = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
_WORD = re.compile(WORD)


class WaveletMatrix:
    """Positions in suffix order, for finding the smallest one above a bound within a range."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros: list[np.ndarray] = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each query the smallest value greater than ``above`` among ``[low, high)``, or -1."""
        rank, left, right = np.zeros_like(low), low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[left], zeros[right]
            one = (above >> bit) & 1 == 1
            rank = rank + np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        rank = rank + (right - left)  # values equal to the bound
        missing = rank >= high - low
        rank, left, right, value = np.where(missing, 0, rank), low, high, np.zeros_like(low)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[left], zeros[right]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
            value = value | (one.astype(np.int64) << bit)
        return np.where(missing, -1, value)


class Suffixes:
    """The suffix array of several sequences, with the ranks of every doubling.

    ``words`` are numbers that no two sequences share, so nothing matches
    across a border.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray) -> None:
        n = len(words)
        self.array = np.argsort(words, kind="stable")
        self.levels: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        placed = words[self.array]
        first = np.flatnonzero(np.concatenate([[True], placed[1:] != placed[:-1]]))
        size = np.diff(np.append(first, n))
        rank = np.zeros(n, dtype=np.int64)
        rank[self.array] = np.repeat(first, size)  # where the group of equal suffixes begins
        group = np.zeros(n, dtype=np.int64)
        group[self.array] = np.repeat(size, size)
        step = 1
        while True:
            self.levels.append(np.append(rank, -1).astype(np.int32))
            self.sizes.append(group.astype(np.int32))
            slots = np.flatnonzero(group[self.array] > 1)  # suffixes that are not told apart yet
            if not len(slots):
                break
            at = self.array[slots]
            behind = at + step
            inside = behind < ends[at]
            key = rank[at] * (n + 1) + np.where(inside, rank[np.where(inside, behind, 0)] + 1, 0)
            order = np.argsort(key, kind="stable")
            at, key = at[order], key[order]
            self.array[slots] = at
            new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            size = np.diff(np.append(new, len(key)))
            rank, group = rank.copy(), group.copy()
            rank[at] = np.repeat(slots[new], size)
            group[at] = np.repeat(size, size)
            step *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and from ``b`` on; ``a`` comes first."""
        same = np.zeros_like(a)
        for level in reversed(range(len(self.levels))):
            rank = self.levels[level]
            same += np.where(rank[a + same] == rank[b + same], 1 << level, 0)
        return same

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal right before ``a`` and right before ``b``."""
        same = np.zeros_like(a)
        for level in reversed(range(len(self.levels))):
            rank, at = self.levels[level], a - same - (1 << level)
            equal = (at >= 0) & (rank[np.maximum(at, 0)] == rank[np.maximum(b - same - (1 << level), 0)])
            same += np.where(equal, 1 << level, 0)
        return same


def _candidates(suffixes: Suffixes, tree: WaveletMatrix, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and possible periods of runs that hold a block of ``2**level`` words and its copy."""
    block = 1 << level
    rank, size = suffixes.levels[level], suffixes.sizes[level]
    starts = np.arange(0, len(size), block // 2)
    starts = starts[size[starts] > 1].astype(np.int64)
    low = rank[starts].astype(np.int64)
    high = low + size[starts]
    last = starts  # the last occurrence looked at
    own = np.ones(len(starts), dtype=bool)  # whether that is the block itself
    while len(starts):
        found = tree.successor(low, high, last)
        near = (found >= 0) & (found - starts < 3 * block)
        starts, low, high, last, own, found = (x[near] for x in (starts, low, high, last, own, found))
        if not len(starts):
            return
        # A block that recurs within half its length has that distance as its own period.
        nearby = own & (found - starts <= block // 2)
        after = np.where(nearby, found, tree.successor(low, high, found))
        step = np.where(nearby, found - starts, after - found)
        series = (after >= 0) & (step <= block // 2)
        first = np.where(nearby, starts, found)
        yield starts, found - starts
        step = np.where(series, step, 1)
        end = first + block
        end[series] = (first + step)[series] + suffixes.common_after(first[series], (first + step)[series])
        many = np.flatnonzero(series & ~nearby)
        if len(many):
            s, f, d, e = starts[many], first[many], step[many], end[many]
            own_end = s + d + suffixes.common_after(s, s + d)
            own_start = s - suffixes.common_before(s, s + d)
            begin = f - suffixes.common_before(f, f + d)
            yield s, e - own_end
            yield s, begin - own_start
            # Where both stretches overlap, every copy of the block may be one period away.
            joined = begin <= own_end
            s, f, d, e = s[joined], f[joined], d[joined], e[joined]
            copies = (np.minimum(e - block, s + 3 * block) - f) // d + 1
            number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            yield np.repeat(s, copies), np.repeat(f - s, copies) + number * np.repeat(d, copies)
        last = first + (end - block - first) // step * step
        own = np.zeros(len(starts), dtype=bool)


def find_runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs as rows of ``start, end, period``, sorted by start and period.

    ``words`` holds the words of one or more texts as numbers that no two texts
    share; ``ends`` tells for each word where its text ends.
    """
    suffixes = Suffixes(words, ends)
    found = [np.zeros((0, 3), dtype=np.int64)]
    if len(suffixes.levels) <= FIRST_LEVEL:
        return found[0]
    tree = WaveletMatrix(suffixes.array)
    for level in range(FIRST_LEVEL, len(suffixes.levels)):
        for at, period in _candidates(suffixes, tree, level):
            fits = period > 0
            at, period = at[fits], period[fits]
            copy = at + period
            fits = copy < ends[at]
            at, period, copy = at[fits], period[fits], copy[fits]
            begin = at - suffixes.common_before(at, copy)
            end = copy + suffixes.common_after(at, copy)
            fits = end - begin >= np.maximum(min_words, 2 * period)
            found.append(np.unique(np.stack([begin[fits], end[fits], period[fits]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


@dataclass
class TextRuns:
    """The words of one text and its runs as rows of ``start, length, period``."""

    words: list[str]
    runs: np.ndarray

    def collapsed(self) -> str:
        """The text without the words that repeat a run's first period, joined by spaces."""
        if not len(self.runs):
            return " ".join(self.words)
        change = np.zeros(len(self.words) + 1, dtype=np.int64)
        start, length, period = self.runs.T
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        return " ".join(w for w, repeats in zip(self.words, np.cumsum(change[:-1])) if not repeats)


def text_runs(texts: list[str | None], min_words: int = MIN_WORDS) -> Iterator[TextRuns]:
    """The words and runs of each text, in order; null counts as empty."""
    batch: list[list[str]] = []
    total = 0
    for text in texts:
        words = _WORD.findall(text or "")
        if batch and total + len(words) > BATCH_WORDS:
            yield from _batch_runs(batch, min_words)
            batch, total = [], 0
        batch.append(words)
        total += len(words)
    yield from _batch_runs(batch, min_words)


def _batch_runs(batch: list[list[str]], min_words: int) -> Iterator[TextRuns]:
    counts = np.array([len(words) for words in batch], dtype=np.int64)
    starts = np.cumsum(counts) - counts
    if not counts.sum():
        yield from (TextRuns(words, np.zeros((0, 3), dtype=np.int64)) for words in batch)
        return
    flat = np.empty(counts.sum(), dtype=object)
    flat[:] = list(chain.from_iterable(batch))
    codes, known = pd.factorize(flat)
    numbers = codes + np.repeat(np.arange(len(batch)) * len(known), counts)
    runs = find_runs(numbers, np.repeat(starts + counts, counts), min_words)
    border = np.searchsorted(runs[:, 0], np.append(starts, counts.sum()))
    for k, words in enumerate(batch):
        begin, end, period = runs[border[k] : border[k + 1]].T
        yield TextRuns(words, np.stack([begin - starts[k], end - begin, period], axis=1))


def _result(texts: list[str | None], min_words: int) -> list[pa.Array]:
    found = list(text_runs(texts, min_words))
    offsets = np.concatenate([[0], np.cumsum([len(f.runs) for f in found])]).astype(np.int32)
    rows = np.concatenate([f.runs for f in found]) if found else np.zeros((0, 3), dtype=np.int64)
    struct = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(rows.T)], names=RUN.names)
    return [pa.ListArray.from_arrays(pa.array(offsets), struct), pa.array([f.collapsed() for f in found], pa.string())]


def mark_runs(docs: DataFrame, into: str = "repeats", min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``into``, a struct of ``runs`` and ``collapsed``, to every row of ``docs``.

    A run is a stretch of at least ``min_words`` words and at least two periods
    that cannot be extended; ``runs`` lists ``start, length, period`` in words, by
    start and period. ``collapsed`` is the text with only the first period of each
    run. A null or empty text has no runs and collapses to an empty text; repeated
    rows are marked alike, and no other column is read.
    """
    return map_texts(docs, lambda texts: _result(texts, min_words), RESULT, into)


def _digests(texts: list[str | None]) -> list[pa.Array]:
    longest, digests = [], []
    for found in text_runs(texts):
        start, length, period = found.runs.T
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in found.runs.tolist())
        digests.append([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in (lines, found.collapsed())])
        if not len(start):
            longest.append([0, None, None, None, None])
            continue
        best = np.lexsort([period, start, -length])[0]
        s, n, p = found.runs[best].tolist()
        longest.append([len(start), s, n, p, 1000 * n // p])
    rows = [a + b for a, b in zip(longest, digests)]
    return [pa.array([r[k] for r in rows], pa.string() if k > 4 else pa.int64()) for k in range(7)]


def run_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest run and digests of all runs and of the collapsed text.

    Returns one row per row of ``docs``. Ties for the longest run go to the
    smallest start, then the smallest period. A text without runs, null and empty
    ones included, has null in the longest run's columns.
    """
    names = ["n_runs", "start", "length", "period", "exponent_milli"]
    schema = T.StructType(
        [T.StructField(n, T.LongType()) for n in names]
        + [T.StructField(n, T.StringType()) for n in ("runs_sha256", "collapsed_sha256")]
    )
    return map_texts(docs.select("doc_id", "text"), _digests, schema, "digest").select("doc_id", "digest.*")
