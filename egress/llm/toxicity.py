"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over every term of the examples. A term
weighs more the closer it is tied to one label, by a chi-squared test on the
examples, but none is left out. The examples lie in blocks of similar ones, and
an inverted index knows the largest weight of each term in each block. These
maxima bound the cosines of a whole block, so a block whose bound is below the
cosines already found is skipped. The labels of the nearest examples vote,
closer ones with more weight, which gives a probability and its evidence. A
text is never its own evidence: examples with the same text have no vote.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.llm.frames import free_name, map_texts, store

# Labelled rows to fit to, at most.
EXAMPLES = 20_000
# The most frequent terms, kept as rows of a matrix; the others have postings.
FREQUENT = 384
BLOCK = 64
NEIGHBOURS = 15
# Blocks of largest bound whose cosines are computed first, to have something to beat.
FIRST_BLOCKS = 4
# Directions of greatest spread by which similar examples are placed together.
DIRECTIONS = 6
# Texts compared at once.
TEXTS = 128
# Decimals of a cosine; sums of single precision differ behind them with the order of adding.
DECIMALS = 5

_TERM = re.compile(r"[^\W\d_]+")
RESULT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "evidence",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("doc_id", T.LongType()),
                        T.StructField("cosine", T.DoubleType()),
                        T.StructField("toxic_share", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def terms_of(text: str | None) -> list[str]:
    return _TERM.findall((text or "").lower())


def key_of(text: str | None) -> int:
    """A number that equal texts share."""
    digest = hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


@dataclass
class Terms:
    """The terms of the examples, numbered from the most frequent one."""

    names: pa.ChunkedArray

    def __len__(self) -> int:
        return len(self.names)

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {name: at for at, name in enumerate(self.names.to_pylist())}

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's known terms, in order, and how often it has each."""
        words = terms_of(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        return np.unique(found[found >= 0], return_counts=True)


@dataclass
class Postings:
    """For each term, from the first one on, a stretch of places and weights."""

    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def find(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all given terms, and the products of both weights."""
        begin = self.starts[terms]
        sizes = self.starts[terms + 1] - begin
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        return self.places[at], self.weights[at] * np.repeat(weights, sizes)


@dataclass
class ExampleIndex:
    """Unit vectors of the examples, by term.

    ``frequent[term, example]`` has the weights of the first terms and ``postings``
    those of the others. ``frequent_most`` and ``most`` have the largest weights in
    each block instead. Examples are padded with empty ones to whole blocks.
    """

    terms: Terms
    importance: np.ndarray
    frequent: np.ndarray
    frequent_most: np.ndarray
    postings: Postings
    most: Postings
    toxic: np.ndarray
    ids: np.ndarray
    keys: dict[int, int]
    average: float

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text, in order, and their weights in its unit vector."""
        terms, times = self.terms.count(text)
        weights = (1 + np.log(times)) * self.importance[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-300)

    def _add_cosines(self, every: np.ndarray, dense: np.ndarray, rare: list, wanted: np.ndarray) -> None:
        """Fill in the cosines of each text with the examples of its wanted blocks."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            rows = np.flatnonzero(wanted[:, block])
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            every[rows, part] = dense[rows] @ self.frequent[:, part]
        for row, (places, parts) in enumerate(rare):
            inside = wanted[row][places // BLOCK]
            every[row] += np.bincount(places[inside], parts[inside], minlength=every.shape[1])

    def nearest(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], own: list[int] | None = None, k: int = NEIGHBOURS
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine to each vector, ties by position, and their cosines.

        ``own`` names an example for each vector that is left out, or -1. Where fewer
        than ``k`` are left, the rest have a cosine of 0 or less.
        """
        split = len(self.frequent)
        dense = np.zeros((len(vectors), split), dtype=np.float32)
        bounds = np.zeros((len(vectors), self.frequent_most.shape[1]))
        rare = []
        for row, (terms, weights) in enumerate(vectors):
            cut = int(np.searchsorted(terms, split))
            dense[row, terms[:cut]] = weights[:cut]
            rare.append(self.postings.find(terms[cut:] - split, weights[cut:]))
            places, parts = self.most.find(terms[cut:] - split, weights[cut:])
            bounds[row] = np.bincount(places, parts, minlength=bounds.shape[1])
        bounds += dense @ self.frequent_most

        every = np.full((len(vectors), len(self.toxic)), -1, dtype=np.float32)
        rows = np.arange(len(vectors))[:, None]
        first = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST_BLOCKS]
        wanted = np.zeros(bounds.shape, dtype=bool)
        wanted[rows, first] = True
        self._add_cosines(every, dense, rare, wanted)
        mine = np.array(own if own is not None else [-1] * len(vectors))
        left_out = np.flatnonzero(mine >= 0)
        every[left_out, mine[left_out]] = -1
        found = every.reshape(len(vectors), -1, BLOCK)[rows, first].reshape(len(vectors), -1)
        to_beat = -np.partition(-found, min(k, found.shape[1]) - 1, axis=1)[:, min(k, found.shape[1]) - 1]
        self._add_cosines(every, dense, rare, (bounds + 2 * 10.0**-DECIMALS >= to_beat[:, None]) & ~wanted)
        every[left_out, mine[left_out]] = -1
        every.round(DECIMALS, out=every)

        # An example outside the k best blocks has k better ones in them.
        blocks = every.reshape(len(vectors), -1, BLOCK)
        best = np.sort(np.argsort(-blocks.max(axis=2), axis=1, kind="stable")[:, :k], axis=1)
        entries = (best[:, :, None] * BLOCK + np.arange(BLOCK)).reshape(len(vectors), -1)
        found = np.take_along_axis(every, entries, axis=1)
        order = np.argsort(-found, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(entries, order, axis=1), np.take_along_axis(found, order, axis=1).astype(float)

    def score(self, texts: list[str | None]) -> list[tuple[float, list[tuple[int, float, float]]]]:
        """The toxic probability of each text and the three examples nearest to it."""
        result = []
        for at in range(0, len(texts), TEXTS):
            some = texts[at : at + TEXTS]
            entries, cosines = self.nearest([self.vector(t) for t in some], [self.keys.get(key_of(t), -1) for t in some])
            # Closeness grows steeply towards equal vectors.
            cosines = np.clip(cosines, 0, 1)
            votes = cosines / (1.05 - cosines)
            labels = self.toxic[entries]
            scores = ((votes * labels).sum(axis=1) + 0.5 * self.average) / (votes.sum(axis=1) + 0.5)
            for score, e, c, s in zip(scores.tolist(), self.ids[entries].tolist(), cosines.tolist(), labels.tolist()):
                result.append((min(max(score, 0.0), 1.0), [x for x in zip(e[:3], c, s) if x[1] > 0]))
        return result


def _together(frequent: np.ndarray) -> np.ndarray:
    """An order of the examples that puts similar ones into the same blocks."""
    if not frequent.size:
        return np.arange(frequent.shape[1])
    _, axes = np.linalg.eigh((frequent @ frequent.T).astype(float))
    spread = axes[:, ::-1][:, :DIRECTIONS].T.astype(np.float32) @ frequent
    sides = spread > np.median(spread, axis=1, keepdims=True)
    return np.lexsort([spread[0], *sides[::-1]])


def index_of(
    terms: Terms, number: np.ndarray, example: np.ndarray, counts: np.ndarray, toxic: np.ndarray, ids: np.ndarray, keys: np.ndarray
) -> ExampleIndex:
    """An index of examples from how often (``counts``) an ``example`` has the term with a ``number``.

    ``toxic``, ``ids`` and ``keys`` belong to the examples.
    """
    n, t = len(toxic), float(toxic.sum())
    both = np.bincount(number, minlength=len(terms)).astype(float)
    # The 2 x 2 table of term and label; 0 where all examples have the term or one label.
    a = np.bincount(number, (toxic > 0)[example], minlength=len(terms))
    cross = a * (n - t - (both - a)) - (both - a) * (t - a)
    association = cross * cross * n / np.maximum(both * (n - both) * t * (n - t), 1)
    importance = (np.log((1 + n) / (1 + both)) + 1) * (1 + association)

    # Single precision: there are millions of weights.
    weights = np.log(counts, dtype=np.float32)
    weights += 1
    weights *= importance.astype(np.float32)[number]
    length = np.sqrt(np.bincount(example, weights * weights, minlength=n)).astype(np.float32)
    weights /= length[example]

    padded = max(-(-n // BLOCK), 1) * BLOCK
    frequent = np.zeros((min(FREQUENT, len(terms)), n), dtype=np.float32)
    dense = number < len(frequent)
    frequent[number[dense], example[dense]] = weights[dense]
    order = _together(frequent)
    place = np.empty(n, dtype=np.int32)
    place[order] = np.arange(n)
    frequent = np.pad(frequent[:, order], ((0, 0), (0, padded - n)))

    number, weights = number[~dense] - len(frequent), weights[~dense]
    at = place[example[~dense]]
    by_term = np.lexsort([at, number]).astype(np.int32)
    number, at, weights = number[by_term], at[by_term], weights[by_term]
    block = at // BLOCK
    new = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (block[1:] != block[:-1])])[: len(at)])

    def starts(numbers: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(np.bincount(numbers, minlength=max(len(terms) - len(frequent), 1))))

    return ExampleIndex(
        terms,
        importance,
        frequent,
        frequent.reshape(len(frequent), padded // BLOCK, BLOCK).max(axis=2),
        Postings(starts(number), at, weights),
        Postings(starts(number[new]), block[new], np.maximum.reduceat(weights, new) if len(new) else weights),
        np.pad(toxic[order].astype(float), (0, padded - n)),
        np.pad(ids[order], (0, padded - n), constant_values=-1),
        dict(zip(keys.tolist(), place.tolist())),
        t / n if n else 0.0,
    )


def build_index(examples: DataFrame) -> ExampleIndex:
    """An index of ``doc_id, text, toxic`` rows, of which there must be a bounded number.

    Equal texts are one example, toxic if one of them is labelled so. Tasks count
    the terms; the driver gets each term's name once, and two numbers for each
    term of an example.
    """
    texts = (
        examples.where("toxic is not null")
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.coalesce(F.min("doc_id"), F.lit(-1)).alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    texts = store(texts, "toxicity-examples")

    def distinct(batch: list[str | None]) -> list[pa.Array]:
        return [pa.array([list(set(terms_of(t))) for t in batch], pa.list_(pa.string()))]

    named = map_texts(texts, distinct, T.StructType([T.StructField("terms", T.ArrayType(T.StringType()))]), "found")
    named = named.select(F.explode("found.terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("examples"))
    terms = Terms(named.toArrow().sort_by([("examples", "descending"), ("term", "ascending")]).column("term"))
    shared = examples.sparkSession.sparkContext.broadcast(terms)

    def count(batch: list[str | None]) -> list[pa.Array]:
        found = [shared.value.count(t) for t in batch]
        return [pa.array([key_of(t) for t in batch], pa.int64()), *(pa.array(list(c), pa.list_(pa.int32())) for c in zip(*found))]

    lists = [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("terms", "counts")]
    counted = map_texts(texts, count, T.StructType([T.StructField("key", T.LongType()), *lists]), "found")
    rows = counted.select("doc_id", "toxic", "found.*").toArrow().sort_by("key")  # a row per example
    number, counts = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("terms", "counts"))
    example = np.repeat(np.arange(len(rows), dtype=np.int32), pc.list_value_length(rows.column("terms")).to_numpy())
    toxic, ids, keys = (rows.column(c).to_numpy().astype(np.int64) for c in ("toxic", "doc_id", "key"))
    del rows
    return index_of(terms, number, example, counts, toxic, ids, keys)


def score_texts(docs: DataFrame, index: ExampleIndex, into: str = "toxicity") -> DataFrame:
    """Add ``into``, a struct of ``score`` and ``evidence``, to every row of ``docs``.

    A text that shares no term with any example, as a null or empty one, gets the
    toxic share of all examples, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(texts: list[str | None]) -> list[pa.Array]:
        found = shared.value.score(texts)
        evidence = [[{"doc_id": d, "cosine": c, "toxic_share": s} for d, c, s in e] for _, e in found]
        return [pa.array([s for s, _ in found], pa.float64()), pa.array(evidence, EVIDENCE)]

    return map_texts(docs, run, RESULT, into)


EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())]))


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every row of ``docs``.

    Learns from at most ``limit`` labelled documents, those of the smallest hash.
    Documents whose ``doc_id`` checksum leaves remainder 0 by 5 are held out.
    """
    rest = F.crc32(F.col("doc_id").cast("string")) % 5
    chosen = (
        labels.where((rest != 0) & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    slim = docs.select("doc_id", "text")
    index = build_index(slim.join(F.broadcast(chosen), "doc_id"))
    into = free_name(slim, "toxicity")
    return score_texts(slim, index, into).select(
        "doc_id",
        F.coalesce(rest == 0, F.lit(False)).alias("held_out"),
        F.col(f"{into}.score").alias("score"),
        (F.col(f"{into}.score") >= 0.5).cast("int").alias("predicted"),
        F.col(f"{into}.evidence").alias("evidence"),
    )
