"""Label the languages of mixed text, word by word.

A word's letters name its script, and the script leaves only the languages
that are written in it. Letter triples score the word in each of those. The
Viterbi algorithm then finds the best sequence of languages for the whole text,
in which every change of language costs ``SWITCH``; runs of one language are
the spans.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.llm.frames import free_name, map_texts
from egress.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 15
SWITCH = 8.0
# Characters whose words are labelled at once, and split at once; a longer text is handled whole.
CHUNK_CHARS = 4_000_000
PIECE_CHARS = 400_000
# A script belongs to a language that writes at least this share of its letters in it.
SCRIPT_SHARE = 0.02

# First code points of the blocks of each script; a block ends where the next begins.
SCRIPT_STARTS = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "devanagari",
    0x0980: "bengali",
    0x0A00: "other indic",
    0x0E00: "thai",
    0x0E80: "other",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "other",
    0x3400: "han",
    0xA000: "other",
    0xAC00: "hangul",
    0xD800: "other",
    0xF900: "han",
    0xFB00: "other",
    0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))

RESULT = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "spans",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("lang", T.StringType()),
                        T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """``scores[bucket, language]`` of letter triples and ``barred[script, language]`` penalties."""

    languages: tuple[str, ...]
    scores: np.ndarray
    barred: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


@dataclass(frozen=True)
class _Words:
    text: np.ndarray  # index of each word's text
    start: np.ndarray  # offsets in that text
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray  # index of each word's first letter among all letters
    triples: np.ndarray  # bucket of the triple around each letter


def _split_words(texts: list[str | None]) -> _Words:
    """Every run of letters in ``texts``, with the letter triples around its letters."""
    texts = [t or "" for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.concatenate([[0], _letters()[codes], [0]]).astype(np.uint32)
    at = np.flatnonzero(letters)
    mixed = letters[at - 1] * np.uint32(0x9E3779B1) ^ letters[at] * np.uint32(0x85EBCA77) ^ letters[at + 1] * np.uint32(0xC2B2AE3D)
    triples = (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)
    first = np.flatnonzero(letters[at - 1] == 0)
    last = np.flatnonzero(letters[at + 1] == 0)
    start = at[first] - 1
    text = np.searchsorted(offsets, start, side="right") - 1
    starts = np.array(sorted(SCRIPT_STARTS), dtype=np.uint32)
    kinds = np.array([SCRIPTS.index(SCRIPT_STARTS[int(s)]) for s in starts])
    script = kinds[np.searchsorted(starts, letters[at[first]], side="right") - 1]
    return _Words(text, start - offsets[text], at[last] - offsets[text], script, first, triples)


def _chunks(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    chunk, chars = [], 0
    for t in texts:
        if chunk and chars + len(t or "") > size:
            yield chunk
            chunk, chars = [], 0
        chunk.append(t)
        chars += len(t or "")
    if chunk:
        yield chunk


def train(docs: DataFrame, label: str = "lang") -> LanguageModel:
    """Count letter triples and scripts per language over all rows with a non-null ``label``.

    Raises ``ValueError`` when no row has both a label and a letter.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            row = 0
            for chunk in _chunks(batch.column(0).to_pylist(), PIECE_CHARS):
                words = _split_words(chunk)
                of_chunk = np.array(langs[row : row + len(chunk)], dtype=object)
                row += len(chunk)
                sizes = np.diff(np.append(words.first, len(words.triples)))
                for lang in set(of_chunk.tolist()):
                    mine = (of_chunk == lang)[words.text]
                    total = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), dtype=np.int64))
                    total[:BUCKETS] += np.bincount(words.triples[np.repeat(mine, sizes)], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(
                        words.script[mine], weights=sizes[mine], minlength=len(SCRIPTS)
                    ).astype(np.int64)
        for lang, total in counts.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells.astype(np.int32)), pa.array(total[cells])],
                names=["lang", "cell", "n"],
            )

    cells = (
        docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
        .select("text", label)
        .mapInArrow(count, "lang string, cell int, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BUCKETS + len(SCRIPTS) rows per language
    )
    languages = sorted(set(cells.column("lang").to_pylist()))
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    column = np.array([languages.index(x) for x in cells.column("lang").to_pylist()])
    counts[cells.column("cell").to_numpy(), column] = cells.column("n").to_numpy()
    triples = counts[:BUCKETS] + 0.5
    scripts = counts[BUCKETS:] / np.maximum(counts[BUCKETS:].sum(axis=0), 1)
    barred = np.where(scripts >= SCRIPT_SHARE, 0.0, -1e6)
    barred[(barred < 0).all(axis=1)] = 0.0  # a script nobody writes in bars nobody
    return LanguageModel(tuple(languages), np.log(triples / triples.sum(axis=0)).astype(np.float32), barred.astype(np.float32))


def _best_languages(scores: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word; ``lengths`` are the numbers of words of consecutive texts.

    All texts advance together, one word a step, longest first.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with more than t words
    rows = np.arange(len(lengths))
    switched = np.zeros(scores.shape, dtype=bool)
    best_before = np.zeros(len(scores), dtype=np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64)
    for t in range(steps):
        k = active[t]
        word, now = starts[:k] + t, total[:k]
        if t:
            best = now.argmax(axis=1)
            change = (now[rows[:k], best] - switch)[:, None]
            best_before[word] = best
            switched[word] = change > now
            np.maximum(now, change, out=now)
        now += scores[word]
    result = np.zeros(len(scores), dtype=np.int16)
    current = total.argmax(axis=1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        word = starts[:k] + t
        result[word] = current[:k]
        if t:
            current[:k] = np.where(switched[word, current[:k]], best_before[word], current[:k])
    return result


@dataclass(frozen=True)
class _Placed:
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Each word's score in every language, looked up for a bounded number of letters at once."""
    result = np.empty((len(words.first), len(model.languages)), dtype=np.float32)
    ends = np.append(words.first, len(words.triples))
    cuts = np.searchsorted(words.first, np.arange(0, len(words.triples), PIECE_CHARS))
    for begin, end in zip(cuts, np.append(cuts[1:], len(words.first))):
        if begin < end:
            low, high = ends[begin], ends[end]
            sums = np.add.reduceat(model.scores[words.triples[low:high]], words.first[begin:end] - low, axis=0)
            result[begin:end] = sums + model.barred[words.script[begin:end]]
    return result


def _scored_words(texts: list[str | None], model: LanguageModel) -> tuple[_Placed, np.ndarray]:
    """The words of ``texts``, in order, and each one's score in every language."""
    parts, scores, before = [], [], 0
    for piece in _chunks(texts, PIECE_CHARS):
        words = _split_words(piece)
        if len(words.first):
            scores.append(_word_scores(words, model))
            letters = np.diff(np.append(words.first, len(words.triples)))
            parts.append((words.text + before, words.start, words.end, letters))
        before += len(piece)
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return _Placed(none, none, none, none), np.zeros((0, len(model.languages)), np.float32)
    return _Placed(*(np.concatenate(p) for p in zip(*parts))), np.concatenate(scores)


def label_texts(texts: list[str | None], model: LanguageModel, switch: float = SWITCH) -> list[pa.Array]:
    """The main language, its share of letters and the spans of each text."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    mains, shares, span_counts, span_langs, span_starts, span_ends = [], [], [], [], [], []
    for chunk in _chunks(texts, CHUNK_CHARS):
        words, scores = _scored_words(chunk, model)
        n = len(words.text)
        if n == 0:
            mains.append(np.full(len(chunk), len(model.languages)))
            shares.append(np.zeros(len(chunk)))
            span_counts.append(np.zeros(len(chunk), dtype=np.int64))
            continue
        lang = _best_languages(scores, np.bincount(words.text, minlength=len(chunk)), switch)
        letters = np.zeros((len(chunk), len(model.languages)))
        np.add.at(letters, (words.text, lang), words.letters)
        sums = letters.sum(axis=1)
        mains.append(np.where(sums > 0, letters.argmax(axis=1), len(model.languages)))
        shares.append(letters.max(axis=1) / np.maximum(sums, 1))
        begins = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (words.text[1:] != words.text[:-1])))
        span_counts.append(np.bincount(words.text[begins], minlength=len(chunk)))
        span_langs.append(lang[begins])
        span_starts.append(words.start[begins])
        span_ends.append(words.end[np.append(begins[1:], n) - 1])
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    spans = pa.StructArray.from_arrays(
        [
            pa.array(names[join(span_langs).astype(np.int64)], pa.string()),
            pa.array(join(span_starts), pa.int64()),
            pa.array(join(span_ends), pa.int64()),
        ],
        names=["lang", "start", "end"],
    )
    offsets = np.concatenate([[0], np.cumsum(join(span_counts))]).astype(np.int32)
    return [
        pa.array(names[join(mains).astype(np.int64)], pa.string()),
        pa.array(join(shares), pa.float64()),
        pa.ListArray.from_arrays(pa.array(offsets), spans),
    ]


def train_or_blank(docs: DataFrame, label: str = "lang") -> LanguageModel:
    """As ``train``, but without anything to learn from a model that calls every text ``und``."""
    try:
        return train(docs, label)
    except ValueError:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.zeros((len(SCRIPTS), 1), np.float32)
        )


def detect(docs: DataFrame, model: LanguageModel, into: str = "language", switch: float = SWITCH) -> DataFrame:
    """Add ``into``, a struct of ``lang, score, spans``, to every row of ``docs``.

    ``lang`` holds most letters of the text and ``score`` is its share of them; on
    a tie the first name wins. ``spans`` are code point offsets from the first to
    behind the last letter of each run. A text that is null or has no letter is
    ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: label_texts(texts, shared.value, switch), RESULT, into)


def learns(remainder: int, of: int, key: str = "doc_id") -> tuple[Column, Column]:
    """Conditions for the rows to learn from and the rows held out, by checksum of ``key``."""
    rest = F.crc32(F.col(key).cast("string")) % of
    return rest != remainder, F.coalesce(rest == remainder, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, spans`` for every row, learnt from three quarters of them.

    Rows whose ``doc_id`` checksum leaves remainder 2 by 4 are held out. Rows
    without ``doc_id`` are not learnt from. Without any labelled text, every text is ``und``.
    """
    learn, held_out = learns(2, 4)
    model = train_or_blank(docs.where(learn))
    slim = docs.select("doc_id", "text")
    into = free_name(slim, "language")
    return detect(slim, model, into).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(f"{into}.lang").alias("lang_pred"),
        F.col(f"{into}.score").alias("score"),
        F.col(f"{into}.spans").alias("spans"),
    )
