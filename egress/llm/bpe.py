"""Encode texts with a public tokenizer's vocabulary, and decode them again.

White space always ends a token, so a text is encoded word by word and each
distinct word of a task once. A long stretch without white space is encoded by
tree concatenation: its halves are encoded on their own, again in halves where
they are long, and joined. At a join the tokens of a window around it are
encoded afresh, and the window grows until its outer tokens are the ones both
halves already have.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from egress.llm.frames import WORD, map_texts

VOCABULARY = "word_bpe_49k.json"
# Stretches of more characters are encoded in halves.
PIECE_CHARS = 4_096
# First size of the window around a join, on each side; longer than any special token.
WINDOW_CHARS = 64
# Words remembered by a Python worker; frequent words come early, so later ones are not kept.
REMEMBERED = 300_000
# Characters handled at once; a longer text is handled whole.
CHUNK_CHARS = 1_000_000
# Whether the tokenizers library spreads a batch over threads; it reads this at every batch.
THREADS = "TOKENIZERS_PARALLELISM"

IDS, DECODED = T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())
_WORD = re.compile(WORD)

# Ids, first and last offsets of a text's tokens.
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray]


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _encode(tokenizer: Tokenizer, texts: list[str], offset: list[int]) -> list[Tokens]:
    """``ids, starts, ends`` of each text's tokens, in characters from ``offset``."""
    result = []
    for e, o in zip(tokenizer.encode_batch(texts, add_special_tokens=False), offset):
        spans = np.array(e.offsets, dtype=np.int64).reshape(-1, 2) + o
        result.append((np.array(e.ids, dtype=np.uint32), spans[:, 0], spans[:, 1]))
    return result


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, begin: int, middle: int, end: int) -> Tokens:
    """The tokens of ``text[begin:end]`` from those of its parts before and behind ``middle``."""
    width = WINDOW_CHARS
    while True:
        # The window starts where a token starts and ends where one ends.
        i = int(np.searchsorted(left[1], middle - width, side="right")) - 1
        j = int(np.searchsorted(right[2], middle + width, side="left"))
        start = begin if i <= 0 else int(left[1][i])
        stop = end if j >= len(right[2]) - 1 else int(right[2][j])
        window = _encode(tokenizer, [text[start:stop]], [start])[0]
        head, tail = (0, 0), (len(right[0]), len(window[0]))
        if start > begin:
            head = _agreement(left, window, range(1, len(window[0])), start, middle - width // 2)
        if stop < end:
            tail = _agreement(right, window, range(len(window[0]) - 2, 0, -1), middle + width // 2, stop)
        if head and tail:
            (a, n), (b, m) = head, tail
            return tuple(np.concatenate([x[:a], w[n:m], y[b:]]) for x, w, y in zip(left, window, right))
        width *= 2


def _agreement(side: Tokens, window: Tokens, tries: range, low: int, high: int) -> tuple[int, int] | None:
    """Positions in ``side`` and ``window`` of the first token tried that both have, within ``low`` to ``high``.

    The token must begin behind the end of the one before it: parts of one
    character share their offsets and could be mistaken for each other.
    """
    near = range(int(np.searchsorted(side[1], low)), int(np.searchsorted(side[2], high, side="right")))
    known = {(int(side[1][k]), int(side[2][k]), int(side[0][k])): k for k in near if k and side[2][k - 1] <= side[1][k]}
    for n in tries:
        k = known.get((int(window[1][n]), int(window[2][n]), int(window[0][n])))
        if k is not None and window[2][n - 1] <= window[1][n]:
            return k, n
    return None


def encode_long(tokenizer: Tokenizer, text: str, piece: int = PIECE_CHARS) -> np.ndarray:
    """The token ids of ``text``, by tree concatenation of pieces of at most ``piece`` characters."""
    cuts = [(0, len(text))]
    while max(e - b for b, e in cuts) > piece:
        cuts = [half for b, e in cuts for half in ((b, (b + e) // 2), ((b + e) // 2, e))]
    parts = _encode(tokenizer, [text[b:e] for b, e in cuts], [b for b, _ in cuts])
    while len(parts) > 1:
        parts = [
            _join(tokenizer, text, parts[k], parts[k + 1], cuts[k][0], cuts[k][1], cuts[k + 1][1])
            for k in range(0, len(parts), 2)
        ]
        cuts = [(cuts[k][0], cuts[k + 1][1]) for k in range(0, len(cuts), 2)]
    return parts[0][0]


class Encoder:
    """Encodes batches of texts, remembering the words it has seen."""

    def __init__(self, vocabulary: str, piece: int = PIECE_CHARS) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.piece = piece
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text as little-endian 32-bit integers; null counts as empty."""
        chunk, chars = [], 0
        for text in texts:
            if chunk and chars + len(text or "") > CHUNK_CHARS:
                yield from self._encode(chunk)
                chunk, chars = [], 0
            chunk.append(_WORD.findall(text or ""))
            chars += len(text or "")
        yield from self._encode(chunk)

    def _encode(self, chunk: list[list[str]]) -> Iterator[np.ndarray]:
        new = list(set().union(*chunk).difference(self.known))
        short = [w for w in new if len(w) <= self.piece]
        # Tasks already fill the cores; threads would cost memory and time. Only long stretches gain from them.
        os.environ[THREADS] = "false"
        encoded = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        made = {w: np.array(e.ids, dtype="<u4").tobytes() for w, e in zip(short, encoded)}
        known = self.known
        if len(known) + len(made) <= REMEMBERED:
            known.update(made)
            made = {}
        os.environ[THREADS] = "true"
        made |= {w: encode_long(self.tokenizer, w, self.piece).astype("<u4").tobytes() for w in new if len(w) > self.piece}
        for words in chunk:
            ids = [made[w] if w in made else known[w] for w in words] if made else map(known.__getitem__, words)
            yield np.frombuffer(b"".join(ids), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(vocabulary)


def _tokens(texts: list[str | None], vocabulary: str, decode: bool) -> list[pa.Array]:
    coder = encoder(vocabulary)
    ids = list(coder.encode(texts))
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
    values = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
    made = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))]
    return [*made, pa.array([coder.decode(i) for i in ids], pa.string())] if decode else made


def encode(docs: DataFrame, vocabulary: str | None = None, into: str = "tokens", decode: bool = False) -> DataFrame:
    """Add ``into``, a struct of ``ids`` and, if asked for, the ``decoded`` text, to every row of ``docs``.

    ``vocabulary`` is a vocabulary file's path. Special tokens are not added, but
    their names in a text are encoded as such. A null text counts as empty and
    has no tokens; repeated rows have equal tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    result = T.StructType([IDS, DECODED] if decode else [IDS])
    return map_texts(docs, lambda texts: _tokens(texts, shared.value, decode), result, into)


def _digests(texts: list[str | None], vocabulary: str) -> list[pa.Array]:
    counts, ids, decoded = [], [], []
    coder = encoder(vocabulary)
    for one in coder.encode(texts):
        counts.append(len(one))
        ids.append(hashlib.sha256(one.tobytes()).hexdigest())
        decoded.append(hashlib.sha256(coder.decode(one).encode("utf-8", "surrogatepass")).hexdigest())
    return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row, to compare encoders by.

    The ids are hashed as little-endian 32-bit integers in the tasks that make
    them, so no token leaves its task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    schema = T.StructType(
        [
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )
    slim = docs.select("doc_id", "text")
    return map_texts(slim, lambda texts: _digests(texts, shared.value), schema, "digest").select("doc_id", "digest.*")
