"""Find near-duplicate texts by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most ``distance`` bits agree in at least one
of ``distance + 1`` blocks of bits, so those that share a block's value form one
shard. In a shard, a vantage-point tree splits the fingerprints by their Hamming
distance to one of them. By the triangle inequality, pairs across the split
lie within ``distance`` bits of its boundary, so only both boundary strips are
compared, again by splitting them. Small parts are compared directly.

Equal fingerprints are one node throughout. A shard returns one link per node
at most, to the smallest fingerprint that it reaches, instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.llm.frames import free_name, map_texts, store
from egress.llm.graph import components, local_roots
from egress.session import ship_package

SEED = 42
SHINGLE_WORDS = 4
DISTANCE = 4
BITS = 64
# Parts of at most so many fingerprints are compared directly.
LEAF = 512
# Shingles hashed before their bits are counted.
CHUNK_SHINGLES = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 when it has no word."""
    # bytes.lower and bytes.split know ASCII letters and white space only.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(words, len(tokens)) - 1 :]
    total = np.zeros(BITS, dtype=np.int64)
    hash_ = xxhash.xxh64_intdigest
    for at in range(0, len(ends), CHUNK_SHINGLES):
        part = zip(starts[at : at + CHUNK_SHINGLES], ends[at : at + CHUNK_SHINGLES])
        hashes = np.array([hash_(line[b:e], SEED) for b, e in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    set_ = total * 2 > len(ends)
    return int(np.packbits(set_, bitorder="little").view("<u8")[0])


def _fingerprints(texts: list[str | None], words: int) -> list[pa.Array]:
    # As signed integers, which is how Spark holds 64 bits.
    return [pa.array(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))]


def near_pairs(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``points`` that differ in at most ``distance`` bits, each pair once."""
    everything = np.arange(len(points))
    pending = [(everything, everything)]
    while pending:
        a, b = pending.pop()
        same = a is b
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) <= LEAF * LEAF:
            near = np.bitwise_count(points[a][:, None] ^ points[b][None, :]) <= distance
            i, j = np.nonzero(np.triu(near, 1) if same else near)
            yield a[i], b[j]
            continue
        vantage = points[a[len(a) // 2]]
        from_a = np.bitwise_count(points[a] ^ vantage).astype(np.int16)
        from_b = from_a if same else np.bitwise_count(points[b] ^ vantage).astype(np.int16)
        cut = int(np.median(from_a if len(a) >= len(b) else from_b))
        inner_a, inner_b = from_a <= cut, from_b <= cut
        if inner_a.all() and inner_b.all():
            cut -= 1
            inner_a, inner_b = from_a <= cut, from_b <= cut
        if (inner_a.all() and inner_b.all()) or not (inner_a.any() or inner_b.any()):
            # All lie at one distance from the vantage point: halve by position.
            half = len(a) // 2
            if same:
                left, right = a[:half], a[half:]
                pending += [(left, left), (right, right), (left, right)]
            elif len(a) >= len(b):
                pending += [(a[:half], b), (a[half:], b)]
            else:
                pending += [(a, b[: len(b) // 2]), (a, b[len(b) // 2 :])]
            continue
        strip_in, strip_out = from_a > cut - distance, from_b <= cut + distance
        if same:
            inner, outer = a[inner_a], a[~inner_a]
            pending += [(inner, inner), (outer, outer), (a[inner_a & strip_in], a[~inner_a & strip_out])]
        else:
            pending += [
                (a[inner_a], b[inner_b]),
                (a[~inner_a], b[~inner_b]),
                (a[inner_a & strip_in], b[~inner_b & strip_out]),
                (a[~inner_a & (from_a <= cut + distance)], b[inner_b & (from_b > cut - distance)]),
            ]


def _shard_links(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint of a shard and the smallest one it reaches there, where they differ."""
    root = np.arange(len(points))
    for a, b in near_pairs(points, distance):
        if len(a):
            open_ = root[a] != root[b]
            if open_.any():
                root = local_roots(len(points), np.append(root[a[open_]], np.arange(len(points))), np.append(root[b[open_]], root))
    moved = np.flatnonzero(root != np.arange(len(points)))
    return points[moved], points[root[moved]]


def link_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``node, component`` of the distinct ``fingerprint`` values that reach a smaller one by links."""
    ship_package(fingerprints.sparkSession)
    blocks = distance + 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    block = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(k).alias("block"),
                    F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
                )
                for k, (low, high) in enumerate(zip(edges, edges[1:]))
            )
        )
    )
    shards = fingerprints.select("fingerprint", block.alias("shard")).select("shard.*", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by shard; a shard's rows may span batches.
        held: list[np.ndarray] = []
        last = None
        made: list[tuple[np.ndarray, np.ndarray]] = []

        def finish() -> None:
            points = np.concatenate(held)
            if len(points) > 1:
                made.append(_shard_links(points, distance))

        for batch in batches:
            keys = batch.column(1).to_numpy() * blocks + batch.column(0).to_numpy()
            points = batch.column(2).to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for begin, end in zip(starts, np.append(starts[1:], len(keys))):
                if held and keys[begin] != last:
                    finish()
                    held = []
                last = keys[begin]
                held.append(points[begin:end])
            yield _link_batch(made)
            made = []
        if held:
            finish()
        yield _link_batch(made)

    found = (
        shards.repartition("block", "value")
        .sortWithinPartitions("block", "value", "fingerprint")
        .mapInArrow(search, "a long, b long")
    )
    return components(found)


def _link_batch(made: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ends = [np.concatenate([m[k] for m in made]).view(np.int64) if made else np.zeros(0, np.int64) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])


def _components(docs: DataFrame, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, text_key, fingerprint`` per row, and ``fingerprint, component, component_id`` per fingerprint."""
    slim = docs.select("doc_id", "text")
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])
    hashed = map_texts(slim, lambda texts: _fingerprints(texts, words), schema, "hash")
    rows = store(hashed.select("doc_id", F.xxhash64("text").alias("text_key"), "hash.fingerprint"), "fingerprints")
    nodes = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    linked = link_fingerprints(nodes, distance).withColumnRenamed("node", "fingerprint")
    of_node = nodes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows, of_node.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is in hexadecimal and ``component_id`` the smallest ``doc_id``
    reachable by links of at most ``distance`` bits. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. Repeated rows each appear.
    A component whose ``doc_id`` are all null has a null ``component_id``.
    """
    rows, groups = _components(docs, words, distance)
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that of the smallest ``doc_id``, null last."""
    rows, groups = _components(docs, words, distance)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    first = (
        rows.join(groups, "fingerprint")
        .groupBy("component", place.alias("place"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("component")
        .agg(F.min(F.struct("place", "rows")).alias("least"))
    )
    chosen = free_name(docs, "chosen")
    first = store(first.select(F.struct("least.place.doc_id", "least.place.text_key", "least.rows").alias(chosen)), "first-rows")
    same = F.col("doc_id").eqNullSafe(F.col(f"{chosen}.doc_id")) & (F.xxhash64("text") == F.col(f"{chosen}.text_key"))
    once = docs.join(first.where(f"{chosen}.rows = 1"), same, "left_semi")
    # Only rows that are repeated themselves still need one picked.
    repeated = docs.join(first.where(f"{chosen}.rows > 1"), same, "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))
