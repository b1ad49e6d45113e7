"""Link embedding vectors by cosine through a subspace pigeonhole join.

Unit vectors of cosine ``c`` lie at squared distance ``2 - 2c``. After a fixed
rotation, which spreads differences over all coordinates, the vectors are split
into blocks of coordinates. A pair within the whole squared distance is within a
proportional budget in at least one block. So each block is joined by range:
its first coordinate is cut into slabs, and a vector visits the slabs above its
own that the budget lets it reach. Pairs within a block's budget are then checked
exactly, with the whole vectors.

A pair is counted only in the first block whose budget it meets. Tasks return
link counts per vector and one link to the smallest vector reached, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import store
from egress.llm.graph import components, local_roots
from egress.session import ship_package

BLOCKS = 4
# Vectors in a slab, which a task holds in memory.
SLAB_ROWS = 16_384
TILE = 2_048


def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _unit(arrays: pa.ListArray) -> np.ndarray:
    """Rows of unit length; all arrays have the same length."""
    x = arrays.flatten().to_numpy().astype(np.float64).reshape(len(arrays), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _edges(dimensions: int) -> list[int]:
    blocks = min(BLOCKS, dimensions)
    return [dimensions * k // blocks for k in range(blocks + 1)]


def _budgets(dimensions: int, cosine: float) -> np.ndarray:
    """Squared distance per block, in proportion to its coordinates, with room for rounding."""
    return (2 - 2 * cosine) * np.diff(_edges(dimensions)) / dimensions + 1e-9


def _found(home: np.ndarray, other: np.ndarray, block: int, cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked pairs of ``home`` and ``other`` whose first block within budget is ``block``."""
    turn, edges = rotation(home.shape[1]), _edges(home.shape[1])
    budgets = _budgets(home.shape[1], cosine)
    low, high = edges[block], edges[block + 1]
    turned_home, turned = home @ turn, other @ turn
    small_home, small = (t[:, low:high].astype(np.float32) for t in (turned_home, turned))
    # |a - b|^2 <= budget as a bound on a.b, wide enough for single precision.
    need_home, need = ((s * s).sum(axis=1) / 2 for s in (small_home, small))
    for i in range(0, len(home), TILE):
        for j in range(i if same else 0, len(other), TILE):
            near = small_home[i : i + TILE] @ small[j : j + TILE].T
            near -= need_home[i : i + TILE, None]
            a, b = np.nonzero(near >= need[None, j : j + TILE] - np.float32(budgets[block] / 2 + 1e-5))
            a, b = a + i, b + j
            if same:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), 1 << 16):
                p, q = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                exact = np.einsum("ij,ij->i", home[p], other[q]) >= cosine
                p, q = p[exact], q[exact]
                apart = np.add.reduceat((turned_home[p] - turned[q]) ** 2, edges[:-1], axis=1) if len(p) else np.zeros((0, len(budgets)))
                first = (apart <= budgets).argmax(axis=1) == block
                yield p[first], q[first]


def link_vectors(nodes: DataFrame, cosine: float) -> DataFrame:
    """``node, root, links`` parts for ``node, copies, embedding``: partial link counts and a smaller node reached.

    Every embedding is finite, not zero and distinct from the others. Only vectors of equal length are compared.
    """
    ship_package(nodes.sparkSession)

    def first_coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch):
                x = _unit(rows.column(0))
                at = (x @ rotation(x.shape[1]))[:, _edges(x.shape[1])[:-1]]
                blocks = np.tile(np.arange(at.shape[1], dtype=np.int32), len(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(at.size, x.shape[1], np.int32)), pa.array(blocks), pa.array(at.ravel())],
                    names=["dimensions", "block", "at"],
                )

    total = nodes.count()
    slabs = -(-total // SLAB_ROWS)
    cuts = {}
    if slabs > 1:
        shares = [k / slabs for k in range(1, slabs)]
        at = nodes.select("embedding").mapInArrow(first_coordinates, "dimensions int, block int, at double")
        for r in at.groupBy("dimensions", "block").agg(F.percentile_approx("at", shares, 10 * slabs).alias("cuts")).collect():
            cuts[r["dimensions"], r["block"]] = np.unique(r["cuts"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch):
                x = _unit(rows.column(2))
                d = x.shape[1]
                turned, edges = x @ rotation(d), _edges(d)
                for block, budget in enumerate(_budgets(d, cosine)):
                    at = turned[:, edges[block]]
                    bounds = cuts.get((d, block), np.zeros(0))
                    home = np.searchsorted(bounds, at, side="right")
                    last = np.searchsorted(bounds, at + np.sqrt(budget) + 1e-6, side="right")
                    source = np.repeat(np.arange(len(x)), last - home + 1)
                    step = np.arange(len(source)) - np.repeat(np.cumsum(last - home + 1) - (last - home + 1), last - home + 1)
                    slab = home[source] + step
                    moved = rows.take(pa.array(source))
                    key = (np.int64(d) * BLOCKS + block) * (1 << 32) + slab
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(step > 0), *moved.columns], names=["shard", "visitor", *rows.schema.names]
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by shard, those at home first; a shard may span batches.
        shard, homes, complete = None, [], None
        for batch in batches:
            keys, visitor = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            part = keys * 2 + visitor
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for begin, end in zip(starts, np.append(starts[1:], len(part))):
                rows = batch.slice(begin, end - begin)
                if keys[begin] != shard:
                    if homes:
                        yield from _links(_joined(homes), None, shard, cosine)
                    shard, homes, complete = keys[begin], [], None
                if not visitor[begin]:
                    homes.append(_vectors(rows))
                else:
                    if homes:
                        complete, homes = _joined(homes), []
                        yield from _links(complete, None, shard, cosine)
                    if complete is not None:
                        yield from _links(complete, _vectors(rows), shard, cosine)
        if homes:
            yield from _links(_joined(homes), None, shard, cosine)

    return (
        nodes.select("node", "copies", "embedding")
        .mapInArrow(visit, f"shard long, visitor boolean, node long, copies long, embedding {nodes.schema['embedding'].dataType.simpleString()}")
        .repartition("shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(compare, "node long, root long, links long")
    )


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose embeddings, in its last column, have equal length."""
    lengths = np.diff(batch.column(batch.num_columns - 1).offsets.to_numpy())
    for length in np.unique(lengths):
        yield batch if (lengths == length).all() else batch.take(pa.array(np.flatnonzero(lengths == length)))


Vectors = tuple[np.ndarray, np.ndarray, np.ndarray]


def _vectors(rows: pa.RecordBatch) -> Vectors:
    return rows.column(2).to_numpy(), rows.column(3).to_numpy(), _unit(rows.column(4))


def _joined(parts: list[Vectors]) -> Vectors:
    return tuple(np.concatenate(p) for p in zip(*parts))


def _links(home: Vectors, other: Vectors | None, shard: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Link counts and roots of the vectors of one comparison that have links."""
    nodes, copies, x = home
    shift = 0 if other is None else len(nodes)
    block = int(shard >> 32) % BLOCKS
    pairs = _found(x, x if other is None else other[2], block, cosine, other is None)
    if other is not None:
        nodes, copies = np.concatenate([nodes, other[0]]), np.concatenate([copies, other[1]])
    links, root = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for a, b in pairs:
        b = b + shift
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        open_ = root[a] != root[b]
        if open_.any():
            every = np.arange(len(nodes))
            root = local_roots(len(nodes), np.append(a[open_], every), np.append(b[open_], root))
    linked = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes[linked]), pa.array(nodes[root[linked]]), pa.array(links[linked])], names=["node", "root", "links"]
    )


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine`` and they have equal length. A vector that is null, empty or zero or
    holds a null or non-finite value has no link. Equal vectors are linked, and
    repeated rows count as vectors of their own. ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` says whether it is the row's own.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    keys = [F.xxhash64("embedding").alias("k1"), F.hash("embedding").alias("k2")]
    usable_rows = vectors.where(usable).select("vec_id", "embedding", *keys)
    distinct = usable_rows.groupBy("k1", "k2").agg(
        F.first("embedding").alias("embedding"), F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    parts = store(link_vectors(nodes, cosine), "vector-links")
    linked = components(parts.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = parts.groupBy("node").agg(F.sum("links").alias("links"))
    of_node = nodes.drop("embedding").join(counts, "node", "left").join(linked, "node", "left")
    of_node = of_node.withColumn("component", F.coalesce("component", "node"))
    smallest = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    found = of_node.join(smallest, "component").select(
        "k1", "k2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = usable_rows.drop("embedding").join(found, ["k1", "k2"]).select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
