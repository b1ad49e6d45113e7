"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

The balance comes from Karmarkar-Karp differencing. Every item starts as a
partial partition that fills one shard and leaves the others empty. The two
partial partitions with the largest spread are combined again and again, the
fullest shard of one with the emptiest of the other, until one is left.

Groups of equal texts are the indivisible items. A group larger than
``1 / BUNDLES`` of all bytes is an item of its own, of which there are fewer
than ``BUNDLES``; the others are bundled by hash into ``BUNDLES`` items. So at
most twice that many items are differenced, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import store, with_row_number

BUNDLES = 16_384


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing.

    Ties go to the earlier item, so the same sizes always give the same shards.
    """
    # A slot is (bytes, contents); contents is an item or a pair of contents.
    heap = []
    for item, size in enumerate(sizes):
        slots = [(size, item)] + [(0, None)] * (shards - 1)
        heap.append((-size, item, slots))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        slots = [
            (x + y, (p, q) if p is not None and q is not None else p if q is None else q)
            for (x, p), (y, q) in zip(a, reversed(b))
        ]
        slots.sort(key=lambda slot: -slot[0])
        # Only differences matter further on.
        heapq.heappush(heap, (slots[-1][0] - slots[0][0], order, slots))
        order += 1
    result = [0] * len(sizes)
    for shard, (_, contents) in enumerate(heap[0][2] if heap else []):
        pending = [contents]
        while pending:
            c = pending.pop()
            if isinstance(c, tuple):
                pending.extend(c)
            elif c is not None:
                result[c] = shard
    return result


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1. Null and empty texts are equal
    and count one byte each. ``slot`` numbers a shard's rows from 0. Repeated rows
    each keep a slot of their own. A group of copies is never split, so a
    group above ``1 / shards`` of all bytes makes its shard the largest.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = store(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("content"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("content"), F.lit(BUNDLES))
    heavy = F.col("bytes") * BUNDLES > F.lit(total)
    items = (
        groups.groupBy(F.when(heavy, F.col("content")).alias("content"), F.when(~heavy, bundle).alias("bundle"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()  # at most 2 * BUNDLES rows
    )
    items.sort(key=lambda r: (-r["bytes"], r["bundle"] is None, r["bundle"] or 0, bytes(r["content"] or b"")))
    dealt = difference([r["bytes"] for r in items], shards)
    single = [(bytes(r["content"]), s) for r, s in zip(items, dealt) if r["content"] is not None]
    bundled = [(int(r["bundle"]), s) for r, s in zip(items, dealt) if r["content"] is None]
    placed = (
        rows.join(F.broadcast(spark.createDataFrame(single, "content binary, single int")), "content", "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(spark.createDataFrame(bundled, "bundle long, bundled int")), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("single", "bundled").alias("shard"))
    )
    numbered = with_row_number(placed, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")], "row")
    first = numbered.groupBy("shard").agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
