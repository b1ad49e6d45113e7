"""Connected components of links, in tasks and across them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.llm.frames import store


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node each of ``size`` nodes reaches by the links ``a[i]-b[i]``."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) but each component's smallest.

    ``component`` is the smallest node reachable. Links are rewired to ever
    smaller neighbours, in turn for the larger and the smaller neighbours of
    every node, until each component is a star around its smallest node. Each turn
    aggregates before it joins, so a node with many links is one row there.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = store(links.distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # A smaller end hands its smallest neighbour to its larger neighbours ...
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a")
        larger = larger.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        # ... and a larger end to its smaller ones.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
