"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every node's larger neighbours, then its smaller ones, are
linked to its smallest neighbour. Both group by node with a plain minimum, so a node with
very many neighbours is summed up before the shuffle, and the join that follows may be
split. No component is ever held in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every node with an edge.

    ``edges`` has the columns ``a`` and ``b``; loops, repeats and edges with a null are
    ignored. A node without edges is its own component and is not returned.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = scratch.save(edges.where("a <> b").select(high, low).distinct(), "edges")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _canonical(_moved(both, both.where("b > a")))
        small = _moved(large, large).union(_smallest(large).select(F.col("a").alias("x"), "root"))
        after = scratch.save(_canonical(small), "edges")
        scratch.drop(links)
        links = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _smallest(links: DataFrame) -> DataFrame:
    """``root``: the smallest id among node ``a`` and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))


def _moved(neighbours: DataFrame, links: DataFrame) -> DataFrame:
    """Each neighbour ``b`` in ``links`` beside the smallest id around its node ``a``."""
    return links.join(_smallest(neighbours), "a").select(F.col("b").alias("x"), "root")


def _canonical(links: DataFrame) -> DataFrame:
    ends = F.greatest("x", "root").alias("a"), F.least("x", "root").alias("b")
    return links.where("x <> root").select(*ends).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def spanning_edges(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the pairs' edges that connect all that the pairs connect."""
    if len(x) < 3:
        return x, y
    root = {int(k): int(k) for k in np.append(x, y)}

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    keep = []
    for n, (a, b) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        a, b = top(a), top(b)
        if a != b:
            root[a] = b
            keep.append(n)
    return x[keep], y[keep]
