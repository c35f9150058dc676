"""Connected components of a graph that may not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` holds pairs of integers in its first two columns, in any order
    and also repeated; rows with a null or with twice the same node don't
    count.  Returns ``node`` and ``component``.

    Each round links all neighbours of a node to their smallest one, first the
    larger neighbours and then the smaller ones, until only stars around the
    smallest nodes are left: a logarithmic number of rounds, also on chains.
    Every round is written below the shared folder and read back.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while (state := edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        if not state[0]:
            break
        edges, before = materialize(_to_smallest(_larger_neighbours(edges)), "components"), state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour or itself."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = (edges.join(least, "a").where(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return others.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links ``a``-``b`` among ``n`` things
    connect: each thing with the first one of its group."""
    root = np.arange(n)
    while a.size:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]
