"""Groups of nearly equal embeddings by an exact metric range join.

On unit vectors a cosine of at least ``similarity`` is a distance of at most
some radius.  A few vectors serve as pivots, and every vector lives in the cell
of its nearest pivot.  By the triangle inequality, a vector within the radius
of a cell's member is nearer to that cell's pivot than to its own plus twice
the radius; such vectors are copied into the cell.  Of two cells, only the one
with the smaller number gets the copies, so each pair meets once.  Cells are
then joined independently.  Large cells are cut into tiles, so that one pivot
with a third of all vectors is spread over many tasks.

In spaces of many dimensions most distances are alike and most vectors are
copied: the comparisons then grow with the square of their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.graph import components, spanning_links
from opslake.llm.vectors import matrix, usable
from opslake.session import materialize

TILE = 8192


def _cells(pivots: np.ndarray, reach: float):
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        """The vector's own cell, then the earlier cells that it borders on."""
        at = matrix(vectors)
        far = np.sqrt(np.maximum(0, 2 - 2 * at @ pivots.T))
        own = far.argmin(1)
        near = (far <= far.min(1)[:, None] + reach + 1e-9) & (np.arange(len(pivots)) < own[:, None])
        return pd.Series([np.append(o, np.flatnonzero(n)).astype(np.int32) for o, n in zip(own, near)])
    return cells


def _join_tile(similarity: float):
    def join(tile: pd.DataFrame) -> pd.DataFrame:
        """Links between the tile's own members and its other vectors: how many
        each vector has, and one link to the first vector of its group.  Every
        block of rows is reduced to these at once."""
        own, other = tile[tile["left"]], tile[~tile["left"]]
        if own.empty or other.empty:
            return pd.DataFrame({"id": [], "n": [], "root": []}).astype("int64")
        a, b = matrix(own["vector"]), matrix(other["vector"])
        a_id, b_id, home = own["id"].to_numpy(), other["id"].to_numpy(), other["home"].to_numpy()
        ids, at = np.unique(np.concatenate((a_id, b_id)), return_inverse=True)
        copies = np.zeros(len(ids), np.int64)
        copies[at] = np.concatenate((own["copies"], other["copies"]))
        count, linked, first = np.zeros(len(ids), np.int64), np.zeros(0, int), np.zeros(0, int)
        rough_a, rough_b = a.astype(np.float32), b.astype(np.float32).T
        for start in range(0, len(a), 256):
            i, j = np.nonzero(rough_a[start:start + 256] @ rough_b >= similarity - 1e-5)
            i += start
            once = ~home[j] | (a_id[i] < b_id[j])  # both orders of two members of the cell meet
            i, j = i[once], j[once]
            exact = np.zeros(len(i), bool)
            for k in range(0, len(i), 1 << 16):
                x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
                exact[k:k + (1 << 16)] = np.einsum("ij,ij->i", a[x], b[y]) >= similarity
            x, y = at[:len(a)][i[exact]], at[len(a):][j[exact]]
            np.add.at(count, x, copies[y])
            np.add.at(count, y, copies[x])
            linked, first = spanning_links(len(ids), np.concatenate((linked, x)), np.concatenate((first, y)))
        root = np.arange(len(ids))
        root[linked] = first
        some = count > 0
        return pd.DataFrame({"id": ids[some], "n": count[some], "root": ids[root[some]]})
    return join


def near_duplicates(vectors: DataFrame, similarity: float = 0.95, pivots: int | None = None, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Every vector id with the number ``n_links`` of other vectors of at least
    this cosine, and ``component_id``, the smallest id reachable over links.

    Vectors that are null, zero, hold a null or non-finite number, or have another
    length than most have no links.  Rows that repeat an id count as one, rows
    without an id don't count.  ``pivots`` grows with the square root of the
    number of vectors if it isn't given.
    """
    def scaled(by: Column) -> Column:
        return F.transform("vector", lambda x: x / by)

    largest = F.array_max(F.transform("vector", F.abs))  # squares of tiny numbers would vanish
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    members = materialize(usable(vectors, id_col, vector_col).withColumn("vector", scaled(largest)).select(
        "id", scaled(norm).alias("vector")), "unit-vectors")
    # Equal vectors count as one with so many copies.
    units = materialize(members.groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies")),
                        "distinct-vectors")
    pivots = pivots or max(12, math.isqrt(units.count()) // 8)
    chosen = [r.vector for r in units.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    ids = vectors.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct()
    if not chosen:
        return ids.select(id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    reach = 2 * float(np.sqrt(2 - 2 * similarity))
    placed = materialize(units.withColumn("cells", _cells(np.array(chosen), reach)("vector")), "cells")
    copied = F.posexplode("cells").alias("borrowed", "cell")
    sizes = (placed.select("cells", copied).groupBy("cell")
             .agg(F.count_if(F.col("borrowed") == 0).alias("own"), F.count("cell").alias("all"))).collect()  # by pivot
    own_tiles = F.create_map(*[F.lit(int(x)) for r in sizes for x in (r.cell, r.own // TILE + 1)])
    all_tiles = F.create_map(*[F.lit(int(x)) for r in sizes for x in (r.cell, r["all"] // TILE + 1)])

    def tile_of(tiles: Column) -> Column:
        return F.pmod(F.xxhash64("id"), tiles).cast("int")

    def every(tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), tiles - 1))

    own = placed.select("id", "copies", "vector", F.get("cells", F.lit(0)).alias("cell"))
    left = own.withColumn("i", tile_of(own_tiles[F.col("cell")])).select(
        "cell", "i", every(all_tiles[F.col("cell")]).alias("j"), F.lit(True).alias("left"), F.lit(True).alias("home"), "id", "copies", "vector")
    right = placed.select("id", "copies", "vector", copied).withColumn("j", tile_of(all_tiles[F.col("cell")])).select(
        "cell", every(own_tiles[F.col("cell")]).alias("i"), "j", F.lit(False).alias("left"),
        (F.col("borrowed") == 0).alias("home"), "id", "copies", "vector")
    found = materialize(left.unionByName(right).groupBy("cell", "i", "j").applyInPandas(
        _join_tile(similarity), "id bigint, n bigint, root bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select("id", "root"))
    known = (units.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = members.join(known, "vector").select(F.col("id").alias(id_col), "n_links", "component_id")
    return ids.join(linked, id_col, "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", id_col).alias("component_id"))
