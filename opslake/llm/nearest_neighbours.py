"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of several tables projects vectors onto random directions and cuts every
projection into steps of one width; the steps together name a bucket.  A query
looks into its own bucket and into buckets with some steps moved by one, in the
order of estimated success: the nearer the query lies to the boundaries that it
crosses, the sooner.  The candidates of all tables are merged and ranked by
their exact distance.  Buckets are dealt by hash into cells of
some thousand vectors, which are searched independently.

The step width and the number of buckets to visit follow from a bounded sample
of the vectors, everything else covers all rows.  A cell with very many vectors
or queries is split by both.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.text import mix
from opslake.llm.vectors import matrix, usable
from opslake.session import materialize

PART = 16_384


class Tables:
    """Random projections, and the buckets of vectors and queries in them."""

    def __init__(self, sample: np.ndarray, tables: int, directions: int, steps: float, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.shape = tables, directions
        self.lines = rng.normal(size=(sample.shape[1], tables * directions))
        self.width = steps * np.maximum((sample @ self.lines).std(0), 1e-9)
        self.shift = rng.uniform(0, 1, tables * directions)
        moves = np.array(list(itertools.product((0, -1, 1), repeat=directions)))
        self.moves, self.down, self.up = moves, (moves < 0).astype(float), (moves > 0).astype(float)

    def _steps(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.lines / self.width + self.shift).reshape(-1, *self.shape)

    @staticmethod
    def _name(steps: np.ndarray) -> np.ndarray:
        near = np.clip(steps, -32, 31).astype(np.int64) + 32  # six bits each, for up to ten directions
        return (near << (6 * np.arange(steps.shape[-1]))).sum(-1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self._name(np.floor(self._steps(vectors)))

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest buckets in each table."""
        at = self._steps(vectors)
        low, into = np.floor(at), at - np.floor(at)
        cost = into ** 2 @ self.down.T + (1 - into) ** 2 @ self.up.T
        best = np.argsort(cost, axis=-1, kind="stable")[..., :count]
        return self._name(low[:, :, None] + self.moves[best])

    def enough_probes(self, vectors: np.ndarray, nearest: int, recall: float) -> int:
        """How many probes find this share of the ``nearest`` neighbours that up
        to 200 of the vectors have among all of them."""
        filed, found = self.buckets(vectors), 0.0
        far = (vectors ** 2).sum(1) - 2 * vectors[:200] @ vectors.T
        np.fill_diagonal(far, np.inf)
        near, count = np.argsort(far, 1)[:, :nearest], 25
        while found < recall and count < len(self.moves):
            count *= 2
            found = float(np.mean([(self.probes(v[None], count)[0] == filed[n][:, :, None]).any((1, 2)).mean()
                                   for v, n in zip(vectors, near)]))
        return count


def _cells(tables: Tables, cells: int, probes: int):
    """The buckets of a vector, or those that it looks into, by table and cell."""
    @F.pandas_udf("array<struct<table:int,cell:int,buckets:array<bigint>>>")
    def named(vectors: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(vectors), 32):
            part = matrix(vectors.iloc[at:at + 32])
            found = tables.probes(part, probes) if probes else tables.buckets(part)[..., None]
            cell = (mix(found.view(np.uint64)) % np.uint64(cells)).astype(int)
            out += [[{"table": t, "cell": c, "buckets": row[of == c]} for t, (row, of) in enumerate(zip(*one))
                     for c in np.unique(of).tolist()] for one in zip(found, cell)]
        return pd.Series(out)
    return named


def _nearest_in(k: int):
    """The ``k`` nearest vectors to each query among those of its buckets."""
    def rank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})]
        if len(queries) and len(found):
            bucket = np.concatenate(found["buckets"].to_numpy())
            order = np.argsort(bucket, kind="stable")
            bucket, ids, b = bucket[order], found["id"].to_numpy()[order], matrix(found["vector"])[order]
            for query, buckets, at in zip(queries["id"], queries["buckets"], matrix(queries["vector"])):
                low, high = (np.searchsorted(bucket, buckets, side) for side in ("left", "right"))
                near = np.concatenate([np.arange(x, y) for x, y in zip(low, high)])
                near = near[ids[near] != query]
                far = np.sqrt(((b[near] - at) ** 2).sum(1))
                best = np.lexsort((ids[near], far))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[near[best]], "score": far[best]}))
        return pd.concat(out)
    return rank


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 12, directions: int = 8,
           steps: float = 2.0, recall: float = 0.96, sample: int = 2000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    distance; of equally near vectors the smaller id comes first.  A vector with
    the query's own id is no neighbour.  Rows without an id, and vectors that are
    null, zero or hold a null or non-finite number, take no part; rows that
    repeat an id count as one.  ``recall`` is the share of true neighbours to find,
    measured on the sample.  A query that finds fewer than ``k`` candidates is
    compared with all vectors.
    """
    every = materialize(usable(vectors, id_col, vector_col), "vectors")
    asked = materialize(usable(queries, id_col, vector_col), "queries")
    rows = np.array([r.vector for r in every.orderBy(F.xxhash64("id"), "id").limit(sample).collect()] or [[0.0]])
    hashing, total = Tables(rows, tables, directions, steps), every.count()
    probes = hashing.enough_probes(rows, -(-k * len(rows) // max(1, total)), recall)
    cells = total // PART + 1

    def placed(rows: DataFrame, probes: int) -> DataFrame:
        return rows.select("id", "vector", F.explode(_cells(hashing, cells, probes)("vector")).alias("at")).select(
            "at.*", "id", "vector")

    def compared(asked: DataFrame, filed: DataFrame) -> DataFrame:
        """Every part of a cell's queries with every part of its vectors.  Only the
        numbers of parts are broadcast, never the queries with their buckets."""
        at = ["table", "cell"]
        parts = filed.groupBy(*at).agg(F.ceil(F.count("id") / (2 * PART)).cast("int").alias("i_parts")).join(
            asked.groupBy(*at).agg(F.ceil(F.count("id") / PART).cast("int").alias("j_parts")), at)

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            return (rows.join(F.broadcast(parts), at).withColumn(own, F.pmod(F.xxhash64("id"), f"{own}_parts").cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                    .drop("i_parts", "j_parts"))

        by = [*at, "i", "j"]
        return dealt(asked, "j", "i").groupBy(*by).cogroup(dealt(filed, "i", "j").groupBy(*by)).applyInPandas(
            _nearest_in(k), "query_id bigint, id bigint, score double")

    found = materialize(compared(placed(asked, probes), placed(every, 0)).distinct(), "candidates")
    short = asked.join(found.groupBy("query_id").count().where(F.col("count") >= k),
                       F.col("id") == F.col("query_id"), "left_anti")
    one_bucket = ["id", "vector", F.array(F.lit(0).cast("bigint")).alias("buckets"), F.lit(0).alias("table")]
    rest = compared(short.select(*one_bucket, F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell")),
                    every.select(*one_bucket, F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell")))
    best = found.unionByName(rest).distinct().groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("score", "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias(id_col), "one.score")
