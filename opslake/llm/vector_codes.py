"""Compression of vectors to short codes by product quantisation in integers.

Components become integers by ``floor(scale * x)``.  A vector is cut into equal
parts, and each part is replaced by the number of the nearest entry in the
codebook of its position.  Codebooks start with the vectors of the smallest ids
and improve by rounds of assigning and averaging.

All numbers are exact, so the result doesn't depend on the machine or on how
rows are dealt.  Dot products still run as float64 matrix products: integers are
broken into limbs so small that every product of two limbs, summed over a part,
stays below 2^53; the limb products are joined in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.vectors import of_one_length
from opslake.session import materialize

#: Magnitudes from here on could overflow a squared distance.
LARGEST = 1 << 28
ROWS = 4096


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays that add up to integers: the sum of ``limb[i] << bits * i``.

    All but the last are in 0 to 2^bits - 1; the last keeps the sign.
    """
    out = []
    while x.size and max(int(x.max()), -int(x.min())) >= 1 << bits:
        out.append((x & ((1 << bits) - 1)).astype(float))
        x = x >> bits
    return [*out, x.astype(float)]


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of the rows of two integer matrices."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part, and its squared distance."""
    far = (entries ** 2).sum(1) - 2 * dots(parts, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(parts)), best] + (parts ** 2).sum(1)


def _blocks(batches: Iterator[pa.RecordBatch], positions: int
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows, and their integers by row, position and component."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            flat = rows.column(rows.num_columns - 1).flatten().to_numpy()
            yield rows, flat.reshape(len(rows), positions, -1)


def _integers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows whose vectors are usable."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where((F.size(v) > 0) & ~bad)
    return of_one_length(found).withColumn("vector", F.transform(v, lambda x: F.when(
        F.abs(x) < LARGEST / scale, F.floor(x * scale)).otherwise(F.raise_error(F.lit(
            f"a component of {LARGEST // scale} or more is too large to be coded")).cast("bigint"))))


def _sums(codebooks: np.ndarray):
    """Per position and entry: how many parts of a task are nearest to it, and their sum."""
    positions, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((positions, entries), np.int64), np.zeros((positions, entries, size), np.int64)
        for _, parts in _blocks(batches, positions):
            for p in range(positions):
                best, _ = nearest(parts[:, p], codebooks[p])
                count[p] += np.bincount(best, minlength=entries)
                np.add.at(total[p], best, parts[:, p])
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"position": p.astype(np.int32), "entry": e.astype(np.int32),
                                          "n": count[p, e], "sums": list(total[p, e])})
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in _blocks(batches, len(codebooks)):
            found = [nearest(parts[:, p], book) for p, book in enumerate(codebooks)]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(far for _, far in found))], ["id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, positions: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by position, entry and component.

    Returns one row per usable vector: the id, ``code`` (a byte per position),
    ``error`` (the squared distance to what the code stands for) and
    ``label_error`` (the sum of errors over all rows of an equal label; null
    labels count as equal).  Rows whose vector is null or holds a null or
    non-finite number are left out.  Repeated rows each get their code.  With
    fewer than ``entries`` vectors the codebooks are smaller, and without any
    they are empty.  Vectors of another length than most are left out as well.
    A length that is no multiple of ``positions`` and components of 2^28 /
    ``scale`` or more raise an error, as do sums of errors beyond 64 bits.

    Codebooks have at most 256 entries, so what reaches the driver is small.
    """
    rows = materialize(_integers(vectors, id_col, vector_col, label_col, scale), "integer-vectors")
    first = [r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    if first and len(first[0]) % positions:
        raise ValueError(f"a vector of {len(first[0])} components can't be cut into {positions} equal parts")
    size = len(first[0]) // positions if first else 1
    codebooks = np.array(first, np.int64).reshape(len(first), positions, size).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        sums = rows.select("vector").mapInArrow(
            _sums(codebooks), "position int, entry int, n bigint, sums array<bigint>")
        total = sums.groupBy("position", "entry").agg(F.sum("n").alias("n"), *[
            F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]).collect()
        codebooks = codebooks.copy()
        for position, entry, n, *parts in total:
            codebooks[position, entry] = [int(x) // n for x in parts]
    coded = rows.select("id", "label", "vector").mapInArrow(
        _codes(codebooks), f"id {kinds['id']}, label {kinds['label']}, code binary, error bigint")
    coded = materialize(coded, "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error"), codebooks
