"""Embedding tables as rows of numbers that can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_one_length(found: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has the most frequent length, of equally frequent ones the greatest."""
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (lengths.length if lengths else 0))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of one row per id, without rows whose id or vector
    is null, whose vector is zero, or that hold a null or non-finite number.

    Vectors of different lengths can't be compared: only those of the most
    frequent length count.  Of rows that repeat an id, the smallest vector counts.
    """
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & ~bad & F.exists(v, lambda x: x != 0)))
    return (of_one_length(found)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows; there is one at least."""
    return np.stack(column.to_numpy()).astype(float)
