"""Order-dependent computations that stay parallel when one key is huge.

A window partitioned only by an entity key (a stream, a user) sends all of
that key's rows to one task; when one key holds a third of the data that
task dominates the job.  These helpers split each key's rows into ordered
blocks (``block``: a number derived from the order column, e.g. the day or
``seq // 65536``), run the window per (key, block), and fix the block edges
with a small per-block carry table, which has only one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.session import materialize


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column,
                block: Column, out: str) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same keys up to this row.

    Rows are ordered by ``order`` and ``block`` must be non-decreasing in
    that order.  Used for "last start seen" (forward fill of a rising value).
    """
    tmp = df.withColumn("_blk", block).withColumn("_val", value)
    w = (Window.partitionBy(*keys, "_blk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tmp.withColumn("_local", F.max("_val").over(w))
    per_block = tmp.groupBy(*keys, "_blk").agg(F.max("_val").alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(wb)).drop("_bmax")
    joined = local.join(carry, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_blk", "_val", "_local", "_carry")


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], carry_cols: list[str],
                      block: Column, prefix: str = "prev_") -> DataFrame:
    """Columns of the previous row (by ``order``) of the same keys.

    Within a block this is ``lag``; the first row of a block takes the last
    row of the nearest earlier block that has rows.
    """
    tmp = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    local = tmp
    for c in carry_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    local = local.withColumn("_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*order)
    last = tmp.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(*carry_cols), order_struct).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")
    joined = local.join(carry, [*keys, "_blk"], "left")
    for c in carry_cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    return joined.drop("_blk", "_first", "_carry", *[f"_lag_{c}" for c in carry_cols])


def next_in_order(df: DataFrame, keys: list[str], order: list[str], carry_cols: list[str],
                  block: Column, prefix: str = "next_") -> DataFrame:
    """Columns of the next row (by ``order``) of the same keys; the mirror
    of :func:`previous_in_order`, with the carry taken from later blocks."""
    tmp = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    local = tmp
    for c in carry_cols:
        local = local.withColumn(f"_lead_{c}", F.lead(c).over(w))
    wdesc = Window.partitionBy(*keys, "_blk").orderBy(*[F.col(o).desc() for o in order])
    local = local.withColumn("_last", F.row_number().over(wdesc) == 1)
    first = tmp.groupBy(*keys, "_blk").agg(
        F.min_by(F.struct(*carry_cols), F.struct(*order)).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carry = first.withColumn("_carry", F.lead("_first").over(wb)).drop("_first")
    joined = local.join(carry, [*keys, "_blk"], "left")
    for c in carry_cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_last"), F.col("_carry")[c]).otherwise(F.col(f"_lead_{c}")))
    return joined.drop("_blk", "_last", "_carry", *[f"_lead_{c}" for c in carry_cols])


def partition_numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Rows range-partitioned by ``order``, with their partition in ``_pid``.

    They are written and read back: a later plan may use the rows in several
    branches, and each would otherwise draw partition bounds of its own.
    """
    return materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), "ranges")


def positions(df: DataFrame, by: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """1-based position of each row within its group in ``order`` (which
    must be a total order), without a window over a whole group.

    Rows are range-partitioned on (group, order): a large group spans many
    partitions.  Each partition numbers its rows per group; a small table of
    per-(partition, group) counts gives every partition its offset.
    """
    parts = partition_numbered(df, *[F.col(b) for b in by], *order)
    w = Window.partitionBy("_pid", *by).orderBy(*order)
    local = parts.withColumn("_i", F.row_number().over(w))
    counts = local.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0))).drop("_n")
    joined = join_null_safe(local, offsets, ["_pid", *by])
    return joined.withColumn(name, (F.col("_off") + F.col("_i")).cast("long")).drop(
        "_pid", "_i", "_off")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other (as groups do)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
