"""Exact order statistics per group without sending a group to one task.

Load-test reports take the element at 0-based index ``floor(n * p)``
of the sorted values.  A window over a whole group would sort a hot group
in a single task, so the selection runs in two levels: counts per coarse
bucket locate the bucket holding each wanted rank, then only the distinct
values inside those buckets are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def element_at_index(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     bucket: Column) -> DataFrame:
    """Per group, for each ``name: p`` the sorted value at index floor(n * p).

    ``bucket`` must be non-decreasing in ``value`` (e.g. ``floor(value)``).
    The data is aggregated once into counts per (group, bucket, value); the
    bucket totals, the located buckets and the final ranking all work on
    that table (Spark reuses its shuffle), and a window only ever sorts the
    distinct values of one bucket.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*keys, bucket.alias("_b"),
                                                      F.col(value).alias("_v"))
    dv = vals.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    per_bucket = dv.groupBy(*keys, "_b").agg(F.sum("_vc").alias("_c"))
    wb = (Window.partitionBy(*keys).orderBy("_b")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (per_bucket.withColumn("_hi", F.sum("_c").over(wb))
           .withColumn("_lo", F.col("_hi") - F.col("_c"))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    wanted = cum.select(
        *keys, "_b", "_lo", "_hi", "_n",
        F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p"))
                            for name, p in probs.items()])).alias("_q"))
    idx = F.floor(F.col("_n") * F.col("_q.p")).cast("long")
    hit = wanted.withColumn("_k", F.least(idx, F.col("_n") - 1)).filter(
        (F.col("_k") >= F.col("_lo")) & (F.col("_k") < F.col("_hi")))
    chosen = hit.select(*keys, "_b", "_lo", F.col("_q.name").alias("_name"), "_k")
    inside = dv.join(chosen.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
    wv = (Window.partitionBy(*keys, "_b").orderBy("_v")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = inside.withColumn("_vhi", F.sum("_vc").over(wv)).withColumn(
        "_vlo", F.col("_vhi") - F.col("_vc"))
    picked = chosen.join(ranked, [*keys, "_b"]).filter(
        (F.col("_k") - F.col("_lo") >= F.col("_vlo")) & (F.col("_k") - F.col("_lo") < F.col("_vhi")))
    return (picked.groupBy(*keys).pivot("_name", list(probs)).agg(F.first("_v")))
