"""Alarm evaluation over periodic statistics (M of N breaching periods).

States follow the usual metric-alarm rules: ALARM when at least ``m`` of the
last ``n`` periods breach, INSUFFICIENT_DATA when all ``n`` are missing,
else OK.  Periods are laid on a dense grid per key so gaps are explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_alarm(col: str) -> Column:
    return F.coalesce(F.col(col) == "ALARM", F.lit(False))


def dense_grid(df: DataFrame, keys: list[str], period_col: str, step_seconds: int) -> DataFrame:
    """Every (key, period) from the first to the last period of the data.

    The two bounds are scalars (one aggregate row); the grid is generated
    per key with ``sequence`` so no join against a period table is needed.
    """
    bounds = df.agg(F.min(period_col).alias("lo"), F.max(period_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.select(*keys, period_col).limit(0)
    lo, hi = bounds["lo"], bounds["hi"]
    seq = F.sequence(F.lit(lo), F.lit(hi), F.expr(f"INTERVAL {step_seconds} SECONDS"))
    return df.select(*keys).distinct().select(*keys, F.explode(seq).alias(period_col))


def alarm_states(per_period: DataFrame, keys: list[str], period_col: str, value_col: str,
                 step_seconds: int, threshold: float, m: int, n: int,
                 missing: str = "missing") -> DataFrame:
    """Alarm state per key and period from a per-period statistic.

    ``missing`` treats absent periods as ``missing`` (default),
    ``breaching``, ``notBreaching`` or ``ignore`` (hold the previous state).
    """
    grid = dense_grid(per_period, keys, period_col, step_seconds)
    full = grid.join(per_period, [*keys, period_col], "left")
    breach = (F.col(value_col) >= F.lit(threshold)).cast("int")
    w = Window.partitionBy(*keys).orderBy(period_col).rowsBetween(-(n - 1), 0)
    full = (full.withColumn("_breaches", F.coalesce(F.sum(breach).over(w), F.lit(0)))
            .withColumn("_present", F.count(value_col).over(w)))
    absent = F.lit(n) - F.col("_present")
    breaches = F.col("_breaches") + (absent if missing == "breaching" else F.lit(0))
    none_present = F.col("_present") == 0
    if missing == "notBreaching" or missing == "breaching":
        state = F.when(breaches >= m, "ALARM").otherwise("OK")
    else:
        state = (F.when(breaches >= m, "ALARM").when(none_present, "INSUFFICIENT_DATA")
                 .otherwise("OK"))
    full = full.withColumn("state", state)
    if missing == "ignore":
        held = F.when(F.col(value_col).isNotNull(), F.col("state"))
        wl = (Window.partitionBy(*keys).orderBy(period_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        full = full.withColumn("state", F.coalesce(F.last(held, ignorenulls=True).over(wl),
                                                   F.lit("INSUFFICIENT_DATA")))
    return full.drop("_breaches", "_present")


def states_by_period(states: DataFrame, key_col: str, period_col: str,
                     columns: dict[str, str]) -> DataFrame:
    """One row per period with the state of each named key as a column."""
    aggs = [F.max(F.when(F.col(key_col) == k, F.col("state"))).alias(name)
            for k, name in columns.items()]
    return states.groupBy(period_col).agg(*aggs)
