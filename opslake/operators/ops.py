"""Delivery attempts and CI builds: retry plans, delivery statistics,
slow builds, latest builds and budget alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_RETRIES = 3
LOWEST_PRIORITY = 3


def attempts_once(deliveries: DataFrame) -> DataFrame:
    """One row per attempt (message_id, retries); stored copies dropped."""
    return deliveries.dropDuplicates(["message_id", "retries"])


def retry_plan(deliveries: DataFrame) -> DataFrame:
    """Failed attempts: retry after next_retries squared seconds with the
    priority lowered one step (down to 3), or give up after 3 retries."""
    failed = attempts_once(deliveries).filter(~F.coalesce(F.col("success"), F.lit(False)))
    retry = F.col("retries") < MAX_RETRIES
    nxt = F.col("retries") + 1
    prio = F.when(F.col("priority").isin(1, 2), F.col("priority") + 1).otherwise(F.col("priority"))
    return failed.select(
        "message_id", "retries",
        F.when(retry, "retry").otherwise("give_up").alias("action"),
        F.when(retry, nxt).cast("int").alias("next_retries"),
        F.when(retry, nxt * nxt).cast("int").alias("wait_s"),
        F.when(retry, prio).cast("int").alias("next_priority"))


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    a = attempts_once(deliveries)
    ok = F.coalesce(F.col("success"), F.lit(False))
    per_prio = a.groupBy("priority").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("sent"),
        F.count_if(~ok).alias("failed"), F.avg("duration_ms").alias("mean_duration_ms"))
    last = a.groupBy("message_id").agg(
        F.max_by(F.col("success"), F.col("retries")).alias("last_success"))
    msg_prio = a.groupBy("priority", "message_id").agg(F.max(ok).alias("any_ok"))
    und = (msg_prio.join(last, "message_id")
           .filter(~F.col("any_ok") & ~F.coalesce(F.col("last_success"), F.lit(False)))
           .groupBy("priority").agg(F.count(F.lit(1)).alias("undelivered")))
    return per_prio.join(und, "priority", "left").select(
        "priority", "attempts", "sent", "failed", "mean_duration_ms",
        F.coalesce("undelivered", F.lit(0)).cast("long").alias("undelivered"))


def builds_once(builds: DataFrame) -> DataFrame:
    return builds.dropDuplicates(["job", "build_number"])


def slow_builds(builds: DataFrame, as_of: str) -> DataFrame:
    """Running builds over twice their estimate, else over two hours."""
    # Stored copies are identical rows, so filtering first keeps the result
    # and lets the filter reach the Parquet scan.
    running = builds_once(builds.filter(F.col("building")))
    elapsed = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp"))
                       - F.unix_micros("started_at")) / 1000).cast("long")
    r = running.withColumn("elapsed_ms", elapsed)
    reason = (F.when((F.col("estimated_duration_ms") > 0)
                     & (F.col("elapsed_ms") > 2 * F.col("estimated_duration_ms")), "over_estimate")
              .when(F.col("elapsed_ms") > 7_200_000, "over_2h"))
    return r.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "job", "build_number", "elapsed_ms", "estimated_duration_ms", "reason")


def latest_builds(builds: DataFrame) -> DataFrame:
    """The latest build of each job as a whole row, and whether the job's
    last completed build failed (``max_by`` partial aggregation: a job with
    most builds still ships one candidate per task)."""
    b = builds_once(builds)
    cols = ["build_number", "started_at", "building", "result", "duration_ms"]
    latest = b.groupBy("job").agg(
        F.max_by(F.struct(*cols), F.struct("started_at", "build_number")).alias("r"))
    done = b.filter(~F.col("building")).groupBy("job").agg(
        F.max_by("result", F.struct("started_at", "build_number")).alias("_last_result"))
    return latest.join(done, "job", "left").select(
        "job", *[F.col(f"r.{c}").alias(c) for c in cols],
        F.coalesce(F.col("_last_result") == "FAILURE", F.lit(False)).alias("last_failed"))


def budget_alerts(builds: DataFrame, budget: float, shares: list[int], per_minute: float
                  ) -> DataFrame:
    """First day actual or straight-line forecast spend reaches each share.

    The period runs from the first to the last day with builds; a value can
    first reach a share only on a day with spend, so daily totals suffice.
    """
    b = builds_once(builds).withColumn("day", F.to_date("started_at"))
    span = b.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).first()
    if span is None or span["d0"] is None:
        return builds.sparkSession.createDataFrame([], "share_pct INT, kind STRING, first_day DATE")
    days_in_period = (span["d1"] - span["d0"]).days + 1
    cost = F.when(~F.col("building"), F.col("duration_ms") / 60000.0 * per_minute).otherwise(0.0)
    daily = b.groupBy("day").agg(F.sum(cost).alias("spend"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (daily.withColumn("actual", F.sum("spend").over(w))
               .withColumn("elapsed", F.datediff("day", F.lit(span["d0"])) + 1)
               .withColumn("forecast", F.col("actual") / F.col("elapsed") * days_in_period))
    targets = builds.sparkSession.createDataFrame(
        [(s, k) for s in shares for k in ("actual", "forecast")], "share_pct INT, kind STRING")
    values = running.select("day", F.explode(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col("actual").alias("v")),
        F.struct(F.lit("forecast").alias("kind"), F.col("forecast").alias("v")))).alias("x"))
    values = values.select("day", "x.kind", "x.v")
    reached = values.join(F.broadcast(targets), "kind").filter(
        F.col("v") >= F.col("share_pct") / 100.0 * budget)
    first = reached.groupBy("share_pct", "kind").agg(F.min("day").alias("first_day"))
    return targets.join(first, ["share_pct", "kind"], "left")


def fleet_snapshot(queue: DataFrame, executors: DataFrame, as_of: str) -> DataFrame:
    """CI fleet at one moment: queue length, oldest wait in whole seconds
    (0 when empty), total and busy executors, offline nodes.  A row without an
    executor number stands for a node that has none."""
    now = F.lit(as_of).cast("timestamp")
    waiting = queue.filter(F.col("queued_at") <= now)
    q = waiting.agg(F.count(F.lit(1)).alias("queue_length"),
                    F.coalesce(F.floor(F.max(F.unix_micros(now) - F.unix_micros("queued_at")) / 1e6),
                               F.lit(0)).cast("long").alias("oldest_wait_s"))
    e = executors.agg(F.count("executor").alias("executors"),
                      F.count_if(F.col("busy") & F.col("online")).alias("busy_executors"),
                      F.count_distinct(F.when(~F.col("online"), F.col("node"))).alias("offline_nodes"))
    return _one_row(q, e)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (joined on a constant key)."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def node_concurrency(builds: DataFrame, as_of: str) -> DataFrame:
    """Most builds running at once per node and UTC day, the first moment of that,
    and the hours built.

    A build runs from its start until before its end; one still building, until
    ``as_of``.  Builds are cut at midnight, so each day of a node is counted alone.
    """
    start = F.unix_micros("started_at")
    end = F.when(F.col("building"), F.unix_micros(F.lit(as_of).cast("timestamp"))).otherwise(start + F.col("duration_ms") * 1000)
    runs = (builds_once(builds).where(F.col("node").isNotNull()).select("node", start.alias("start"), end.alias("end"))
            .where(F.col("end") > F.col("start")))
    day_of = F.to_date(F.timestamp_micros("start")), F.to_date(F.timestamp_micros(F.col("end") - 1))
    midnight = F.unix_micros(F.col("day").cast("timestamp"))
    next_day = F.unix_micros(F.date_add("day", 1).cast("timestamp"))
    parts = runs.select("node", "start", "end", F.explode(F.sequence(*day_of)).alias("day")).select(
        "node", "day", F.greatest("start", midnight).alias("start"), F.least("end", next_day).alias("end"))
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("length"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length"))
    moments = (parts.select("node", "day", F.inline(F.array(begins, ends))).groupBy("node", "day", "at")
               .agg(F.sum("change").alias("change"), F.sum("length").alias("length")))
    so_far = Window.partitionBy("node", "day").orderBy("at")
    running = moments.withColumn("running", F.sum("change").over(so_far))
    return running.groupBy("node", "day").agg(
        F.max("running").cast("int").alias("peak"),
        F.timestamp_micros(F.min_by("at", F.struct(-F.col("running"), "at"))).alias("peak_at"),
        (F.sum("length") / 3.6e9).alias("build_hours"))
