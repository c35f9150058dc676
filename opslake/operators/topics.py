"""Analytics over decoded message-log events and raw log records.

Event time is the send time ``sent_at``; ``log_time`` is when the log
stored the record.  Order-dependent reports (sessions, triggers, moving
windows) split each user's timeline into day or hour blocks so a very
active user does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.operators.ordered import previous_in_order
from opslake.operators.quantiles import element_at_index
from opslake.session import materialize
from opslake.sources.topic import POSITION, key_text


def window_counts(events: DataFrame, size: str, slide: str | None = None,
                  with_max: bool = True) -> DataFrame:
    """Events and value totals per event-time window and event type."""
    rows = events.filter(F.col("sent_at").isNotNull() & F.col("event_type").isNotNull())
    win = F.window("sent_at", size, slide) if slide else F.window("sent_at", size)
    aggs = [F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value")]
    if with_max:
        aggs.append(F.max("value").alias("max_value"))
    out = rows.groupBy(win.alias("w"), "event_type").agg(*aggs)
    cols = ["window_start", "window_end", "event_type", "events", "total_value"]
    if with_max:
        cols.append("max_value")
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *cols[2:])


def sliding_activity(events: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Per event, the user's events and value total in (t - span, t].

    Each user's events are cut into hour blocks; every event is also copied
    into the next block as context, so a range frame inside one block sees
    the whole span (span must not exceed the block).  Only own rows are kept.
    """
    block_us = 3600 * 1_000_000
    assert span_seconds * 1_000_000 <= block_us
    rows = events.filter(F.col("user_id").isNotNull() & F.col("sent_at").isNotNull()).select(
        *POSITION, "user_id", "sent_at", "value", F.unix_micros("sent_at").alias("_t"))
    blk = F.floor(F.col("_t") / block_us)
    both = rows.withColumn("_copy", F.explode(F.array(
        F.struct(blk.alias("_blk"), F.lit(True).alias("_own")),
        F.struct((blk + 1).alias("_blk"), F.lit(False).alias("_own"))))).select("*", "_copy.*")
    both = both.drop("_copy")
    w = (Window.partitionBy("user_id", "_blk").orderBy("_t")
         .rangeBetween(-(span_seconds * 1_000_000 - 1), 0))
    out = (both.withColumn("events_10m", F.count(F.lit(1)).over(w))
           .withColumn("value_10m", F.coalesce(F.sum("value").over(w), F.lit(0.0)))
           .filter("_own"))
    return out.select(*POSITION, "user_id", "sent_at", "events_10m", "value_10m")


def sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """User sessions: a pause longer than ``gap`` starts a new one.

    Spark's session windows merge sessions within each task before the
    shuffle, so a very active user ships merged sessions, not raw events.
    """
    rows = events.filter(F.col("user_id").isNotNull() & F.col("sent_at").isNotNull())
    purchase = F.col("event_type") == "purchase"
    return (rows.groupBy("user_id", F.session_window("sent_at", gap))
            .agg(F.min("sent_at").alias("session_start"), F.max("sent_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(purchase).alias("purchases"),
                 F.coalesce(F.sum(F.when(purchase, F.col("value"))), F.lit(0.0))
                 .alias("purchase_value"))
            .select("user_id", "session_start", "session_end", "events", "purchases",
                    "purchase_value"))


def threshold_triggers(events: DataFrame, limit: float = 150.0) -> DataFrame:
    """A row each time a user's value crosses ``limit`` (first event if above)."""
    rows = events.filter(F.col("user_id").isNotNull() & F.col("sent_at").isNotNull()
                         & F.col("value").isNotNull())
    rows = rows.withColumn("state", F.when(F.col("value") > limit, "above").otherwise("below"))
    order = ["sent_at", "topic", "partition", "offset"]
    prev = previous_in_order(rows, ["user_id"], order, ["state"],
                             F.to_date("sent_at"), prefix="prev_")
    fire = (F.col("prev_state").isNull() & (F.col("state") == "above")) | (
        F.col("prev_state").isNotNull() & (F.col("state") != F.col("prev_state")))
    return prev.filter(fire).select("user_id", *POSITION, "sent_at", "value", "state")


def approx_daily_users(events: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ distinct users per day and type (rsd 0.8% keeps a 2%
    error bound at better than 97% probability)."""
    rows = events.filter(F.col("user_id").isNotNull() & F.col("sent_at").isNotNull())
    return rows.groupBy(F.to_date("sent_at").alias("day"), "event_type").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))


def daily_partials(events: DataFrame) -> DataFrame:
    """Mergeable daily partial aggregates per event type."""
    rows = events.filter(F.col("sent_at").isNotNull() & F.col("event_type").isNotNull())
    return rows.groupBy(F.to_date("sent_at").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("total_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def refresh_summary(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Fold new events into stored daily totals; equals a full recompute
    because count, sum, min and max merge exactly."""
    fresh = daily_partials(new_events)
    return stored.unionByName(fresh).groupBy("day", "event_type").agg(
        F.sum("events").alias("events"), F.sum("total_value").alias("total_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def latency_report(events: DataFrame) -> DataFrame:
    """Count, mean and p50/p95/p99 of delivery latency per topic.

    Percentiles are the sorted value at index floor(n * p), found exactly
    with a two-level selection (1 ms buckets, then distinct values).
    """
    rows = materialize(events.filter(F.col("sent_at").isNotNull()).select(
        "topic", ((F.unix_micros("log_time") - F.unix_micros("sent_at")) / 1000.0).alias("latency_ms")),
        "latencies")
    stats = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg("latency_ms").alias("mean_ms"))
    pct = element_at_index(rows, ["topic"], "latency_ms",
                           {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99},
                           F.floor(F.col("latency_ms")))
    return stats.join(pct, "topic", "left").select("topic", "n", "mean_ms", "p50_ms", "p95_ms",
                                                   "p99_ms")


def replay_from(records: DataFrame, start: str) -> DataFrame:
    """Per partition, every record from the first offset at or after ``start``."""
    firsts = records.filter(F.col("timestamp") >= F.lit(start).cast("timestamp")).groupBy(
        "topic", "partition").agg(F.min("offset").alias("_from"))
    # One row per partition of the log: sent to the records, which a join by partition would put into few tasks.
    joined = records.join(F.broadcast(firsts), ["topic", "partition"])
    return joined.filter(F.col("offset") >= F.col("_from")).drop("_from").dropDuplicates(POSITION)


def latest_state(records: DataFrame) -> DataFrame:
    """Log compaction: the newest record per (topic, key); a NULL value deletes.

    ``max_by`` aggregates partially before the shuffle, so a hot key sends
    one candidate per task.
    """
    rows = records.withColumn("_key", key_text(F.col("key"))).filter(F.col("_key").isNotNull())
    latest = rows.groupBy("topic", F.col("_key").alias("key")).agg(
        F.max_by(F.struct("partition", "offset", "timestamp", "value"),
                 F.struct("offset", "partition")).alias("r"))
    return latest.filter(F.col("r.value").isNotNull()).select(
        "topic", "key", F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"), F.col("r.value").cast("string").alias("value"))


def user_states(events: DataFrame) -> DataFrame:
    """What events say of each user, in a form that merges in any order.

    ``last`` orders events by send time (none is the oldest), topic, partition
    and offset.
    """
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("user_id").alias("events"), F.sum("value").alias("total_value"),
        F.max(F.struct("sent_at", *POSITION, "event_type")).alias("last"))


def merge_user_states(states: DataFrame) -> DataFrame:
    return states.groupBy("user_id").agg(
        F.sum("events").alias("events"), F.sum("total_value").alias("total_value"), F.max("last").alias("last"))


def current_user_states(states: DataFrame) -> DataFrame:
    return states.select("user_id", "events", "total_value", F.col("last.event_type").alias("last_event_type"),
                         F.col("last.sent_at").alias("last_sent_at"))


def user_state_records(states: DataFrame) -> DataFrame:
    """User states as keyed JSON records for a compacted topic."""
    state = F.to_json(F.struct(current_user_states(states).columns), {"ignoreNullFields": "false"})
    return current_user_states(states).select(
        F.encode(F.concat(F.lit("user-"), F.col("user_id").cast("string")), "UTF-8").alias("key"),
        F.encode(state, "UTF-8").alias("value"))


def compact_log(records: DataFrame, as_of: str, min_lag: str = "1 hour", delete_lifetime: str = "24 hours") -> DataFrame:
    """The records that stay when the log is compacted at ``as_of``.

    Records younger than ``min_lag`` stay.  Of the older ones, the newest of each
    topic, partition and key stays; one without a value marks a delete and goes
    once it reaches ``delete_lifetime``.  Records without a key go.  Compacting
    the result again changes nothing.
    """
    now = F.lit(as_of).cast("timestamp")
    keyed = records.where(F.octet_length("key") > 0)
    recent = F.col("timestamp") > now - F.expr(f"INTERVAL {min_lag}")
    newest = keyed.where(~recent).groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("last")).select(
        "topic", "partition", "last.offset", "last.timestamp", "key", "last.value")
    alive = F.col("value").isNotNull() | (F.col("timestamp") > now - F.expr(f"INTERVAL {delete_lifetime}"))
    return keyed.where(recent).dropDuplicates(POSITION).select(newest.columns).unionByName(newest.where(alive))


def consumer_lag(records: DataFrame, commits: DataFrame, alert_above: int = 10000) -> DataFrame:
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset"))
        .alias("committed_offset"))
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = latest.join(ends, ["topic", "partition"], "left").withColumn(
        "end_offset", F.coalesce(F.col("end_offset"), F.lit(0).cast("long")))
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0).cast("long"))
    return out.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                      lag.alias("lag")).withColumn("alert", F.col("lag") > alert_above)


# Subscribers and their match rules over decoded events; NULL never matches.
def subscriber_rules() -> list[tuple[str, Column]]:
    return [
        ("billing", F.col("event_type") == "purchase"),
        ("alerting", (F.col("event_type") == "error") | (F.col("value") > 500)),
        ("mobile", F.col("source") == "mobile"),
        ("audit", F.col("topic").rlike(r"^audit\..*$")),
    ]


def route(events: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Copy each event once per subscriber whose rule it matches."""
    rules = rules or subscriber_rules()
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return events.withColumn("subscriber", F.explode(F.filter(names, lambda x: x.isNotNull())))


def map_values(events: DataFrame) -> DataFrame:
    """Stateless transform: upper-case type, trimmed version, keys unchanged."""
    return events.select(*POSITION, "key", F.upper("event_type").alias("event_type"), "value",
                         F.regexp_replace("version", r"^\s+|\s+$", "").alias("seen_version"))


def same_time_snapshot(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("sent_at").isNotNull())
    return (rows.groupBy("sent_at").agg(F.count(F.lit(1)).alias("events"),
                                       F.count_distinct("user_id").alias("distinct_users"),
                                       F.sum("value").alias("total_value"))
            .filter(F.col("events") >= 2))


def partition_sizing(records: DataFrame, per_consumer_mb_s: float = 10.0,
                     headroom: float = 1.5) -> DataFrame:
    """Partitions per topic from the peak minute's throughput."""
    size = (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0)))
    per_min = records.groupBy("topic", F.window("timestamp", "1 minute").start.alias("m")).agg(
        F.sum(size).alias("bytes"))
    peak = per_min.groupBy("topic").agg((F.max("bytes") / 60.0 / 1_000_000.0).alias("peak_mb_s"))
    parts = F.greatest(F.ceil(F.col("peak_mb_s") / per_consumer_mb_s * headroom), F.lit(1))
    return peak.withColumn("partitions", parts.cast("int"))


def sample_records(records: DataFrame, n: int, seed: int) -> DataFrame:
    """A seeded uniform sample of ``n`` distinct positions.

    Positions are ordered by a seeded hash and the first ``n`` kept; Spark
    plans this as a distributed take-ordered, and the result does not
    depend on file layout.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in POSITION])
    return records.dropDuplicates(POSITION).orderBy(h, *POSITION).limit(n)
