"""Batch jobs over the message log (``topic_records``, ``consumer_commits``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import topics as TP
from opslake.session import materialize, run_folder
from opslake.sources.files import write_table
from opslake.sources.tables import read_table
from opslake.sources.topic import POSITION, decode, encode, events_of, positions_once, typed_values, undecodable


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events, one per position (deletes and bad records left out)."""
    return decode(positions_once(records(spark, base))).events


def topic_medallion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Bronze raw records, silver validated events, quarantine and a gold
    daily summary per event type; returns the gold table."""
    raw = records(spark, base)
    folder = run_folder(spark, "medallion")
    write_table(raw, f"{folder}/bronze")
    bronze = spark.read.parquet(f"{folder}/bronze")
    typed = typed_values(positions_once(bronze)).persist(StorageLevel.MEMORY_AND_DISK)
    found = events_of(typed)
    valid = (F.col("sent_at").isNotNull() & F.col("user_id").isNotNull()
             & F.col("event_type").isNotNull())
    write_table(found.filter(valid), f"{folder}/silver")
    write_table(undecodable(typed).unionByName(
        found.filter(~valid).select(*POSITION, F.col("log_time").alias("timestamp"),
                                         F.encode("key", "UTF-8").alias("key"),
                                         F.lit(None).cast("binary").alias("value"),
                                         F.lit("missing sent_at, user_id or event_type").alias("error"))),
                f"{folder}/quarantine")
    typed.unpersist()
    silver = spark.read.parquet(f"{folder}/silver")
    late = F.col("log_time") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    gold = silver.groupBy(F.to_date("sent_at").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("total_value"), F.count_if(late).alias("late_events"))
    write_table(gold, f"{folder}/gold")
    return spark.read.parquet(f"{folder}/gold")


def topic_latency_report(spark: SparkSession, base: str) -> DataFrame:
    return TP.latency_report(events(spark, base))


def replay_from_time(spark: SparkSession, base: str) -> DataFrame:
    return TP.replay_from(records(spark, base), "2026-03-09 00:00:00")


def compacted_latest_state(spark: SparkSession, base: str) -> DataFrame:
    return TP.latest_state(records(spark, base))


def consumer_group_lag(spark: SparkSession, base: str) -> DataFrame:
    return TP.consumer_lag(records(spark, base), read_table(spark, base, "consumer_commits"))


def route_events_to_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Route each event to matching subscribers; one folder per subscriber."""
    routed = TP.route(events(spark, base)).select(*POSITION, "subscriber", "event_type")
    folder = run_folder(spark, "routed")
    write_table(routed, folder, partition_by=["subscriber"])
    return spark.read.parquet(folder).select(*POSITION, "subscriber", "event_type")


def sliding_user_activity(spark: SparkSession, base: str) -> DataFrame:
    return TP.sliding_activity(events(spark, base), 600)


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return TP.sessions(events(spark, base), "30 minutes")


def value_threshold_triggers(spark: SparkSession, base: str) -> DataFrame:
    """Threshold crossings per user; the decoded events are written once
    because the blocked ordering reads them in two branches."""
    ev = events(spark, base).select(*POSITION, "user_id", "sent_at", "value")
    return TP.threshold_triggers(materialize(ev, "trigger_events"), 150.0)


def approx_daily_users(spark: SparkSession, base: str) -> DataFrame:
    return TP.approx_daily_users(events(spark, base))


def sample_log_records(spark: SparkSession, base: str) -> DataFrame:
    return TP.sample_records(records(spark, base), 1000, 42)


def encode_events_for_topic(spark: SparkSession, base: str) -> DataFrame:
    """Encode events as keyed JSON records and write them to the sink."""
    out = encode(events(spark, base))
    folder = run_folder(spark, "encoded")
    write_table(out, folder)
    return spark.read.parquet(folder)


def same_time_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return TP.same_time_snapshot(events(spark, base))


def topic_partition_sizing(spark: SparkSession, base: str) -> DataFrame:
    return TP.partition_sizing(positions_once(records(spark, base)))


def tumbling_event_counts_batch(spark: SparkSession, base: str) -> DataFrame:
    return TP.window_counts(events(spark, base), "1 hour")


def hopping_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and value totals per event type in one-hour windows every 15
    minutes (each event in four windows); the streaming job gives the same."""
    return TP.window_counts(events(spark, base), "1 hour", "15 minutes", with_max=False)


hopping_event_counts_batch = hopping_event_counts


def compact_topic_log(spark: SparkSession, base: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Write the log as it is after compaction."""
    return materialize(TP.compact_log(records(spark, base), as_of), "compacted-log")
