"""Streaming jobs: each reads its table as a stream, drains what is
available into its sinks, and returns the sinks' rows.

Every job takes an optional ``folder`` for its tables and checkpoint.  Run
again on the same folder, it goes on where it stopped and adds what is new;
without one, each run starts in a folder of its own.  Records delivered again
are recognised by their identity, and late ones count like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import applogs as A
from opslake.operators import catalog as C
from opslake.operators import topics as TP
from opslake.session import run_folder
from opslake.sources.tables import table_path
from opslake.sources.topic import POSITION, decode
from opslake.streaming.runner import (drain, merged_parts, new_records, read_latest, read_parts, read_stream,
                                      versioned_writer)

def _once(spark: SparkSession, base: str, name: str, keys: list[str], folder: str,
          then: Callable[[DataFrame, int], None]) -> None:
    """Drain a table read as a stream, each record once."""
    drain(read_stream(spark, table_path(base, name)), f"{folder}/_checkpoint",
          foreach_batch=new_records(folder, keys, then))


def _append(make: Callable[[DataFrame], DataFrame], path: str) -> Callable[[DataFrame, int], None]:
    """Write what ``make`` gives for a batch to the batch's own part of a table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        make(batch).write.mode("overwrite").parquet(f"{path}/_batch={batch_id:012d}")
    return write


def _appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_batch")


def consume_log(spark: SparkSession, base: str, folder: str) -> str:
    """Decode every record once: events to the sink, undecodable records with
    their error to a dead-letter table, deletes to their own table.

    The checkpoint commits only after a batch's writes, so a restart replays an
    unfinished batch onto the same folders: nothing is lost or written twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        found = decode(batch)
        for rows, name in ((found.events, "events"), (found.quarantine, "dead_letter"), (found.deletes, "deletes")):
            _append(lambda _, rows=rows: rows, f"{folder}/{name}")(batch, batch_id)

    _once(spark, base, "topic_records", POSITION, folder, write)
    return folder


def decode_topic_events(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = consume_log(spark, base, folder or run_folder(spark, "topic_events"))
    return _appended(spark, f"{folder}/events")


def consume_with_dead_letter(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = consume_log(spark, base, folder or run_folder(spark, "topic_consumer"))

    def per_topic(name: str, col: str) -> DataFrame:
        return (spark.read.parquet(f"{folder}/{name}").select(*POSITION).distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias(col)))

    out = (per_topic("events", "processed").join(per_topic("dead_letter", "dead_lettered"),
                                                 "topic", "full")
           .join(per_topic("deletes", "deletes"), "topic", "full"))
    return out.select("topic", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("processed", "dead_lettered", "deletes")])


def drop_redelivered_records(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "deduplicated_records")
    _once(spark, base, "topic_records", POSITION, folder, _append(lambda batch: batch, f"{folder}/data"))
    return _appended(spark, f"{folder}/data")


def map_event_values(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "mapped_events")
    _once(spark, base, "topic_records", POSITION, folder,
          _append(lambda batch: TP.map_values(decode(batch).events), f"{folder}/data"))
    return _appended(spark, f"{folder}/data")


def archive_topic_by_day(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Archive each position once into its UTC day folder, then report records
    and value bytes per (day, topic)."""
    folder = folder or run_folder(spark, "topic_archive")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("timestamp")).withColumn("_batch", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "_batch").parquet(f"{folder}/data"))

    _once(spark, base, "topic_records", POSITION, folder, write)
    return _appended(spark, f"{folder}/data").groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"))


def _windowed(spark: SparkSession, base: str, folder: str, size: str, slide: str | None,
              with_max: bool) -> DataFrame:
    """Window counts kept up to date by adding each batch's partial counts to
    the days that it touches."""
    def counted(batch: DataFrame) -> DataFrame:
        return TP.window_counts(decode(batch).events, size, slide, with_max)

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "window_end", "event_type").agg(
            F.sum("events").alias("events"), F.sum("total_value").alias("total_value"),
            *[F.max("max_value").alias("max_value")] * with_max)

    _once(spark, base, "topic_records", POSITION, folder,
          merged_parts(f"{folder}/table", counted, F.to_date("window_start"), combine))
    none = counted(spark.read.parquet(table_path(base, "topic_records"))).schema
    return read_parts(spark, f"{folder}/table", none).select(none.names)


def tumbling_event_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _windowed(spark, base, folder or run_folder(spark, "tumbling_counts"), "1 hour", None, True)


def hopping_event_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    return _windowed(spark, base, folder or run_folder(spark, "hopping_counts"), "1 hour", "15 minutes", False)


def apply_product_changes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Merge each batch of the change feed into the product table by key.

    The table keeps the newest change per key, deletes included, so a late
    older change never overrides a newer one and replaying a batch gives
    the same table; live products are the keys whose newest change is not
    a delete."""
    s = read_stream(spark, table_path(base, "product_changes"))
    folder = folder or run_folder(spark, "product_table")

    drain(s, f"{folder}/_checkpoint", foreach_batch=merged_parts(
        f"{folder}/state", C.latest_changes, F.pmod(F.xxhash64("product_key"), F.lit(64)), C.newest_of))
    none = C.latest_changes(spark.read.parquet(table_path(base, "product_changes"))).schema
    return C.live_products(read_parts(spark, f"{folder}/state", none))


def user_state_topic(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Each user's current state from the log read as a stream.

    A state is the sum of what batches hold of a user, so neither order nor
    restarts matter.  Users that a batch changes are published below
    ``folder/topic`` as keyed records, whose value replaces the key's earlier one.
    """
    folder = folder or run_folder(spark, "user_state")

    def publish(states: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        records = TP.user_state_records(states.join(fresh.select("user_id"), "user_id", "left_semi"))
        records.write.mode("overwrite").parquet(f"{folder}/topic/_batch={batch_id:012d}")

    def partial(batch: DataFrame) -> DataFrame:
        return TP.user_states(decode(batch).events)

    _once(spark, base, "topic_records", POSITION, folder, merged_parts(
        f"{folder}/state", partial, F.pmod(F.xxhash64("user_id"), F.lit(64)), TP.merge_user_states, publish))
    none = partial(spark.read.parquet(table_path(base, "topic_records"))).schema
    return TP.current_user_states(read_parts(spark, f"{folder}/state", none))


def log_pattern_alerts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Scan log lines read as a stream and append alerts to an alert table."""
    folder = folder or run_folder(spark, "alerts")
    _once(spark, base, "app_log_lines", ["stream", "seq"], folder, _append(A.pattern_alerts, f"{folder}/data"))
    return _appended(spark, f"{folder}/data")


def request_log_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Web requests joined with application records of the same request id
    logged within ten seconds after them, read as two streams.

    Only a record's first line carries its time, trace and level, and every
    parsable record starts at a start line, so the application side parses
    start lines alone, statelessly.  Both sides are watermarked and the join
    has a time bound, so join state is dropped once it can no longer match.
    """
    from opslake.operators import weblogs as W
    acc = read_stream(spark, table_path(base, "access_lines"))
    req = (W.parse_access_log(acc).parsed
           .filter(F.col("request_id").isNotNull() & F.col("time").isNotNull())
           .select("host", "file", "line_no", "status", "request_id",
                   F.col("time").alias("req_time"))
           .withWatermark("req_time", "1 day"))
    lines = read_stream(spark, table_path(base, "app_log_lines"))
    starts = lines.filter(F.col("message").rlike(A.RECORD_START)).select(
        "stream", F.col("seq").alias("first_seq"), F.col("message").alias("record"))
    rec = (A.parse_records(starts).parsed
           .filter(F.col("trace_id").isNotNull() & F.col("event_time").isNotNull())
           .select("stream", "first_seq", "level", "trace_id", "event_time")
           .withWatermark("event_time", "1 day")
           .dropDuplicatesWithinWatermark(["stream", "first_seq"]))
    cond = ((req.request_id == rec.trace_id) & (rec.event_time >= req.req_time)
            & (rec.event_time <= req.req_time + F.expr("INTERVAL 10 SECONDS")))
    delay = F.floor((F.unix_micros("event_time") - F.unix_micros("req_time")) / 1000).cast("long")
    joined = req.join(rec, cond).select("host", "file", "line_no", "stream", "first_seq",
                                        "status", "level", delay.alias("delay_ms"))
    folder = run_folder(spark, "request_records")
    drain(joined, f"{folder}/_checkpoint", sink_path=f"{folder}/data")
    return spark.read.parquet(f"{folder}/data")


def value_threshold_triggers(spark: SparkSession, base: str, limit: float = 150.0) -> DataFrame:
    """Threshold crossings per user from the log read as a stream."""
    return stream_threshold_triggers(spark, table_path(base, "topic_records"), limit=limit)


def stream_threshold_triggers(spark: SparkSession, source: str, limit: float = 150.0,
                              schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Threshold crossings per user from a stream of log records, equal to
    the batch result whatever the arrival order.

    Each micro-batch appends its events to an event store (one folder per
    batch id, rewritten on replay) and recomputes the crossings of only the
    users it touched from their stored events; other users keep their rows.
    A late event therefore corrects its user's crossings instead of being
    dropped.
    """
    folder = run_folder(spark, "threshold_triggers")
    store = f"{folder}/events"
    raw = read_stream(spark, source, schema=schema, max_files_per_trigger=max_files_per_trigger)
    events = decode(raw).events.filter(
        F.col("user_id").isNotNull() & F.col("sent_at").isNotNull() & F.col("value").isNotNull()
    ).select(*POSITION, "user_id", "sent_at", "value")
    trig_schema = ("user_id BIGINT, topic STRING, partition INT, offset BIGINT, "
                   "sent_at TIMESTAMP, value DOUBLE, state STRING")

    def merge(batch: DataFrame, current: DataFrame | None) -> DataFrame:
        b = batch.sparkSession
        touched = batch.select("user_id").distinct()
        history = b.read.parquet(store).dropDuplicates(POSITION)
        fresh = TP.threshold_triggers(history.join(touched, "user_id", "left_semi"), limit)
        if current is None:
            return fresh
        return current.join(touched, "user_id", "left_anti").unionByName(fresh)

    write_triggers = versioned_writer(f"{folder}/triggers", merge)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id:012d}")
        write_triggers(batch, batch_id)

    drain(events, f"{folder}/_checkpoint", foreach_batch=write)
    return read_latest(spark, f"{folder}/triggers", trig_schema)
