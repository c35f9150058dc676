"""Streaming jobs give the batch result, and survive a restart without
losing or repeating records."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from opslake.plans import applog_jobs, topic_jobs
from opslake.sources.topic import POSITION, decode
from opslake.streaming import jobs as S
from opslake.streaming.runner import drain, read_latest, read_stream, versioned_writer
from tests.helpers import norm


def rows(df):
    """Rows as a sorted list, doubles to 9 significant digits (sums may add
    in a different order)."""
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("stream_job,batch_job", [
    (S.decode_topic_events, topic_jobs.events),
    (S.tumbling_event_counts, topic_jobs.tumbling_event_counts_batch),
    (S.hopping_event_counts, topic_jobs.hopping_event_counts_batch),
    (S.log_pattern_alerts, applog_jobs.log_pattern_alerts_batch),
    (S.request_log_stream_join, applog_jobs.request_log_stream_join),
    (S.value_threshold_triggers, topic_jobs.value_threshold_triggers),
])
def test_stream_equals_batch(spark, data_dir, stream_job, batch_job):
    base = os.path.join(data_dir, "odd")
    s = stream_job(spark, base)
    b = batch_job(spark, base).select(*s.columns)
    assert rows(s) == rows(b)


def _split_into_files(spark, src, folder, parts):
    """Split the log into ``parts`` files in log-time order (as it would
    arrive), so each restart sees newer records."""
    df = spark.read.parquet(src)
    lo, hi = df.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    step = (hi - lo) // parts + 1
    df = df.withColumn("_p", F.floor((F.unix_micros("timestamp") - F.lit(lo)) / step))
    for p in range(parts):
        df.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def test_restart_neither_loses_nor_repeats(spark, data_dir):
    src = os.path.join(data_dir, "odd", "topic_records.parquet")
    work = tempfile.mkdtemp(prefix="stream-restart-")
    pieces = _split_into_files(spark, src, f"{work}/pieces", 3)
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    schema = spark.read.parquet(src).schema
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"

    def run():
        s = read_stream(spark, inbox, schema=schema, max_files_per_trigger=1)
        s = s.withWatermark("timestamp", "2 days").dropDuplicatesWithinWatermark(POSITION)
        drain(decode(s).events, ckpt, sink_path=sink)

    for i, piece in enumerate(pieces):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(inbox, f"{i}-{f}"))
        run()
        run()
    got = spark.read.parquet(sink)
    want = decode(spark.read.parquet(src).dropDuplicates(POSITION)).events
    assert got.count() == got.select(*POSITION).distinct().count()
    assert rows(got) == rows(want.select(*got.columns))


def test_versioned_writer_replays_a_batch_idempotently(spark):
    work = tempfile.mkdtemp(prefix="versioned-")
    path = f"{work}/table"

    def merge(batch, current):
        return batch if current is None else current.unionByName(batch).groupBy("k").agg(
            F.max("v").alias("v"))

    write = versioned_writer(path, merge)
    b0 = spark.createDataFrame([(1, 1), (2, 2)], "k int, v int")
    b1 = spark.createDataFrame([(2, 5), (3, 3)], "k int, v int")
    write(b0, 0)
    write(b1, 1)
    write(b1, 1)
    got = rows(read_latest(spark, path, "k int, v int"))
    assert got == [(1, 1), (2, 5), (3, 3)]


def test_triggers_do_not_depend_on_arrival_order(spark, data_dir):
    """Feed the log newest-first in three files; crossings equal the batch."""
    src = os.path.join(data_dir, "odd", "topic_records.parquet")
    work = tempfile.mkdtemp(prefix="trigger-order-")
    pieces = _split_into_files(spark, src, f"{work}/pieces", 3)
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    for i, piece in enumerate(reversed(pieces)):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(inbox, f"{i}-{f}"))
    schema = spark.read.parquet(src).schema
    got = S.stream_threshold_triggers(spark, inbox, schema=schema, max_files_per_trigger=1)
    want = topic_jobs.value_threshold_triggers(spark, os.path.join(data_dir, "odd"))
    assert rows(got) == rows(want.select(*got.columns))


def test_jobs_resume_on_their_folder_and_keep_late_records(spark, data_dir):
    """The newer part of the log comes first; each job then runs again."""
    src = os.path.join(data_dir, "odd", "topic_records.parquet")
    work = tempfile.mkdtemp(prefix="late-records-")
    pieces = _split_into_files(spark, src, f"{work}/pieces", 3)
    inbox = f"{work}/topic_records.parquet"
    os.makedirs(inbox)
    for i, piece in enumerate(reversed(pieces)):
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(inbox, f"{i}-{f}"))
        events = S.decode_topic_events(spark, f"file:{work}", f"{work}/events")
        counts = S.tumbling_event_counts(spark, work, f"{work}/counts")
        archived = S.archive_topic_by_day(spark, work, f"{work}/archive")
    whole = os.path.join(data_dir, "odd")
    assert rows(events) == rows(topic_jobs.events(spark, whole).select(*events.columns))
    assert rows(counts) == rows(topic_jobs.tumbling_event_counts_batch(spark, whole).select(*counts.columns))
    assert archived.agg(F.sum("records")).first()[0] == spark.read.parquet(src).dropDuplicates(POSITION).count()


def test_text_after_the_object_is_no_event(spark):
    values = ['{"user_id": 1}', '{"user_id": 1} junk', '{"user_id": 1},{}', '{"user_id": 1}],[0', "[1]"]  # made up
    records = spark.createDataFrame(
        [("t", 0, i, bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, value binary").withColumns(
        {"timestamp": F.timestamp_micros(F.lit(0)), "key": F.lit(None).cast("binary")})
    found = decode(records)
    assert [r.offset for r in found.events.collect()] == [0]
    assert found.quarantine.count() == 4


def test_white_space_around_the_object_is_allowed(spark):
    values = [' \t\r\n{"user_id": 1}\n', '\x0b{"user_id": 2}', ' "{}"', ' [{"user_id": 3}]', "", "null"]  # made up
    records = spark.createDataFrame(
        [("t", 0, i, bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, value binary").withColumns(
        {"timestamp": F.timestamp_micros(F.lit(0)), "key": F.lit(None).cast("binary")})
    found = decode(records)
    assert [(r.offset, r.user_id) for r in found.events.collect()] == [(0, 1)]
    assert found.quarantine.count() == 5
