"""Service, permission, CI and erasure reports, and file loading, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import as_bag, assert_same_rows, duck
from opslake.operators import applogs, governance, ops
from opslake.plans import applog_jobs, event_jobs, ops_jobs
from opslake.sources.arrivals import load_log, load_new_files, loaded_lines
from opslake.sources.tables import read_table
from opslake.sources.topic import decode


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_errors_at_the_hour_count_for_the_hour_before(spark):
    times = ["2026-03-02 10:00:00", "2026-03-02 10:00:00.000001", "2026-03-02 11:00:00"]
    rows = spark.createDataFrame([("a", "ERROR", t, m) for t, m in zip(times, [None, "y", "x"])],
                                 "service string, level string, event_time string, message string")
    found = applogs.errors_by_hour(rows.withColumn("event_time", F.col("event_time").cast("timestamp")))
    assert {(r.ts.hour, r.log_errors, r.top_message) for r in found.collect()} == {(10, 1, None), (11, 2, "x")}


def test_permission_use(spark, odd):
    requests, statements = read_table(spark, odd, "access_requests"), read_table(spark, odd, "policy_statements")
    rules = {tuple(r) for r in statements.select(*governance.STATEMENT).collect()}

    def matches(rule, r):
        _, _, *patterns, key, value = rule
        fits = all(re.fullmatch(".*".join(map(re.escape, p.split("*"))), x, re.S)
                   for p, x in zip(patterns, (r.principal, r.action, r.resource)))
        return fits and (key is None or (value is not None and (r.context or {}).get(key) == value))

    allowed, needed = collections.Counter(), collections.Counter()
    for r in {r.request_id: r for r in requests.collect()}.values():
        hits = [rule for rule in rules if matches(rule, r)]
        if all(h[1] == "Allow" for h in hits):
            allowed.update(hits)
            needed.update(hits if len(hits) == 1 else [])
    want = [(r[0], *r[2:], allowed[r], needed[r]) for r in rules if r[1] == "Allow"]
    assert sum(needed.values())
    assert_same_rows(ops_jobs.unused_permissions_report(spark, odd), want)
    assert governance.permission_use(requests.where("false"), statements).agg(F.sum("allowed")).first()[0] == 0


def plain_concurrency(rows, as_of):
    """Counts the builds of each node at every moment at which one begins."""
    runs, day = collections.defaultdict(set), dt.timedelta(days=1)
    for r in rows:
        end = as_of if r.building else r.started_at + dt.timedelta(milliseconds=r.duration_ms)
        if r.node is not None and end > r.started_at:
            runs[r.node].add((r.started_at, end, r.job, r.build_number))
    out = []
    for node, found in runs.items():
        at = min(found)[0].replace(hour=0, minute=0, second=0, microsecond=0)
        while at < max(f[1] for f in found):
            parts = [(max(s, at), min(e, at + day)) for s, e, *_ in found if s < at + day and e > at]
            if parts:
                peak, first = max((sum(s <= t < e for s, e in parts), -t.timestamp()) for t, _ in parts)
                moment = next(t for t, _ in parts if t.timestamp() == -first)
                out.append((node, at.date(), peak, moment, sum((e - s).total_seconds() for s, e in parts) / 3600))
            at += day
    return out


def test_node_concurrency(spark, odd):
    as_of = dt.datetime(2026, 3, 16)
    assert_same_rows(ops_jobs.ci_node_concurrency(spark, odd), plain_concurrency(read_table(spark, odd, "build_runs").collect(), as_of))
    # Back to back, over three days, still running, of no length; made up for the test.
    start = dt.datetime(2026, 3, 13, 22)
    hours = [(0, 1), (1, 1), (0, 40), (30, None), (3, 0)]
    rows = [("j", i, "n", start + dt.timedelta(hours=a), b is None, 3600_000 * (b or 0)) for i, (a, b) in enumerate(hours)]
    builds = spark.createDataFrame(rows + rows[:2], "job string, build_number long, node string, started_at timestamp, building boolean, duration_ms long")
    found = ops.node_concurrency(builds, "2026-03-16 00:00:00")
    assert_same_rows(found, plain_concurrency(builds.collect(), as_of))
    assert [r.peak for r in found.orderBy("day").collect()] == [2, 1, 2]


def test_erasing_users(spark, odd, tmp_path):
    users, folder = [2, 45, 1000000000007], str(tmp_path / "kept")
    found = {(r.source, r.user_id): r.erased for r in ops_jobs.erase_user_data(spark, odd, users, folder).collect()}
    log = read_table(spark, odd, "topic_records")
    named = {(r.topic, r.partition, r.offset): r.user_id for r in decode(log).events.collect()}
    count, kept = collections.Counter(), []
    for r in log.collect():
        owners = {n for n in users if (r.key is not None and bytes(r.key) == b"user-%d" % n)
                  or named.get((r.topic, r.partition, r.offset)) == n}
        count.update(owners)
        kept += [] if owners else [tuple(r)]
    assert count and {n: found["topic_records", n] for n in users} == {n: count[n] for n in users}
    assert as_bag(read_table(spark, folder, "topic_records").collect()) == as_bag(kept)
    lines = read_table(spark, odd, "app_log_lines")
    left = read_table(spark, folder, "app_log_lines")
    assert lines.count() - left.count() == sum(n for (s, _), n in found.items() if s == "app_log_lines") > 0
    gone = applog_jobs.app_records(spark, odd).where(~F.coalesce(F.col("user_id").isin([f"user-{n}" for n in users]), F.lit(False)))
    assert as_bag(applog_jobs.app_records(spark, folder).collect()) == as_bag(gone.collect())
    assert {r.erased for r in ops_jobs.erase_user_data(spark, folder, users).collect()} == {0}


def test_files_are_loaded_once(spark, tmp_path):
    source, table = tmp_path / "logs", str(tmp_path / "table")
    source.mkdir()
    texts = {"a b.log": "one\n\n two\r\n", "a[1].log": "x\n" * 5, "empty.log": "", "%2F.log": "é\n"}
    (source / "a b.log").write_bytes(texts["a b.log"].encode())
    assert load_new_files(spark, str(source), table) == 1
    for name, text in texts.items():
        (source / name).write_bytes(text.encode())
    assert [load_new_files(spark, str(source), table) for _ in range(2)] == [2, 0]
    log = load_log(spark, table).collect()
    assert sorted((r.bytes, r.lines, r.run) for r in log) == sorted(
        (len(t.encode()), t.count("\n"), 1 if n == "a b.log" else 2) for n, t in texts.items() if t)
    # Lines of a run that broke off before it was logged don't count.
    spark.createDataFrame([("f", "lost")], "uri string, line string").write.parquet(f"{table}/lines/batch=broken")
    want = [line for t in texts.values() for line in t.split("\n")[:-1]]
    assert sorted(r.line for r in loaded_lines(spark, table).collect()) == sorted(want)


def test_customer_activity(spark, odd, tmp_path):
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    read_table(spark, odd, "events").select(F.to_json(F.struct("*"), options)).write.text(str(tmp_path / "raw"))
    found = event_jobs.customer_activity_gold(spark, odd, str(tmp_path / "raw"), str(tmp_path / "out"), "activity_test")
    assert_same_rows(found, duck(odd).execute(event_jobs.ACTIVITY_PER_NATION_SEGMENT).fetchall())
    assert spark.sql("SELECT sum(customers) FROM activity_test").first()[0] == read_table(spark, odd, "customer").count()
    spark.sql("DROP VIEW activity_test")
