"""Jobs checked against plain-Python versions over the odd tables
(nulls, repeated rows and repeated keys included)."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest

from opslake.plans import applog_jobs, ops_jobs, topic_jobs
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_sessions_match_python(spark, odd):
    ev = topic_jobs.events(spark, odd).filter("user_id is not null and sent_at is not null").collect()
    per = collections.defaultdict(list)
    for e in ev:
        per[e.user_id].append(e)
    want = []
    for u, es in per.items():
        es.sort(key=lambda e: e.sent_at)
        cur = [es[0]]
        for e in es[1:]:
            if e.sent_at - cur[-1].sent_at > dt.timedelta(minutes=30):
                want.append(cur)
                cur = [e]
            else:
                cur.append(e)
        want.append(cur)
    want_rows = []
    for s in want:
        buys = [e for e in s if e.event_type == "purchase"]
        want_rows.append((s[0].user_id, s[0].sent_at, s[-1].sent_at, len(s), len(buys),
                          float(sum(e.value for e in buys if e.value is not None))))
    got = topic_jobs.user_sessions(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want_rows)


def test_triggers_match_python(spark, odd):
    ev = topic_jobs.events(spark, odd).filter(
        "user_id is not null and sent_at is not null and value is not null").collect()
    per = collections.defaultdict(list)
    for e in ev:
        per[e.user_id].append(e)
    want = []
    for u, es in per.items():
        es.sort(key=lambda e: (e.sent_at, e.topic, e.partition, e.offset))
        prev = None
        for e in es:
            st = "above" if e.value > 150 else "below"
            if (prev is None and st == "above") or (prev is not None and st != prev):
                want.append((u, e.topic, e.partition, e.offset, e.sent_at, e.value, st))
            prev = st
    got = topic_jobs.value_threshold_triggers(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want)


def test_compaction_matches_python(spark, odd):
    recs = spark.read.parquet(os.path.join(odd, "topic_records.parquet")).collect()
    best = {}
    for r in recs:
        if r.key is None or len(r.key) == 0:
            continue
        k = (r.topic, bytes(r.key).decode("utf-8", "replace"))
        if k not in best or (r.offset, r.partition) > (best[k].offset, best[k].partition):
            best[k] = r
    want = [(k[0], k[1], r.partition, r.offset, r.timestamp, bytes(r.value).decode("utf-8", "replace"))
            for k, r in best.items() if r.value is not None]
    got = topic_jobs.compacted_latest_state(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want)


def test_error_alarm_matches_python(spark, odd):
    rec = applog_jobs.app_records(spark, odd).filter(
        "service is not null and event_time is not null").collect()
    step = 300
    per = collections.Counter()
    seen = set()
    for r in rec:
        p = int(r.event_time.replace(tzinfo=dt.timezone.utc).timestamp()) // step * step
        seen.add((r.service, p))
        if r.level == "ERROR":
            per[(r.service, p)] += 1
    lo = min(p for _, p in seen)
    hi = max(p for _, p in seen)
    services = {s for s, _ in seen}
    want = []
    for s in services:
        history = []
        for p in range(lo, hi + step, step):
            errors = per[(s, p)] if (s, p) in seen else None
            history.append(errors)
            last = history[-5:]
            present = [x for x in last if x is not None]
            breaches = sum(1 for x in present if x >= 3)
            state = "ALARM" if breaches >= 3 else ("INSUFFICIENT_DATA" if not present else "OK")
            want.append((s, dt.datetime.fromtimestamp(p, dt.timezone.utc).replace(tzinfo=None),
                         errors, state))
    got = applog_jobs.error_count_alarm(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want)


def test_delivery_stats_match_python(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "deliveries.parquet")).dropDuplicates(
        ["message_id", "retries"]).collect()
    last = {}
    for r in rows:
        if r.message_id not in last or r.retries > last[r.message_id].retries:
            last[r.message_id] = r
    per = collections.defaultdict(list)
    for r in rows:
        per[r.priority].append(r)
    want = []
    for p, rs in per.items():
        ok = [r for r in rs if r.success]
        msgs = collections.defaultdict(list)
        for r in rs:
            msgs[r.message_id].append(r)
        und = sum(1 for m, ms in msgs.items()
                  if not any(x.success for x in ms) and not last[m].success)
        want.append((p, len(rs), len(ok), len(rs) - len(ok),
                     sum(r.duration_ms for r in rs) / len(rs), und))
    got = ops_jobs.delivery_stats(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want)


def test_access_error_ratio_matches_python(spark, odd):
    from opslake.plans import weblog_jobs
    req = weblog_jobs.access_requests(spark, odd).select("host", "time", "status").collect()
    per = collections.defaultdict(lambda: [0, 0])
    for r in req:
        k = (r.host, r.time.replace(minute=0, second=0, microsecond=0))
        per[k][0] += 1
        per[k][1] += r.status >= 500
    want = [(h, t, n, e, e / n) for (h, t), (n, e) in per.items()]
    got = weblog_jobs.access_error_ratio_hourly(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(want)
