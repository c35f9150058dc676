"""Edge cases of the operators on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from opslake.functions import features as FX
from opslake.operators import applogs as A
from opslake.operators import ops as O
from opslake.operators import topics as TP
from opslake.operators import users as U

T0 = dt.datetime(2026, 1, 15, 12, 0, 0)


def test_validation_rules_first_failure_wins(spark):
    # Made-up sign-up requests for the test.
    rows = [
        (1, "", "a@b.co", T0 - dt.timedelta(days=9000), T0),
        (2, "rosa", "rosa at home", T0 - dt.timedelta(days=9000), T0),
        (3, "zq", "a@b.co", T0 - dt.timedelta(days=9000), T0),
        (4, "kid", "k@b.co", T0 - dt.timedelta(days=3650), T0),
        (5, "nils_k7", "j@b.co", T0 - dt.timedelta(days=9000), T0),
        (6, " padded ", "p@b.co", T0 - dt.timedelta(days=9000), T0),
        (7, "newline\n", "n@b.co", T0 - dt.timedelta(days=9000), T0),
        (8, "marawin", "Mara.Q@Post.EXAMPLE", T0 - dt.timedelta(days=9000), T0),
        (11, "padmail", "  pad@b.co ", T0 - dt.timedelta(days=9000), T0),
        (9, "nobirth", "x@b.co", None, T0),
        (10, None, None, None, T0),
        (8, "marawin", "Mara.Q@Post.EXAMPLE", T0 - dt.timedelta(days=9000), T0),
    ]
    df = spark.createDataFrame(rows, "request_id long, username string, email string, "
                               "birth_date timestamp, submitted_at timestamp")
    out = {r.request_id: r for r in U.validate_signups(df).checked.collect()}
    assert len(out) == 11
    assert out[11].error == "invalid_email"
    assert out[1].error == "empty_username"
    assert out[2].error == "invalid_email"
    assert out[3].error == "invalid_username"
    assert out[4].error == "underage"
    assert out[5].error == "invalid_username"
    assert out[6].error == "invalid_username"
    assert out[7].error == "invalid_username"
    assert out[8].error is None and out[8].email == "mara.q@post.example"
    assert out[9].error == "missing_birth_date"
    assert out[10].error == "empty_username"


@pytest.mark.parametrize("birth,expected", [
    (dt.datetime(1990, 1, 15), 36), (dt.datetime(2003, 7, 4), 22), (dt.datetime(2009, 2, 28), 16)])
def test_age_years(spark, birth, expected):
    df = spark.createDataFrame([(birth, dt.datetime(2026, 1, 15))], "b timestamp, a timestamp")
    assert df.select(U.age_years(F.col("b"), F.col("a"))).first()[0] == expected


def test_feature_columns(spark):
    df = spark.createDataFrame(
        [(80.0, 2.0, 25, 30000.0, 600, None, "é_1 !"),
         (80.0, 0.0, 30, 29999.0, 700, [5.0], None),
         (None, 1.8, 24, 50000.0, 599, [1.0, math.e, 1.0], "😀 a"),
         (70.0, 1.7, None, 1.0, 1, [1.0, 0.0, 2.0], "")],
        "w double, h double, age int, income double, credit int, p array<double>, d string")
    r = df.select(FX.bmi(F.col("w"), F.col("h")).alias("bmi"),
                  FX.risk_category(F.col("age"), F.col("income"), F.col("credit")).alias("risk"),
                  FX.volatility(F.col("p")).alias("vol"),
                  FX.special_char_count(F.col("d")).alias("sc")).collect()
    assert r[0].bmi == 20.0 and r[1].bmi is None and r[2].bmi is None
    assert [x.risk for x in r] == ["low", "medium", "high", "unknown"]
    assert r[0].vol == 0.0 and r[1].vol == 0.0 and abs(r[2].vol - 1.0) < 1e-12 and r[3].vol is None
    assert [x.sc for x in r] == [2, 0, 1, 0]


def test_confidence_and_ensemble(spark):
    df = spark.createDataFrame([(0.81, None), (0.8, 0.2), (0.65, 0.9), (0.2, 0.1), (None, 0.3)],
                               "a double, b double")
    r = df.select(FX.confidence(F.col("a")).alias("c"),
                  FX.ensemble(F.col("a"), F.col("b")).alias("e")).collect()
    assert [x.c for x in r] == ["high", "medium", "low", "medium", "unknown"]
    assert r[0].e == 0.5 and r[4].e == 0.5 and abs(r[1].e - (0.32 + 0.12)) < 1e-12


def test_latency_percentiles_take_floor_index(spark):
    base = dt.datetime(2026, 3, 2)
    rows = [("t", base + dt.timedelta(milliseconds=ms), base) for ms in (1, 2, 3, 4)]
    ev = spark.createDataFrame(rows, "topic string, log_time timestamp, sent_at timestamp")
    r = TP.latency_report(ev).first()
    assert (r.n, r.p50_ms, r.p95_ms, r.p99_ms) == (4, 3.0, 4.0, 4.0)


def test_exact_percentiles_match_sorting(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.choice([0.5, 1.25, 3.0]) if i % 3 else rnd.uniform(0, 50) for i in range(997)]
    df = spark.createDataFrame([("k", v) for v in vals] + [("k", None)], "k string, v double")
    from opslake.operators.quantiles import element_at_index
    got = element_at_index(df, ["k"], "v", {"a": 0.5, "b": 0.95, "c": 0.0},
                           F.floor(F.col("v"))).first()
    s = sorted(vals)
    assert (got.a, got.b, got.c) == (s[int(997 * 0.5)], s[int(997 * 0.95)], s[0])


def test_retry_plan(spark):
    rows = [("m", 1, r, False, 10) for r in range(4)] + [("m", 1, 0, False, 10), ("n", 3, 0, None, 5),
                                                         ("o", 2, 0, True, 5)]
    df = spark.createDataFrame(rows, "message_id string, priority int, retries int, success boolean, "
                               "duration_ms long")
    out = {(r.message_id, r.retries): r for r in O.retry_plan(df).collect()}
    assert len(out) == 5
    assert [out[("m", i)].wait_s for i in range(3)] == [1, 4, 9]
    assert out[("m", 3)].action == "give_up" and out[("m", 3)].wait_s is None
    assert out[("m", 0)].next_priority == 2 and out[("n", 0)].next_priority == 3


def test_partition_sizing_factor(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1)
    big = b"x" * 1_000_000
    rows = [("t", 0, i, t, None, big) for i in range(6000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                               "key binary, value binary")
    r = TP.partition_sizing(df).first()
    assert r.peak_mb_s == 100.0 and r.partitions == 15


def test_out_of_memory_line_gives_two_critical_alerts(spark):
    rows = [("ci/a", 1, T0, "java.lang.OutOfMemoryError: Java heap space"),
            ("ci/a", 2, T0, "ERROR x Authentication failed"), ("ci/a", 3, T0, "fine"),
            ("ci/a", 4, T0, None)]
    df = spark.createDataFrame(rows, "stream string, seq long, ingestion_time timestamp, message string")
    out = A.pattern_alerts(df).collect()
    crit = [r for r in out if r.seq == 1]
    assert len(crit) == 2 and all(r.severity == "CRITICAL" and r.notify for r in crit)
    assert [r.rule for r in out if r.seq == 2] == ["ERROR.*Authentication failed"]


def test_incidents_split_only_after_more_than_the_gap(spark):
    t = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60, microseconds=1)]
    rows = [("s", i, "r", "HIGH", True, x) for i, x in enumerate(t)]
    df = spark.createDataFrame(rows, "stream string, seq long, rule string, severity string, "
                               "notify boolean, alert_time timestamp")
    out = sorted(A.group_alerts(df).collect(), key=lambda r: r.first_at)
    assert [r.alerts for r in out] == [2, 1]


def test_merge_multiline_and_parse(spark):
    rows = [("svc/1", 1, T0, "orphan continuation"),
            ("svc/1", 2, T0, '{"timestamp":"2026-03-02T00:00:00Z","level":"error","service":"svc",'
                             '"traceId":"t","userId":null,"duration":5,"message":"boom"}'),
            ("svc/1", 3, T0, "\tat x.y(Z.java:1)"),
            ("svc/1", 4, T0, "Caused by: java.io.IOException: broken pipe"),
            ("svc/1", 5, T0, "2026-03-02 00:00:01.000+0000 [id=1] SEVERE c.e.X: bad"),
            ("svc/1", 5, T0, "2026-03-02 00:00:01.000+0000 [id=1] SEVERE c.e.X: bad"),
            ("svc/1", 6, T0, "2026-03-02T00:00:02.000Z WARN  [svc] [trace=t] [user=u] did it "
                             "(duration=7ms) trailing"),
            ("svc/1", 7, T0, "REPORT RequestId: r\tDuration: 1.5 ms\tBilled Duration: 2 ms"),
            ("svc/1", 8, T0, '{"_metrics":{"namespace":"n"},"timestamp":1772409600000}')]
    df = spark.createDataFrame(rows, "stream string, seq long, ingestion_time timestamp, message string")
    rec = {r.first_seq: r for r in A.merge_multiline(df).collect()}
    assert sorted(rec) == [1, 2, 5, 6, 7, 8]
    assert rec[2].line_count == 3 and rec[2].last_seq == 4 and rec[2].record.count("\n") == 2
    parsed = A.parse_records(A.merge_multiline(df))
    p = {r.first_seq: r for r in parsed.parsed.collect()}
    assert p[2].layout == "json" and p[2].level == "ERROR" and p[2].duration_ms == 5
    assert p[5].layout == "ci" and p[5].level == "ERROR" and p[5].service == "svc"
    assert p[6].layout == "text" and p[6].message == "did it" and p[6].duration_ms == 7
    assert p[7].layout == "function" and p[7].event_time is None
    assert p[8].layout == "metrics" and p[8].event_time == dt.datetime(2026, 3, 2)
    assert [r.first_seq for r in parsed.rejected.collect()] == [1]


def test_blocked_running_max_matches_plain_window(spark):
    from pyspark.sql import Window
    from opslake.operators.ordered import previous_in_order, running_max
    import random
    rnd = random.Random(3)
    rows = [("k" if i % 5 else "j", i, rnd.random() < 0.2) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, seq long, start boolean")
    got = running_max(df, ["k"], ["seq"], F.when(F.col("start"), F.col("seq")),
                      F.floor(F.col("seq") / 37), "r")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("r", F.max(F.when(F.col("start"), F.col("seq"))).over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    prev = previous_in_order(df, ["k"], ["seq"], ["start"], F.floor(F.col("seq") / 37))
    want_prev = df.withColumn("prev_start", F.lag("start").over(Window.partitionBy("k").orderBy("seq")))
    assert sorted(prev.collect()) == sorted(want_prev.select(*prev.columns).collect())


def test_sliding_window_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        t = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rnd.randrange(0, 4 * 3600))
        rows.append(("t", 0, i, 1 if i % 4 else 2, t, None if i % 7 == 0 else float(i)))
    rows.append(("t", 0, 999, 1, rows[0][4], 1.0))
    ev = spark.createDataFrame(rows, "topic string, partition int, offset long, user_id long, "
                               "sent_at timestamp, value double")
    got = {r.offset: (r.events_10m, r.value_10m) for r in TP.sliding_activity(ev, 600).collect()}
    for _, _, off, u, t, _ in rows:
        peers = [x for x in rows if x[3] == u and t - dt.timedelta(minutes=10) < x[4] <= t]
        total = sum(x[5] for x in peers if x[5] is not None)
        assert got[off][0] == len(peers) and abs(got[off][1] - total) < 1e-6


def test_duplicate_json_keys_do_not_fail_decoding(spark):
    rows = [("t", 0, 0, T0, b"user-1", b'{"timestamp":"2026-03-02T00:00:00Z","user_id":1,"user_id":2}'),
            ("t", 0, 1, T0, b"", b'{"timestamp":"2026-03-02 00:00:00.123","user_id":3,"value":null}'),
            ("t", 0, 2, T0, None, None), ("t", 0, 3, T0, b"k", b'{"timestamp":'),
            ("t", 0, 4, T0, b"k", b'{"timestamp":"2026-03-02","event_type":"x"}')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                               "key binary, value binary")
    from opslake.sources.topic import decode
    d = decode(df)
    ev = {r.offset: r for r in d.events.collect()}
    assert sorted(ev) == [1, 4] and ev[1].key is None and ev[1].value is None
    assert ev[1].sent_at == dt.datetime(2026, 3, 2, 0, 0, 0, 123000) and ev[4].sent_at is None
    assert sorted(r.offset for r in d.quarantine.collect()) == [0, 3]
    assert [r.offset for r in d.deletes.collect()] == [2]
