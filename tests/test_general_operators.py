"""General relational, document, governance and fleet operators on small
rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from opslake.operators import governance as G
from opslake.operators import ops as O
from opslake.operators import relational as R


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [(1, "ann", "a,b", 30, None), (2, "bob", "c", None, "x"), (3, None, None, 40, "y"),
         (3, None, None, 40, "y")], "id long, name string, tags string, age int, grp string")


def test_filter_in_and_delete_update(people):
    assert R.filter_in(people, "id", []).count() == 4
    assert R.filter_in(people, "id", [1, 3]).count() == 3
    assert R.delete(people, F.col("age") > 35).count() == 2  # NULL age keeps the row
    up = R.update(people, F.col("age") < 35, {"age": F.col("age") + 1, "name": F.upper("name")},
                  touch=("grp", F.lit("touched"))).orderBy("id").collect()
    assert (up[0].age, up[0].name, up[0].grp) == (31, "ANN", "touched")
    assert (up[1].age, up[1].name, up[1].grp) == (None, "bob", "x")


def test_split_replace_match_duplicates(people):
    s = R.split_column(people, "tags", ",", ["t1", "t2"]).orderBy("id").collect()
    assert (s[0].t1, s[0].t2, s[1].t2, s[2].t1) == ("a", "b", None, None)
    assert R.replace_values(people, "name", {"ann": "anne"}).filter("name = 'anne'").count() == 1
    assert people.filter(R.match(F.col("name"), "B%", "ilike")).count() == 1
    assert people.filter(R.match(F.col("name"), "^a", "regex", invert=True)).count() == 1
    d = R.duplicates(people, ["id"]).collect()
    assert [(r.id, r.occurrences) for r in d] == [(3, 2)]


def test_lookup_join_on_keys_count_where_top_n(spark, people):
    small = spark.createDataFrame([("x", "X"), ("y", "Y")], "grp string, label string")
    assert R.lookup(people, small, "grp").filter("label is not null").count() == 3
    orders = spark.createDataFrame([(10, [1, 2]), (11, [3])], "oid long, ids array<long>")
    j = R.join_on_keys(orders, "ids", people, "id")
    assert j.count() == 4
    cw = {r.grp: (r.total, r.matching) for r in R.count_where(people, ["grp"], F.col("age") > 35)
          .collect()}
    assert cw == {None: (1, 0), "x": (1, 0), "y": (2, 2)}
    top = R.top_n(people, 1, [F.col("id").desc()], by=["grp"]).collect()
    assert sorted(((r.grp, r.id) for r in top), key=str) == sorted([(None, 1), ("x", 2), ("y", 3)], key=str)


def test_latest_per_key_and_quantiles(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w")],
                               "k string, t int, v string")
    got = {r.k: r.v for r in R.latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": "y", "b": "z"}
    old = {r.k: r.v for r in R.latest_per_key(df, ["k"], ["t"], oldest=True).collect()}
    assert old == {"a": "x", "b": "z"}
    q = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0)], "v double")
    assert R.quantiles(q, [], "v", [0.5]).first().p50 == 2.5


def test_access_audit_deny_beats_allow(spark):
    # Made-up requests and policy statements for the test.
    req = spark.createDataFrame(
        [(1, "u1", "read", "s3:bucket/a", {"ip": "10"}), (2, "u1", "write", "s3:bucket/a", {"ip": "10"}),
         (3, "u2", "read", "s3:secret/a", {"ip": "10"}), (4, "u1", "read", "s3:bucket/a", {"ip": "99"})],
        "request_id long, principal string, action string, resource string, context map<string,string>")
    st = [{"sid": "r", "effect": "Allow", "action": "read", "resource": "s3:*",
           "conditions": {"ip": "10"}},
          {"sid": "d", "effect": "Deny", "action": "*", "resource": "s3:secret/*"}]
    got = {r.request_id: r.decision for r in G.audit_access(req, st).collect()}
    assert got == {1: "allow", 2: "implicit_deny", 3: "explicit_deny", 4: "implicit_deny"}


def test_expiry_and_drift(spark):
    # Made-up credential and plugin inventories for the test.
    inv = spark.createDataFrame(
        [("key", 1, dt.datetime(2026, 1, 1), None), ("key", 2, dt.datetime(2026, 3, 1), None),
         ("certificate", 3, dt.datetime(2025, 1, 1), dt.datetime(2026, 4, 20)),
         ("certificate", 4, dt.datetime(2025, 1, 1), dt.datetime(2026, 6, 1))],
        "kind string, id long, created_at timestamp, expires_at timestamp")
    got = {r.id: r.finding for r in G.expiry_audit(inv, "2026-04-01 00:00:00").collect()}
    assert got == {1: "rotate_key", 3: "renew_certificate"}
    installed = spark.createDataFrame([("h1", "git", "2.0"), ("h1", "docker", "1.0"),
                                       ("h2", "git", " 2.0 "), ("h2", "", "")],
                                      "host string, plugin string, version string")
    d = {(r.host, r.plugin): r.status for r in
         G.version_drift(installed, [("git", "2.0"), ("docker", "1.1"), ("", "1")]).collect()}
    assert d == {("h1", "git"): "OK", ("h1", "docker"): "VERSION MISMATCH",
                 ("h2", "git"): "OK", ("h2", "docker"): "MISSING"}


def test_fleet_snapshot(spark):
    now = dt.datetime(2026, 3, 2, 12, 0, 0)
    q = spark.createDataFrame([(1, now - dt.timedelta(seconds=90.5)), (2, now)], "item_id long, queued_at timestamp")
    ex = spark.createDataFrame([("n1", 1, True, True), ("n1", 2, False, True), ("n2", 3, True, False)],
                               "node string, executor long, busy boolean, online boolean")
    s = O.fleet_snapshot(q, ex, str(now)).first()
    assert (s.queue_length, s.oldest_wait_s, s.executors, s.busy_executors, s.offline_nodes) == (2, 90, 3, 1, 1)
    empty = O.fleet_snapshot(q.limit(0), ex, str(now)).first()
    assert empty.queue_length == 0 and empty.oldest_wait_s == 0


def test_template_and_key_values(spark):
    from opslake.operators.applogs import key_values, parse_template
    df = spark.createDataFrame([("GET /a took 12 ms user=x a=1 a=2",), ("nope",)], "t string")
    r = df.select(parse_template(F.col("t"), "* /* took * ms*", ["m", "p", "d", "rest"]).alias("s"),
                  key_values(F.col("t")).alias("kv")).collect()
    assert (r[0].s.m, r[0].s.p, r[0].s.d) == ("GET", "a", "12") and r[1].s.m is None
    assert r[0].kv == {"user": "x", "a": "2"}
