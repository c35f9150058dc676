"""Reports on threads, policies, servers, instances and documents against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import re
import tempfile

import pytest

from helpers import as_bag
from opslake.operators import governance, threads, topics, weblogs
from opslake.plans import  ops_jobs, topic_jobs, weblog_jobs
from opslake.sources.topic import positions_once
from opslake.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def plain_chains(rows):
    """Each wait followed step by step."""
    by_dump = collections.defaultdict(dict)
    for r in rows:
        by_dump[r.dump_id][r.thread] = r
    out = set()
    for dump, found in by_dump.items():
        for name, r in found.items():
            if r.state == "BLOCKED":
                at, seen = name, []
                while at in found and found[at].state == "BLOCKED" and at not in seen:
                    seen.append(at)
                    at = found[at].lock_owner
                if at is None:
                    out.add((dump, name, r.host, "unknown", None, None, False))
                elif at in seen:
                    out.add((dump, name, r.host, "deadlock", None, None, at == name))
                else:
                    out.add((dump, name, r.host, "blocked", at, len(seen), False))
    return out


def test_lock_chains(spark, odd):
    assert {tuple(r) for r in ops_jobs.lock_chain_analysis(spark, odd).collect()} == plain_chains(
        table(spark, odd, "thread_dumps").collect())
    # A long chain, a cycle with a tail, a wait for itself and an unknown owner, made up for the test.
    waits = [(f"c{i}", f"c{i + 1}") for i in range(75)] + [("x", "y"), ("y", "z"), ("z", "y"), ("s", "s"), ("n", None)]
    rows = spark.createDataFrame([(1, "h", t, "BLOCKED", o) for t, o in waits + waits[:3]],
                                 "dump_id long, host string, thread string, state string, lock_owner string")
    found = {tuple(r) for r in threads.lock_chains(rows).collect()}
    assert found == plain_chains(rows.collect()) and (1, "c0", "h", "blocked", "c75", 75, False) in found
    assert threads.lock_chains(rows.where("false")).count() == 0


def test_stuck_threads_need_dumps_in_a_row(spark):
    states = {"a": "RRRW", "b": "BB-B", "c": "-WWW"}  # one letter for each dump of a host
    rows = [(d + 1, "h", t, s, "L" if s == "B" else None, "a") for t, x in states.items() for d, s in enumerate(x) if s != "-"]
    dumps = spark.createDataFrame(rows + rows[:4], "dump_id long, host string, thread string, state string, lock string, lock_owner string")
    found = {(r.thread, r.state, r.first_dump, r.last_dump, r.dumps) for r in threads.stuck_threads(dumps).collect()}
    assert found == {("a", "R", 1, 3, 3), ("c", "W", 2, 4, 3)}
    assert {(r.dump_id, r.owner, r.waiters) for r in threads.lock_waiters(dumps).collect()} == {(d, "a", 1) for d in (1, 2, 4)}


def test_policy_audit_meets_every_matching_statement(spark, odd):
    def fits(pattern, text):
        return re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text, re.S)

    extra = spark.createDataFrame([  # made up for the test
        ("t1", "Deny", "role/*", "*", "db/*", None, None), ("t2", "Allow", "*", "*", "storage/a*9", "mfa", "true"),
        ("t3", "Deny", "*", "db:*", "*[1]*", "region", None)], table(spark, odd, "policy_statements").schema)
    statements = table(spark, odd, "policy_statements").unionByName(extra)
    requests = table(spark, odd, "access_requests")
    rules, expected = statements.distinct().collect(), {}
    for r in requests.collect():
        met = [s for s in rules if fits(s.principal, r.principal) and fits(s.action, r.action) and fits(s.resource, r.resource)
               and (s.condition_key is None or s.condition_value is not None
                    and (r.context or {}).get(s.condition_key) == s.condition_value)]
        effects = {s.effect for s in met}
        expected[r.request_id] = ("explicit_deny" if "Deny" in effects else "allow" if effects else "implicit_deny",
                                  sorted({s.sid for s in met}))
    found = governance.audit_requests(requests, statements).collect()
    assert {r.request_id: (r.decision, r.matched) for r in found} == expected and len(found) == len(expected)
    assert len({d for d, _ in expected.values()}) == 3


def test_compacted_log(spark, odd):
    as_of = dt.datetime(2026, 3, 16)
    records = {(r.topic, r.partition, r.offset): r for r in table(spark, odd, "topic_records").collect() if r.key}
    old = collections.defaultdict(list)
    expected = set()
    for at, r in records.items():
        if as_of - r.timestamp < dt.timedelta(hours=1):
            expected.add(at)
        else:
            old[r.topic, r.partition, bytes(r.key)].append(r)
    for rows in old.values():
        last = max(rows, key=lambda r: r.offset)
        if last.value is not None or as_of - last.timestamp < dt.timedelta(hours=24):
            expected.add((last.topic, last.partition, last.offset))
    once = topic_jobs.compact_topic_log(spark, odd)
    assert as_bag(once.collect()) == as_bag([records[at] for at in expected])
    again = topics.compact_log(once, str(as_of))
    assert as_bag(again.collect()) == as_bag(once.collect())


def test_user_states_in_any_order_and_after_restarts(spark, odd):
    events = [r for r in topic_jobs.events(spark, odd).collect() if r.user_id is not None]
    expected = {}
    for user in {r.user_id for r in events}:
        mine = [r for r in events if r.user_id == user]
        last = max(mine, key=lambda r: (r.sent_at is not None, r.sent_at or 0, r.topic, r.partition, r.offset))
        values = [r.value for r in mine if r.value is not None]
        expected[user] = (len(mine), round(sum(values), 6) if values else None, last.event_type, last.sent_at)
    work = tempfile.mkdtemp(prefix="user-states-")
    log = positions_once(table(spark, odd, "topic_records")).unionByName(table(spark, odd, "topic_records"))
    for part in (2, 0, 1):  # each run finds one more file
        log.where(f"pmod(xxhash64(offset), 3) >= {part} AND pmod(xxhash64(offset), 3) <= {part + (part == 0)}").coalesce(
            1).write.mode("append").parquet(f"{work}/topic_records.parquet")
        states = stream_jobs.user_state_topic(spark, work, f"{work}/run")
    found = {r.user_id: (r.events, r.total_value and round(r.total_value, 6), r.last_event_type, r.last_sent_at)
             for r in states.collect()}
    assert found == expected
    newest = {}
    for r in sorted(spark.read.parquet(f"{work}/run/topic").collect(), key=lambda r: r._batch):
        newest[bytes(r.key).decode()] = json.loads(bytes(r.value))
    assert {k: v["events"] for k, v in newest.items()} == {f"user-{u}": x[0] for u, x in expected.items()}


def test_upstream_lists_align_by_position(spark, odd):
    lines = [("a:1, b:2 ,a:1", "502, 200", "0.5,x, 1.5"), ("-,b:2", "500,503", "-"), ("", "500", "1"), (None, "1", "1"),
             ("b:2,-", "-,500", "2,9")]  # made up for the test
    rows = spark.createDataFrame(lines, "upstream_addr string, upstream_status string, upstream_response_time string")
    assert {tuple(r) for r in weblogs.upstream_report(rows).collect()} == {("a:1", 2, 1, 1, 1.0), ("b:2", 3, 1, 1, 2.0)}
    expected = collections.defaultdict(lambda: [0, 0, 0, []])
    for r in weblog_jobs.access_requests(spark, odd).where("upstream_addr IS NOT NULL").collect():
        names, codes, times = ([x.strip() for x in (c or "").split(",")] for c in (
            r.upstream_addr, r.upstream_status, r.upstream_response_time))
        tried = [i for i, x in enumerate(names) if x not in ("", "-")]
        for i in tried:
            entry = expected[names[i]]
            entry[0] += 1
            entry[1] += i < len(codes) and codes[i].isdigit() and 500 <= int(codes[i]) < 600
            entry[2] += i != tried[-1]
            if i < len(times) and re.fullmatch(r"[0-9.]+", times[i]):
                entry[3].append(float(times[i]))
    want = [(k, *v[:3], sum(v[3]) / len(v[3]) if v[3] else None) for k, v in expected.items()]
    assert as_bag(weblog_jobs.upstream_failure_report(spark, odd).collect()) == as_bag(want)


def test_inventory_reports(spark, odd):
    things = {(r.kind, r.name, r.host, r.executor): r for r in table(spark, odd, "inventory").collect()}.values()
    fleet = ops_jobs.ci_fleet_snapshot(spark, odd).first()
    assert fleet.queue_length == sum(r.kind == "queue_item" and r.created_at is not None for r in things)
    assert fleet.executors == sum(r.kind == "executor" and r.executor is not None for r in things)
    now = dt.datetime(2026, 3, 16)
    due = {r.name for r in things if r.kind == "access_key" and r.created_at and (now.date() - r.created_at.date()).days >= 90}
    assert {r.id for r in ops_jobs.credential_expiry_audit(spark, odd).where("kind = 'key'").collect()} == due
    drift = ops_jobs.plugin_version_drift(spark, odd).collect()
    wanted = {r.name.strip() for r in things if r.kind == "plugin_expected" and (r.name or "").strip() and (r.version or "").strip()}
    hosts = {r.host for r in things if r.kind == "plugin_installed" and r.host}
    assert {(r.host, r.plugin) for r in drift} == {(h, p) for h in hosts for p in wanted} and len(drift) == len(hosts) * len(wanted)
    assert {r.status for r in drift} == {"OK", "MISSING", "VERSION MISMATCH"}
