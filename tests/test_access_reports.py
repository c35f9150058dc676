"""Access-log parsing and request reports against a plain-Python version
over the odd tables (empty, binary, truncated and repeated lines included)."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import pytest

from opslake.plans import weblog_jobs as WJ
from tests.helpers import as_bag

TEXT = re.compile(r'^(\S+) - - \[([^\]]*)\] "([^"]*)" (\d+) (\d+) "([^"]*)" "([^"]*)" '
                  r'rt=(\S+) ua="([^"]*)" us="([^"]*)" urt="([^"]*)" rid=(\S*)$')


def _num(v, kind):
    if v is None:
        return None
    try:
        return kind(str(v)) if kind is not int else int(str(v))
    except ValueError:
        return None


def _dash(v):
    return None if v == "-" else v


def parse_line(line):
    if line is None:
        return None
    if line.lstrip().startswith("{"):
        try:
            j = json.loads(line)
        except ValueError:
            return None
        if not isinstance(j, dict):
            return None
        g = {k: (None if j.get(k) is None else str(j.get(k))) for k in (
            "time_local", "remote_addr", "request", "status", "body_bytes_sent", "request_time",
            "upstream_addr", "upstream_status", "upstream_response_time", "http_referer",
            "http_user_agent", "request_id")}
        fmt = "json"
        vals = [g["remote_addr"], g["time_local"], g["request"], g["status"], g["body_bytes_sent"],
                g["http_referer"], g["http_user_agent"], g["request_time"], g["upstream_addr"],
                g["upstream_status"], g["upstream_response_time"], g["request_id"]]
    else:
        m = TEXT.match(line)
        if not m:
            return None
        fmt = "text"
        vals = list(m.groups())
    addr, t, req, status, size, ref, agent, rt, ua, us, urt, rid = vals
    try:
        ts = dt.datetime.strptime(t, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).replace(
            tzinfo=None)
    except (TypeError, ValueError):
        return None
    parts = req.split(" ") if req is not None else []
    status_i = _num(status, int)
    if len(parts) != 3 or status_i is None:
        return None
    return (fmt, ts, addr, parts[0], parts[1], parts[2], status_i, _num(size, int),
            _num(rt, float), _dash(ua), _dash(us), _dash(urt), _dash(ref), agent, rid)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def parsed_py(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "access_lines.parquet")).collect()
    out = []
    for r in rows:
        p = parse_line(r.line)
        if p is not None:
            out.append((r.host, r.file, r.line_no) + p)
    return out


def test_parse_matches_python(spark, odd, parsed_py):
    got = WJ.access_requests(spark, odd)
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(parsed_py)


def test_reports_match_python(spark, odd, parsed_py):
    P = collections.namedtuple("P", "host file line_no format time addr method path protocol status "
                                    "bytes rt ua us urt referer agent rid")
    rows = [P(*r) for r in parsed_py]
    # apdex per host and day
    per = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        k = (r.host, r.time.date())
        per[k][0] += 1
        per[k][1] += r.rt is not None and r.rt <= 0.5
        per[k][2] += r.rt is not None and 0.5 < r.rt <= 2.0
    want = [(h, d, n, s, t, (s + t / 2) / n) for (h, d), (n, s, t) in per.items()]
    assert as_bag([tuple(x) for x in WJ.apdex_by_host_day(spark, odd).collect()]) == as_bag(want)
    # hourly status classes
    hours = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        h = r.time.replace(minute=0, second=0, microsecond=0)
        c = hours[h]
        for i, (lo, hi) in enumerate(((200, 299), (300, 399), (400, 499), (500, 599))):
            c[i] += lo <= r.status <= hi
    want = [(h, *c) for h, c in hours.items()]
    assert as_bag([tuple(x) for x in WJ.hourly_status_pivot(spark, odd).collect()]) == as_bag(want)
    # rate-limit violations
    per = collections.Counter((r.addr, r.time.replace(minute=0, second=0, microsecond=0)) for r in rows)
    want = [(a, h, n, n - 50) for (a, h), n in per.items() if n > 50]
    assert as_bag([tuple(x) for x in WJ.rate_limit_violations(spark, odd).collect()]) == as_bag(want)
    # top endpoints
    ep = collections.defaultdict(list)
    for r in rows:
        ep[r.path.split("?", 1)[0]].append(r)
    ranked = sorted(ep.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    want = []
    for i, (e, rs) in enumerate(ranked, 1):
        rts = [x.rt for x in rs if x.rt is not None]
        want.append((i, e, len(rs), sum(rts) / len(rts) if rts else None,
                     sum(x.status >= 500 for x in rs) / len(rs)))
    assert as_bag([tuple(x) for x in WJ.top_endpoints(spark, odd).collect()]) == as_bag(want)
    # histogram
    bounds = ["0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "+Inf"]
    want = []
    for h in {r.host for r in rows}:
        hs = [r for r in rows if r.host == h]
        rts = [r.rt for r in hs if r.rt is not None]
        for b in bounds:
            n = len(hs) if b == "+Inf" else sum(1 for x in rts if x <= float(b))
            want.append((h, b, n, sum(rts), len(hs)))
    got = WJ.request_latency_histogram(spark, odd).collect()
    assert as_bag([tuple(x) for x in got]) == as_bag(want)
