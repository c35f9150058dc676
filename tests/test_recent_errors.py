"""Reports on the newest log records, against the same rows picked in Python."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

from opslake.plans import applog_jobs


def test_newest_errors_and_errors_of_the_last_hour(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = [r for r in applog_jobs.app_records(spark, base).collect() if r.event_time]
    errors = sorted((r for r in rows if r.level == "ERROR"), key=lambda r: (r.stream, r.first_seq))
    errors.sort(key=lambda r: r.event_time, reverse=True)
    found = sorted(applog_jobs.newest_error_records(spark, base).collect())
    assert [tuple(r) for r in found] == [
        (i, r.event_time, r.stream, r.first_seq, r.message) for i, r in enumerate(errors[:50], 1)]

    now = errors[len(errors) // 2].event_time  # a record lies on the border
    recent = [r for r in rows if r.service is not None and now - timedelta(hours=1) <= r.event_time <= now]
    every, failed = Counter(r.service for r in recent), Counter(r.service for r in recent if r.level == "ERROR")
    counts = applog_jobs.service_errors_last_hour(spark, base, now.isoformat(" ")).collect()
    assert {tuple(r) for r in counts} == {(s, n, failed[s]) for s, n in every.items()}
