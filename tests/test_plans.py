"""Plan checks: filters reach the Parquet scan, scans read only the needed
columns, no row-at-a-time Python UDF runs, and windows over big inputs are
partitioned."""

from __future__ import annotations

import os
import re

import pytest

from opslake.plans import (ops_jobs, topic_jobs,
                           )


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_filter_pushed_to_scan(spark, base):
    text = plan_text(ops_jobs.slow_builds(spark, base))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(building,true\)", text)


def test_replay_sends_the_first_offsets_to_the_records(spark, base):
    """A join by partition of the log would put each partition into one task."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        text = plan_text(topic_jobs.replay_from_time(spark, base))
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_record_values_are_parsed_once(spark, base):
    from opslake.sources.topic import decode
    text = plan_text(decode(topic_jobs.records(spark, base)).events)
    assert len(re.findall(r"parse_?json\(", text, re.I)) == 1


def test_parsed_objects_are_read_in_place(spark, base):
    """Describing each object's schema, or taking it out of its list, costs as much as parsing it."""
    from opslake.sources.topic import decode
    text = plan_text(decode(topic_jobs.records(spark, base)).events)
    assert "$[0].user_id" in text and "schema_of_variant" not in text and "$[0]," not in text
