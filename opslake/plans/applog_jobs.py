"""Jobs over the application log table ``app_log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import applogs as A
from opslake.operators import alarms
from opslake.operators.relational import count_where, top_n
from opslake.session import materialize, run_folder
from opslake.sources.files import write_by_day, write_table
from opslake.sources.tables import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_log_lines")


def app_records(spark: SparkSession, base: str) -> DataFrame:
    """Parsed application records (not written)."""
    return A.parse_records(A.merge_multiline(lines(spark, base))).parsed


def merge_multiline_records(spark: SparkSession, base: str) -> DataFrame:
    return A.merge_multiline(lines(spark, base))


def parse_app_records(spark: SparkSession, base: str) -> DataFrame:
    """Merge lines into records, parse every layout, quarantine the rest and
    write the parsed records partitioned by day."""
    records = materialize(A.merge_multiline(lines(spark, base)), "merged_records")
    out = A.parse_records(records)
    folder = run_folder(spark, "app_records")
    write_table(out.rejected, f"{folder}/quarantine")
    return write_by_day(out.parsed, f"{folder}/records", "event_time")


def log_pattern_alerts_batch(spark: SparkSession, base: str) -> DataFrame:
    return A.pattern_alerts(A.distinct_lines(lines(spark, base)))


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    return A.group_alerts(log_pattern_alerts_batch(spark, base), "30 minutes")


def daily_error_bins(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_error_bins(app_records(spark, base), 100)


def top_error_messages(spark: SparkSession, base: str) -> DataFrame:
    return A.top_error_messages(app_records(spark, base), 5)


def function_invocation_report(spark: SparkSession, base: str) -> DataFrame:
    return A.invocation_report(lines(spark, base))


def trace_correlation(spark: SparkSession, base: str) -> DataFrame:
    return A.correlate(app_records(spark, base))


def embedded_metric_samples(spark: SparkSession, base: str) -> DataFrame:
    return A.embedded_metrics(lines(spark, base))


def log_metric_filters(spark: SparkSession, base: str) -> DataFrame:
    return A.metric_filters(app_records(spark, base))


def redact_log_secrets(spark: SparkSession, base: str) -> DataFrame:
    out = A.redact(A.distinct_lines(lines(spark, base)), "message")
    return out.select("stream", "seq", "redacted", "emails", "ips", "secrets")


def log_retention_tiers(spark: SparkSession, base: str) -> DataFrame:
    return A.retention_tiers(lines(spark, base), "2026-04-05 00:00:00")


def duration_period_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.period_stats(app_records(spark, base))


def error_count_alarm(spark: SparkSession, base: str) -> DataFrame:
    """ALARM per service and 5-minute period when 3 of the last 5 periods
    have at least 3 errors; 5 missing periods give INSUFFICIENT_DATA."""
    rec = app_records(spark, base).filter(
        F.col("service").isNotNull() & F.col("event_time").isNotNull())
    per = materialize(rec.groupBy("service", F.window("event_time", "5 minutes").start.alias("period"))
                      .agg(F.count_if(F.col("level") == "ERROR").alias("errors")), "errors_per_period")
    states = alarms.alarm_states(per, ["service"], "period", "errors", step_seconds=300,
                                 threshold=3, m=3, n=5, missing="missing")
    return states.select("service", "period", "errors", "state")


def composite_service_alarm(spark: SparkSession, base: str) -> DataFrame:
    """ALARM when (checkout-api and payments) or auth-gateway is in ALARM."""
    states = error_count_alarm(spark, base)
    wide = alarms.states_by_period(states, "service", "period",
                                   {"checkout-api": "checkout_state", "payments": "payments_state",
                                    "auth-gateway": "auth_state"})
    rule = ((alarms.in_alarm("checkout_state") & alarms.in_alarm("payments_state"))
            | alarms.in_alarm("auth_state"))
    return wide.withColumn("state", F.when(rule, "ALARM").otherwise("OK")).select(
        "period", "checkout_state", "payments_state", "auth_state", "state")


def request_log_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Web requests joined to application records of the same request id
    logged within ten seconds after the request (an equi-join on the id
    with a time condition, so no pairs are formed across ids)."""
    from opslake.plans.weblog_jobs import access_requests
    req = access_requests(spark, base).filter(
        F.col("request_id").isNotNull() & F.col("time").isNotNull()).select(
        "host", "file", "line_no", "status", "request_id", F.col("time").alias("req_time"))
    rec = app_records(spark, base).filter(
        F.col("trace_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "stream", "first_seq", "level", "trace_id", "event_time")
    cond = ((req.request_id == rec.trace_id) & (rec.event_time >= req.req_time)
            & (rec.event_time <= req.req_time + F.expr("INTERVAL 10 SECONDS")))
    j = req.join(rec, cond)
    delay = F.floor((F.unix_micros("event_time") - F.unix_micros("req_time")) / 1000).cast("long")
    return j.select("host", "file", "line_no", "stream", "first_seq", "status", "level",
                    delay.alias("delay_ms"))


def newest_error_records(spark: SparkSession, base: str) -> DataFrame:
    """The 50 newest error records."""
    errors = app_records(spark, base).filter((F.col("level") == "ERROR") & F.col("event_time").isNotNull())
    newest = top_n(errors.select("event_time", "stream", "first_seq", "message"), 50,
                   [F.desc("event_time"), F.col("stream"), F.col("first_seq")])
    return newest.select("rank", "event_time", "stream", "first_seq", "message")


def service_errors_last_hour(spark: SparkSession, base: str, now: str = "2026-03-15 12:00:00") -> DataFrame:
    """Records and errors per service in the hour up to ``now``, also of services without errors."""
    end = F.lit(now).cast("timestamp")
    recent = app_records(spark, base).filter(
        F.col("service").isNotNull() & F.col("event_time").between(end - F.expr("INTERVAL 1 HOUR"), end))
    return count_where(recent, ["service"], F.col("level") == "ERROR").select(
        "service", F.col("total").alias("records"), F.col("matching").alias("errors"))
