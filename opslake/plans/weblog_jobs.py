"""Jobs over the web-server access log table ``access_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import weblogs as W
from opslake.session import run_folder
from opslake.sources.files import write_by_day, write_table
from opslake.sources.tables import read_table


def access_requests(spark: SparkSession, base: str) -> DataFrame:
    """Parsed request rows of ``access_lines`` (not written)."""
    return W.parse_access_log(read_table(spark, base, "access_lines")).parsed


def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Parse access lines, quarantine the rest, write requests by day."""
    out = W.parse_access_log(read_table(spark, base, "access_lines"), persist=True)
    folder = run_folder(spark, "access_log")
    write_table(out.rejected, f"{folder}/quarantine")
    result = write_by_day(out.parsed, f"{folder}/requests", "time")
    out.shared.unpersist()
    return result


def rate_limit_violations(spark: SparkSession, base: str) -> DataFrame:
    return W.rate_limit_violations(access_requests(spark, base)).select(
        "remote_addr", "window_start", "requests", "excess")


def top_endpoints(spark: SparkSession, base: str) -> DataFrame:
    return W.top_endpoints(access_requests(spark, base), 20)


def slowest_requests(spark: SparkSession, base: str) -> DataFrame:
    return W.slowest_requests(access_requests(spark, base), 100)


def request_latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return W.latency_histogram(access_requests(spark, base), "host")


def apdex_by_host_day(spark: SparkSession, base: str) -> DataFrame:
    out = W.apdex(access_requests(spark, base), [F.col("host"), F.to_date("time").alias("day")])
    return out.select("host", "day", "requests", "satisfied", "tolerating", "apdex")


def client_network_tags(spark: SparkSession, base: str) -> DataFrame:
    return W.network_tag_counts(access_requests(spark, base))


def user_agent_classes(spark: SparkSession, base: str) -> DataFrame:
    return W.agent_classes(access_requests(spark, base))


def request_insights(spark: SparkSession, base: str) -> DataFrame:
    return W.request_insights(access_requests(spark, base), 20)


def hourly_status_pivot(spark: SparkSession, base: str) -> DataFrame:
    return W.hourly_status_pivot(access_requests(spark, base))


def load_test_gate_from_results(spark: SparkSession, results_path: str,
                                limit_ms: float = 2000.0) -> DataFrame:
    """Read load-test result CSV files (header skipped; one ``run=`` folder
    per run) and gate each run on its mean elapsed milliseconds."""
    results = (spark.read.option("header", "true")
               .schema("timestamp STRING, elapsed STRING, label STRING, status STRING, run STRING")
               .csv(results_path))
    return W.load_test_summary(results, limit_ms).select(
        "run", "samples", "mean_elapsed_ms", "passed")


def access_error_ratio_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per host and hour: requests, server errors (status 500 and above)
    and their ratio, both sides summed before dividing."""
    req = access_requests(spark, base)
    out = req.groupBy("host", F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))
    return out.withColumn("error_ratio", F.col("errors") / F.col("requests"))


def upstream_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Which backend servers fail or slow down requests."""
    return W.upstream_report(access_requests(spark, base))
