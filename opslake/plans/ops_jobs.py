"""Jobs over sign-ups, e-mail deliveries and CI builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import applogs as A
from opslake.operators import governance as G
from opslake.operators import ops as O
from opslake.operators import threads as TH
from opslake.operators import users as U
from opslake.session import materialize, run_folder
from opslake.sources.files import write_table
from opslake.sources.tables import read_table, table_path
from opslake.sources.topic import with_users


def validate_and_load_signups(spark: SparkSession, base: str) -> DataFrame:
    """Validate requests; write valid users (id, created and updated times)
    and rejected requests with their first failed rule."""
    v = U.validate_signups(read_table(spark, base, "signups"))
    folder = run_folder(spark, "signups")
    write_table(v.users, f"{folder}/users")
    write_table(v.rejected, f"{folder}/quarantine")
    return v.checked


def mask_signups(spark: SparkSession, base: str) -> DataFrame:
    return U.mask_signups(read_table(spark, base, "signups"))


def repeat_signups_report(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "signups").dropDuplicates(["request_id"])
    v = U.validate_signups(r)
    with_times = v.checked.join(r.select("request_id", "submitted_at"), "request_id")
    return U.repeat_signups(with_times).select("email", "requests", "usernames", "first_at",
                                               "last_at")


def copy_non_empty_emails(spark: SparkSession, base: str) -> DataFrame:
    return U.copy_non_empty(read_table(spark, base, "signups"), "request_id", "email")


def email_retry_plan(spark: SparkSession, base: str) -> DataFrame:
    return O.retry_plan(read_table(spark, base, "deliveries"))


def delivery_stats(spark: SparkSession, base: str) -> DataFrame:
    return O.delivery_stats(read_table(spark, base, "deliveries"))


def slow_builds(spark: SparkSession, base: str) -> DataFrame:
    return O.slow_builds(read_table(spark, base, "build_runs"), "2026-03-16 00:00:00")


def latest_build_per_job(spark: SparkSession, base: str) -> DataFrame:
    return O.latest_builds(read_table(spark, base, "build_runs"))


def ci_budget_alerts(spark: SparkSession, base: str) -> DataFrame:
    return O.budget_alerts(read_table(spark, base, "build_runs"), 400.0, [50, 80, 100], 0.008)


def build_queue_wait_report(spark: SparkSession, base: str) -> DataFrame:
    """Per CI job: builds, mean, 95th percentile (interpolated) and maximum
    queue wait in milliseconds, each build counted once."""
    b = O.builds_once(read_table(spark, base, "build_runs"))
    w = F.col("queue_wait_ms").cast("double")
    return b.groupBy("job").agg(F.count(F.lit(1)).alias("builds"), F.avg(w).alias("mean_wait_ms"),
                                F.percentile(w, 0.95).alias("p95_wait_ms"),
                                F.max("queue_wait_ms").alias("max_wait_ms"))


def lock_chain_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The thread at the root of each wait for a lock, and deadlocks."""
    return TH.lock_chains(read_table(spark, base, "thread_dumps"))


def thread_dump_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Threads in one state across three dumps in a row, and the waiters and
    owner of each lock, as one table of findings."""
    dumps = read_table(spark, base, "thread_dumps")
    stuck = TH.stuck_threads(dumps, 3).select(
        F.lit("stuck thread").alias("finding"), "host", F.col("last_dump").alias("dump_id"), F.col("thread").alias("subject"),
        "state", F.col("dumps").alias("count"), F.lit(None).cast("string").alias("owner"))
    locks = TH.lock_waiters(dumps).select(
        F.lit("awaited lock").alias("finding"), "host", "dump_id", F.col("lock").alias("subject"),
        F.lit(None).cast("string").alias("state"), F.col("waiters").alias("count"), "owner")
    return stuck.unionByName(locks)


def access_policy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether the policy denies or allows each logged request, and by which statements."""
    return G.audit_requests(read_table(spark, base, "access_requests"), read_table(spark, base, "policy_statements"))


def unused_permissions_report(spark: SparkSession, base: str) -> DataFrame:
    """Requests that each permission allowed, and those that would fail without it."""
    return G.permission_use(read_table(spark, base, "access_requests"), read_table(spark, base, "policy_statements"))


def ci_node_concurrency(spark: SparkSession, base: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Executors that each CI node needs: the most builds at once per day."""
    return O.node_concurrency(read_table(spark, base, "build_runs"), as_of)


def erase_user_data(spark: SparkSession, base: str, users: list[int] = (2, 45, 1000000000007),
                    folder: str | None = None) -> DataFrame:
    """Write the message log and the application log without the rows of ``users``
    to ``folder``, as tables that jobs can read; report what was left out."""
    folder = folder or run_folder(spark, "erased")
    records = with_users(read_table(spark, base, "topic_records"), users)
    write_table(records.where(F.size("users") == 0).drop("users"), table_path(folder, "topic_records"))
    lines = read_table(spark, base, "app_log_lines")
    owned = materialize(A.lines_of_users(lines, [f"user-{n}" for n in users]), "lines-of-users")
    write_table(lines.join(owned, ["stream", "seq"], "left_anti").select(lines.columns), table_path(folder, "app_log_lines"))
    asked = spark.createDataFrame([(s, n) for s in ("topic_records", "app_log_lines") for n in users], "source string, user_id long")
    found = records.select(F.lit("topic_records").alias("source"), F.explode("users").alias("user_id")).unionByName(
        lines.join(owned, ["stream", "seq"]).select(
            F.lit("app_log_lines").alias("source"), F.substring("user_id", 6, 20).cast("long").alias("user_id")))
    counts = found.groupBy("source", "user_id").agg(F.count(F.lit(1)).alias("erased"))
    return asked.distinct().join(counts, ["source", "user_id"], "left").select(
        "source", "user_id", F.coalesce("erased", F.lit(0)).cast("long").alias("erased"))


def _inventory(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    rows = read_table(spark, base, "inventory").where(F.col("kind").isin(*kinds))
    return rows.dropDuplicates(["kind", "name", "host", "executor"])


def ci_fleet_snapshot(spark: SparkSession, base: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Waiting builds, executors and offline nodes of the CI fleet at one moment."""
    queue = _inventory(spark, base, "queue_item").select(F.col("created_at").alias("queued_at"))
    executors = _inventory(spark, base, "executor").withColumnRenamed("name", "node")
    return O.fleet_snapshot(queue, executors, as_of)


def credential_expiry_audit(spark: SparkSession, base: str, as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Old access keys and certificates that expire soon."""
    credentials = _inventory(spark, base, "access_key", "certificate").select(
        F.when(F.col("kind") == "access_key", "key").otherwise(F.col("kind")).alias("kind"), F.col("name").alias("id"),
        "owner", "created_at", "expires_at")
    return G.expiry_audit(credentials, as_of)


def plugin_version_drift(spark: SparkSession, base: str) -> DataFrame:
    """Installed against expected and newest versions of each CI host's plugins.

    The lists of expected and newest versions are configuration and don't grow.
    """
    plugins = _inventory(spark, base, "plugin_installed", "plugin_expected", "plugin_latest").select(
        "kind", "host", F.trim("name").alias("plugin"), "version")
    expected = plugins.where("kind = 'plugin_expected'").select("plugin", "version").collect()
    latest = plugins.where("kind = 'plugin_latest'").select("plugin", F.col("version").alias("latest"))
    drift = G.version_drift(plugins.where("kind = 'plugin_installed'").where(F.col("host").isNotNull()),
                            [tuple(r) for r in expected])
    return drift.join(latest, "plugin", "left").withColumn("newest", F.col("installed").eqNullSafe(F.col("latest")))
