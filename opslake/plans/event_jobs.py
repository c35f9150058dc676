"""Jobs over the generic event table ``events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.session import run_folder
from opslake.sources.files import read_lines, write_table
from opslake.sources.tables import read_table

ACTIVITY = ["events", "purchase_value", "orders", "order_value"]


def events_error_daily(spark: SparkSession, base: str) -> DataFrame:
    """Error events per day with the mean and maximum of their value."""
    ev = read_table(spark, base, "events").filter(F.col("event_type") == "error")
    return ev.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("errors"), F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"))


def customer_activity_gold(spark: SparkSession, base: str, raw: str, folder: str | None = None,
                           name: str = "customer_activity") -> DataFrame:
    """Customers, their events and their orders per nation and market segment.

    ``raw`` holds events as JSON lines.  They are stored unchanged (``bronze``),
    then as typed rows without repeats (``silver``); the result (``gold``) can be
    queried as the view ``name``, which a later run turns to its own result.
    """
    folder = folder or run_folder(spark, "customer-activity")
    write_table(read_lines(spark, raw), f"{folder}/bronze")
    fields = "event_id long, ts string, user_id long, event_type string, value double, props string"
    typed = (spark.read.parquet(f"{folder}/bronze").select(F.from_json("line", fields).alias("e")).select("e.*")
             .withColumn("ts", F.try_to_timestamp("ts")))
    write_table(typed.distinct(), f"{folder}/silver")
    purchase = F.when(F.col("event_type") == "purchase", F.col("value"))
    activity = spark.read.parquet(f"{folder}/silver").groupBy(F.col("user_id").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(purchase).alias("purchase_value"))
    orders = read_table(spark, base, "orders").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("order_value"))
    # Reduced to nation keys before names are looked up.
    per_key = (read_table(spark, base, "customer").join(activity, "c_custkey", "left").join(orders, "c_custkey", "left")
               .groupBy(F.col("c_nationkey").alias("n_nationkey"), F.col("c_mktsegment").alias("segment"))
               .agg(F.count(F.lit(1)).alias("customers"), F.count("events").alias("active_customers"),
                    *[F.sum(c).alias(c) for c in ACTIVITY]))
    names = read_table(spark, base, "nation").groupBy("n_nationkey").agg(F.min("n_name").alias("nation"))
    gold = per_key.join(names, "n_nationkey", "left").groupBy("nation", "segment").agg(
        F.sum("customers").alias("customers"), F.sum("active_customers").alias("active_customers"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ACTIVITY])
    write_table(gold, f"{folder}/gold")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}/gold`")
    return spark.table(name)


#: What :func:`customer_activity_gold` returns, for events without raw files.
ACTIVITY_PER_NATION_SEGMENT = """
WITH e AS (SELECT user_id, count(*) AS n, sum(value) FILTER (WHERE event_type = 'purchase') AS v
           FROM (SELECT DISTINCT * FROM events) GROUP BY user_id),
     o AS (SELECT o_custkey, count(*) AS n, sum(o_totalprice) AS v FROM orders GROUP BY o_custkey)
SELECT (SELECT min(n_name) FROM nation WHERE n_nationkey = c_nationkey) AS nation, c_mktsegment AS segment,
       count(*) AS customers, count(e.n) AS active_customers, coalesce(sum(e.n), 0)::BIGINT AS events,
       coalesce(sum(e.v), 0) AS purchase_value, coalesce(sum(o.n), 0)::BIGINT AS orders,
       coalesce(sum(o.v), 0) AS order_value
FROM customer LEFT JOIN e ON user_id = c_custkey LEFT JOIN o ON o_custkey = c_custkey
GROUP BY ALL
"""
