"""Thread dumps: who waits for whom, and who doesn't get on.

Rows are ``dump_id, host, taken_at, thread, state, lock, lock_owner``, one per
thread and dump; a repeated row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.session import materialize


def _once(dumps: DataFrame) -> DataFrame:
    return dumps.dropDuplicates(["dump_id", "thread"])


def lock_chains(dumps: DataFrame) -> DataFrame:
    """Where the wait of each BLOCKED thread ends.

    Each thread points to its lock's owner.  In every round a thread takes over
    where the thread it points to points, so that the distance doubles and
    chains of any length end after a logarithmic number of joins.  What still
    points to a blocked thread when all chains must have ended is deadlocked,
    and the threads pointed to then are the cycles.
    """
    blocked = _once(dumps).where(F.col("state") == "BLOCKED").select("dump_id", "thread", "host", "lock_owner")
    others = blocked.select("dump_id", F.col("thread").alias("lock_owner"), F.lit(True).alias("open"))
    state = materialize(blocked.join(others, ["dump_id", "lock_owner"], "left").select(
        "dump_id", "thread", "host", F.col("lock_owner").alias("at"), F.lit(1).alias("steps"),
        F.coalesce("open", F.lit(False)).alias("open")), "lock-waits")
    longest = state.groupBy("dump_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        if state.where("open").isEmpty():
            break
        onward = state.select("dump_id", F.col("thread").alias("at"), F.col("at").alias("to"),
                              F.col("steps").alias("more"), F.col("open").alias("still"))
        moved = state.where("open").join(onward, ["dump_id", "at"]).select(
            "dump_id", "thread", "host", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("still").alias("open"))
        state = materialize(state.where("NOT open").unionByName(moved), "lock-waits")
    cycles = state.where("open").select("dump_id", F.col("at").alias("thread"), F.lit(True).alias("in_cycle")).distinct()
    ended = ~F.col("open") & F.col("at").isNotNull()
    return state.join(cycles, ["dump_id", "thread"], "left").select(
        "dump_id", "thread", "host",
        F.when(F.col("open"), "deadlock").when(F.col("at").isNull(), "unknown").otherwise("blocked").alias("outcome"),
        F.when(ended, F.col("at")).alias("root_blocker"), F.when(ended, F.col("steps")).alias("chain_length"),
        F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"))


def stuck_threads(dumps: DataFrame, n: int = 3) -> DataFrame:
    """Threads in one state in at least ``n`` dumps of their host in a row.

    Dumps are numbered per host, so a dump without the thread ends its run.
    """
    dump_order = Window.partitionBy("host").orderBy("dump_id")
    numbers = dumps.select("host", "dump_id").distinct().withColumn("number", F.row_number().over(dump_order))
    in_state = Window.partitionBy("host", "thread", "state").orderBy("number")
    runs = _once(dumps).join(numbers, ["host", "dump_id"]).withColumn(
        "run", F.col("number") - F.row_number().over(in_state))
    return (runs.groupBy("host", "thread", "state", "run")
            .agg(F.min("dump_id").alias("first_dump"), F.max("dump_id").alias("last_dump"), F.count("run").alias("dumps"))
            .where(F.col("dumps") >= n).drop("run"))


def lock_waiters(dumps: DataFrame) -> DataFrame:
    """Threads that wait for each lock of a dump, and the thread that holds it."""
    return _once(dumps).where(F.col("lock").isNotNull()).groupBy("dump_id", "host", "lock").agg(
        F.max("lock_owner").alias("owner"), F.count("thread").alias("waiters"))
