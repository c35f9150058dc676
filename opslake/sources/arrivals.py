"""Loading newly arrived text files into a stored table, each file once.

The table's folder holds ``lines``, the raw lines of each batch, and ``log``,
one row per loaded file.  A batch counts once its files are in the log, so lines
of a run that broke off before that are never read and are loaded anew.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.sources.files import list_files, write_table
from opslake.streaming.runner import exists

LOG = "uri string, bytes long, lines long, run int, batch string"


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """URI, size, lines, run and batch of each loaded file."""
    if not exists(spark, f"{table}/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{table}/log")


def loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """``uri`` and ``line`` of all loaded files."""
    batches = load_log(spark, table).select("batch").distinct()
    return (spark.read.schema("uri string, line string, batch string").parquet(f"{table}/lines")
            .join(batches, "batch", "left_semi").select("uri", "line"))


def load_new_files(spark: SparkSession, source: str, table: str, glob: str = "*") -> int:
    """Load the files below ``source`` that the log of ``table`` doesn't name;
    return how many.  Only a newline character ends a line.  Empty files wait until
    they hold something.

    The names of new files pass through the driver, as in any listing by Spark;
    their contents don't.
    """
    log = load_log(spark, table)
    new = list_files(spark, source, glob).select("uri", "path", F.col("length").alias("bytes")).join(log, "uri", "left_anti")
    found = new.collect()
    if not found:
        return 0
    batch = uuid.uuid4().hex
    lines = f"{table}/lines/batch={batch}"
    write_table(spark.read.option("lineSep", "\n").text([re.sub(r"([\[\]{}*?\\])", r"\\\1", r.path) for r in found]).select(
        F.col("_metadata.file_path").alias("uri"), F.col("value").alias("line")), lines)
    counts = spark.read.schema("uri string, line string").parquet(lines).groupBy("uri").agg(F.count(F.lit(1)).alias("lines"))
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    write_table(spark.createDataFrame(found, "uri string, path string, bytes long").join(counts, "uri", "left").select(
        "uri", "bytes", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.lit(run).alias("run"),
        F.lit(batch).alias("batch")).coalesce(1), f"{table}/log", mode="append")
    return len(found)
