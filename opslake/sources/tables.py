"""Reading the Parquet tables a job works on.

Tables live as ``<folder>/<name>.parquet``.  Reading is lazy, so Catalyst
pushes filters and the column selection of each job into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns as UTC timestamps (the session zone is
    UTC, so values are unchanged); watermarks and ``unix_micros`` need them."""
    cols = [F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``, timestamps in UTC."""
    return utc_timestamps(spark.read.parquet(table_path(base, name)))


def read_parquet(spark: SparkSession, *paths: str, base_path: str | None = None) -> DataFrame:
    """Files, globs or partition folders; ``base_path`` keeps partition columns
    when a single partition folder is read."""
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*paths)
