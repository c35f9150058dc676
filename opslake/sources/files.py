"""File sources and sinks: text lines, delimited files with rejects, listing,
partitioned writes and compaction of small files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line with the file it came from."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, **options: str) -> str:
    """Write ``df`` as files; ``partition_by`` gives ``col=value`` folders.

    Spark's writer orders rows by the partition columns inside each task, so
    each task keeps one file open at a time and no extra shuffle is needed.
    """
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_by_day(df: DataFrame, path: str, ts_col: str) -> DataFrame:
    """Write ``df`` partitioned by the UTC day of ``ts_col``; return the written rows."""
    spark = df.sparkSession
    write_table(df.withColumn("day", F.to_date(ts_col)), path, partition_by=["day"])
    return spark.read.schema(df.schema).parquet(path)  # no file says it if no row was written


class Loaded(NamedTuple):
    good: DataFrame
    rejected: DataFrame


def bulk_load_csv(spark: SparkSession, path: str, schema: T.StructType,
                  header: bool = True) -> Loaded:
    """Delimited files with an explicit schema; malformed rows kept aside.

    Rows that do not fit the schema land in ``rejected`` with their raw text
    (Spark's PERMISSIVE mode with a corrupt-record column), so one bad line
    never fails the load and never leaks into the good rows.
    """
    corrupt = "_raw_line"
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    df = (spark.read.option("header", str(header).lower()).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", corrupt).schema(full).csv(path))
    # Persist the parsed rows once: Spark refuses queries that touch only the
    # corrupt-record column of a raw file scan, and both outputs reuse them.
    df = df.withColumn("_file", F.col("_metadata.file_path")).persist(StorageLevel.MEMORY_AND_DISK)
    good = df.filter(F.col(corrupt).isNull()).select(*[f.name for f in schema.fields])
    rejected = df.filter(F.col(corrupt).isNotNull()).select(
        F.col("_file").alias("file"), F.col(corrupt).alias("raw_line"))
    return Loaded(good, rejected)


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Path and size of each file below ``path``, as a table (contents not read).
    ``uri`` is the file's name as rows read from it give it."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime", F.col("_metadata.file_path").alias("uri")))


def compact_files(df: DataFrame, path: str, sort_by: list[str],
                  target_bytes: int = 128 * 1024 * 1024, row_bytes: int | None = None) -> str:
    """Rewrite ``df`` as a few files, each sorted by ``sort_by``.

    ``repartitionByRange`` samples the sort keys to cut the data into ranges,
    so files hold disjoint key ranges (min/max skipping works) and each task
    sorts only its own range.  The file count comes from the data size and
    ``target_bytes``; ``maxRecordsPerFile`` caps any file that would exceed it.
    """
    spark = df.sparkSession
    if row_bytes is None:
        row_bytes = 256
    rows = df.count()
    files = max(1, -(-rows * row_bytes // target_bytes))
    max_rows = max(1, target_bytes // row_bytes)
    (df.repartitionByRange(files, *sort_by).sortWithinPartitions(*sort_by)
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows).parquet(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              as_variant: bool = False) -> DataFrame:
    """JSON lines as typed columns (``schema`` skips inference) or as one
    variant column per document, which keeps absent and null apart."""
    reader = spark.read
    if as_variant:
        return reader.option("singleVariantColumn", "doc").json(path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a table in ``partitions`` parallel range reads over a numeric
    column (each task issues one bounded query)."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> None:
    """A catalog table: managed (dropping it deletes the data) or external at ``path``."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
