"""Running Structured Streaming jobs to completion over what is available.

Sources are folders of Parquet files read as a stream; every run drains
what is there (``availableNow``) and stops, so the same job serves a
scheduled incremental run and a restart after failure: progress lives in
the checkpoint folder, and sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writers that are idempotent on the batch id.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, path: str, schema=None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: a folder, or one file by its path."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, p = _file_system(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def drain(stream: DataFrame, checkpoint: str, *, sink_path: str | None = None,
          fmt: str = "parquet", mode: str = "append",
          partition_by: list[str] | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          name: str | None = None) -> None:
    """Process everything available, then stop; resumable from ``checkpoint``."""
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .outputMode(mode).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt).option("path", sink_path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    query = w.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def versioned_writer(path: str, merge: Callable[[DataFrame, DataFrame | None], DataFrame]
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping a table as numbered versions.

    Batch ``b`` merges into the newest version below ``b`` and writes version
    ``b`` with overwrite, so replaying a batch after a failure rewrites the
    same version instead of applying it twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = latest_version(spark, path, below=batch_id)
        current = spark.read.parquet(prior) if prior else None
        merged = merge(batch, current)
        merged.write.mode("overwrite").parquet(f"{path}/v={batch_id:012d}")
    return write


def merged_parts(path: str, partial: Callable[[DataFrame], DataFrame], part: Column,
                 combine: Callable[[DataFrame], DataFrame],
                 changed: Callable[[DataFrame, DataFrame, int], None] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges batches into a table by parts.

    ``partial`` makes table rows of a batch alone, and ``combine`` merges rows of
    equal keys, whatever their order.  ``part`` says for a table row in which part
    of the table it is kept.  Only the parts that a batch touches are read and
    written anew, under the batch's number, so replaying a batch gives the same
    table.  ``changed`` gets the merged rows of these parts, the batch's own rows
    and the batch's number.
    """
    name = F.coalesce(part.cast("string"), F.lit("none"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{path}/_batch"
        partial(batch).withColumn("_part", name).write.mode("overwrite").parquet(staged)
        fresh = spark.read.parquet(staged)
        touched = {r[0] for r in fresh.select("_part").distinct().collect()}
        fresh = fresh.drop("_part")
        current = read_parts(spark, path, fresh.schema, batch_id, touched)
        target = f"{path}/v={batch_id:012d}"
        combine(current.unionByName(fresh)).withColumn("_part", name).write.mode("overwrite").partitionBy("_part").parquet(target)
        if changed:
            changed(read_parts(spark, path, fresh.schema, batch_id + 1, touched), fresh, batch_id)
    return write


def read_parts(spark: SparkSession, path: str, schema: StructType, below: int | None = None,
               parts: set[str] | None = None) -> DataFrame:
    """The newest version of each part of a table that :func:`merged_parts` keeps."""
    newest = {}
    for version, folder in _versions(spark, path):
        if below is None or version < below:
            fs, p = _file_system(spark, folder)
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith("_part=") and (parts is None or name[6:] in parts):
                    newest[name] = status.getPath().toString()
    return spark.read.schema(schema).parquet(*newest.values()) if newest else spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, whatever its scheme, and the path in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_records(folder: str, keys: list[str], then: Callable[[DataFrame, int], None]
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes each record on once.

    The keys of delivered records are kept below ``folder``, one part per batch.
    A batch is compared with the parts of earlier batches, within the range of
    its last key, so copies are dropped and first deliveries are kept however
    late they come.  Replaying a batch gives ``then`` the same records again,
    which should write to a place named by the batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, seen, last = batch.sparkSession, f"{folder}/_delivered", keys[-1]
        new = batch.dropDuplicates(keys)
        fs, p = _file_system(spark, seen)
        if fs.exists(p):
            low, high = batch.agg(F.min(last), F.max(last)).first()
            earlier = spark.read.schema(new.select(*keys).schema.add("_batch", "long")).parquet(seen).where(
                (F.col("_batch") < batch_id) & F.col(last).between(low, high))
            new = new.join(earlier.drop("_batch"), keys, "left_anti")
        staged = f"{folder}/_batch"
        new.write.mode("overwrite").parquet(staged)
        new = spark.read.schema(new.schema).parquet(staged)
        then(new, batch_id)
        new.select(*keys).write.mode("overwrite").parquet(f"{seen}/_batch={batch_id:012d}")
    return write


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(name[2:]), st.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> str | None:
    """Folder of the newest complete version (optionally below a batch id)."""
    found = [(v, p) for v, p in _versions(spark, path) if below is None or v < below]
    return found[-1][1] if found else None


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a versioned table (empty if none)."""
    found = latest_version(spark, path)
    return spark.read.parquet(found) if found else spark.createDataFrame([], schema)
