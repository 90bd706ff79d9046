"""Retry-safe sinks for micro-batches.

A micro-batch that fails is run again with the same batch id and the same
input. Every writer here is therefore idempotent per batch id: a batch's
rows go to their own ``_batch_id`` folder, which a retry replaces as a whole,
also when it yields no rows.

Aggregations run in update mode write only the keys that changed in each
batch; :func:`read_latest` folds that change log into the current result by
keeping each key's row from its latest batch. :func:`compact` stores that result
as a snapshot beside the log; from then on readers skip all older batches.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch_id"
SNAPSHOTS = "_snapshots"
# Batches between two snapshots of a running job's change log.
COMPACT_EVERY = 100


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under its own batch partition, replacing any earlier attempt."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*(partition_by or [])).parquet(f"{path}/{BATCH_COL}={int(batch_id)}"))


def change_log_writer(path: str, keys: list[str] | None = None, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function that appends each batch's updated rows to a change log.

    With ``keys`` the log is compacted after every ``compact_every`` batches. A batch that runs
    shows that all before it are complete, so the snapshot holds those and leaves itself out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
        if keys and batch_id and batch_id % compact_every == 0:
            compact(batch.sparkSession, path, batch.schema, keys, batch_id - 1)
    return write


def current_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch that a complete snapshot of the change log covers, and the snapshot's folder; (-1, None) without one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SNAPSHOTS}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return -1, None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    complete = [(int(re.match(r"\d+", name).group()), f"{path}/{SNAPSHOTS}/{name}") for name in names
                if path_exists(spark, f"{path}/{SNAPSHOTS}/{name}/_SUCCESS")]
    return max(complete, default=(-1, None))


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], up_to_batch: int) -> None:
    """Store the result of all batches up to ``up_to_batch`` as a snapshot that :func:`read_latest` starts from.

    The batches must be complete: one that still may run again belongs to a later snapshot. It
    counts once it is whole, so readers and the running job never wait, and nothing is deleted.
    """
    _latest(_changes(spark, path, schema, up_to_batch), schema, keys).write.parquet(f"{path}/{SNAPSHOTS}/{up_to_batch}-{uuid.uuid4().hex[:12]}")


def _changes(spark: SparkSession, path: str, schema: T.StructType, up_to_batch: int | None = None) -> DataFrame:
    """The current snapshot and all later rows of the log."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    covered, snapshot = current_snapshot(spark, path)
    log = spark.read.schema(full).parquet(path).where(F.col(BATCH_COL) > covered)
    if up_to_batch is not None:
        log = log.where(F.col(BATCH_COL) <= up_to_batch)
    return log.unionByName(spark.read.schema(full).parquet(snapshot)) if snapshot else log


def _latest(changes: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH_COL), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col("_v")[c].alias(c) for c in [*schema.fieldNames(), BATCH_COL]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by :func:`write_batch` (without the batch column)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current result of an update-mode change log: each key's row from its latest batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _latest(_changes(spark, path, schema), schema, keys).drop(BATCH_COL)


def compact_change_log(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                       snapshot_path: str, up_to_batch: int | None = None) -> int:
    """Export the current result of a change log as a table elsewhere; return its last batch id.

    The table holds batches up to ``up_to_batch`` (default: all written so
    far) and carries that batch id in ``_batch_id``, so a reader can fold in
    only the later change-log partitions. ``snapshot_path`` must not exist
    yet; nothing is deleted or overwritten.
    """
    changes = _changes(spark, path, schema, up_to_batch)
    if up_to_batch is None:
        up_to_batch = changes.agg(F.max(BATCH_COL)).collect()[0][0]
    if up_to_batch is None:
        return -1
    _latest(changes.where(F.col(BATCH_COL) <= up_to_batch), schema, keys).write.mode("errorifexists").parquet(snapshot_path)
    return int(up_to_batch)
