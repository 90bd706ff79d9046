"""Passages stored as tracks: by plate and time, so that nothing that follows vehicles shuffles them again.

The table is bucketed by plate, and rows of a bucket lie in time order. Plates with very many
passages are cut into stretches of time first and their stretches spread over the buckets, as
:mod:`roadwatch.operators.sequences` does for each query; the cut is stored with the rows. Gaps,
transitions, trips and route matches take a stored table like any other passages. They then read
it where it lies and shuffle one small row per plate (or stretch) only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch import schemas
from roadwatch.operators import tracks
from roadwatch.operators.sequences import BUCKET, HOT_KEY_ROWS, with_buckets
from roadwatch.plans.reports import _flow_task
from roadwatch.session import new_run_dir
from roadwatch.sources import Tables

BUCKETS = 64
BY = ["car_num", BUCKET]
TRACKS = T.StructType([*schemas.PASSAGES.fields, T.StructField(BUCKET, T.LongType())])


def write_tracks(passages: DataFrame, path: str, buckets: int = BUCKETS, hot_rows: int = HOT_KEY_ROWS) -> None:
    """Store all passages with a plate as tracks in a new folder. ``buckets`` sets the number of files and, later, of tasks."""
    rows = with_buckets(passages.where("car_num is not null"), ["car_num"], "action_time", 3600, hot_rows)
    name = _table(passages.sparkSession, path, buckets)
    try:
        rows.select(*TRACKS.fieldNames()).repartition(buckets, *BY).write.insertInto(name)
    finally:
        passages.sparkSession.sql(f"DROP TABLE {name}")


def read_tracks(spark: SparkSession, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Stored tracks as passages; ``buckets`` must be that of :func:`write_tracks`."""
    name = _table(spark, path, buckets)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _table(spark: SparkSession, path: str, buckets: int) -> str:
    """Name the folder as a table, which is how Spark learns of buckets. Dropping the name leaves the files alone."""
    name = f"tracks_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACKS)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(BY)}) "
              f"SORTED BY ({', '.join([*BY, *tracks.ORDER])}) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def track_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all passages as tracks, then report the gaps of the standing flow task's range from there."""
    tables, path = Tables(spark, tables_dir), f"{new_run_dir(spark, 'tracks')}/passages"
    write_tracks(tables.passages(), path)
    task = _flow_task(tables)
    return tracks.passage_gaps(read_tracks(spark, path), task.start_date, task.end_date)
