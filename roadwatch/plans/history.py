"""The stored history of every vehicle, brought up to date one filing date at a time.

``vehicle_days`` keeps what each date added, so a date that is loaded again replaces its
earlier part. ``vehicle_history`` is the merged table, one partition per latest date loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.vehicles import vehicle_days, vehicle_history
from roadwatch.plans.sinks import replace_partition
from roadwatch.session import new_run_dir
from roadwatch.sources import Tables

DAYS = ("car_num string, passage_count long, first_time timestamp, "
        "last struct<action_time: timestamp, passage_id: long, monitor_id: string>, date date")
HISTORY = ("car_num string, passage_count long, day_count long, first_time timestamp, last_time timestamp, "
           "last_monitor_id string, as_of date")


def load_date(passages: DataFrame, date: dt.date, root: str) -> DataFrame:
    """Store what one filing date adds and bring the history up to date; only that date's passages are read."""
    days = vehicle_days(passages.where(F.col("date") == F.lit(date)))
    replace_partition(days.drop("date"), f"{root}/vehicle_days", "date", date)
    return refresh_history(passages.sparkSession, root)


def load_all(passages: DataFrame, root: str) -> DataFrame:
    """Store what every filing date adds in one pass over the passages, and bring the history up to date."""
    vehicle_days(passages).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{root}/vehicle_days")
    return refresh_history(passages.sparkSession, root)


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge all loaded dates into the stored history and read it back. At least one date must be loaded."""
    days = spark.read.schema(DAYS).parquet(f"{root}/vehicle_days")
    as_of = days.agg(F.max("date")).first()[0] or dt.date.min
    replace_partition(vehicle_history(days), f"{root}/vehicle_history", "as_of", as_of)
    stored = spark.read.schema(HISTORY).parquet(f"{root}/vehicle_history")
    return stored.where(F.col("as_of") == F.lit(as_of)).drop("as_of")


def run_vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every filing date of the passages into a fresh history."""
    return load_all(Tables(spark, tables_dir).passages(), new_run_dir(spark, "vehicle_history"))
