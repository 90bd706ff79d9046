"""A vehicle sample kept up to date by daily loads, equal to one drawn from all passages at once.

Each load reads the passages of its own filing date and replaces that date's part of two
tables: ``vehicle_hours``, which plates were seen in which clock hour, and ``draws``, the first
``most`` of them in the sampling order. A sample over any dates reads these tables only, and
doesn't depend on the order in which dates were loaded, or how often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import sampling
from roadwatch.plans import summaries
from roadwatch.plans.reports import DEFAULT_SEED, _sample_task
from roadwatch.session import new_run_dir
from roadwatch.sources import Tables

#: The largest sample that stored draws can give.
MOST = 10_000


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(sampling.VEHICLE_HOURS).parquet(f"{root}/{table}")


def load_date(passages: DataFrame, date: dt.date, root: str, most: int = MOST, seed: int = DEFAULT_SEED) -> None:
    """Bring the stored tables up to date with one filing date."""
    day = F.col("date") == F.lit(date)
    summaries.load_date(sampling.filed_vehicle_hours(passages.where(day)), f"{root}/vehicle_hours", date)
    pairs = _stored(passages.sparkSession, root, "vehicle_hours").where(day)
    summaries.load_date(sampling.lowest_draws(pairs, most, seed), f"{root}/draws", date)


def load_all(passages: DataFrame, root: str, most: int = MOST, seed: int = DEFAULT_SEED) -> None:
    """Load every filing date in one pass over the passages."""
    summaries.load_dates(sampling.filed_vehicle_hours(passages), f"{root}/vehicle_hours")
    summaries.load_dates(sampling.lowest_draws(_stored(passages.sparkSession, root, "vehicle_hours"), most, seed), f"{root}/draws")


def draw(spark: SparkSession, root: str, start_date, end_date, n: int, most: int = MOST, seed: int = DEFAULT_SEED) -> DataFrame:
    """A sample of at most ``n`` vehicles over the loaded dates in range; ``most`` and ``seed`` are those of the loads."""
    if n > most:
        raise ValueError(f"stored draws give up to {most} vehicles, not {n}")
    return sampling.merged_vehicle_sample(_stored(spark, root, "vehicle_hours"), _stored(spark, root, "draws"), start_date, end_date, n, seed)


def stored_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all filing dates, then draw the standing sampling task's vehicles from the stored tables."""
    tables, root = Tables(spark, tables_dir), new_run_dir(spark, "samples")
    load_all(tables.passages(), root)
    task = _sample_task(tables)
    return draw(spark, root, task.start_date, task.end_date, task.extract_num)
