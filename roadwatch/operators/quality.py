"""Data quality of the passage table: replayed rows, problem counts, late filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import time
from roadwatch.functions.partitions import by_group, spread


def dedupe_passages(passages: DataFrame) -> DataFrame:
    """One row per ``passage_id``; rows sharing an id are identical copies, so they have one date.

    Second reads of a vehicle carry a new id and are all kept. The rows come sorted by date,
    so they can be written to a table partitioned by date without another sort.
    """
    keys = ["date", "passage_id"]
    return by_group(passages, keys, lambda rows: rows.dropDuplicates(keys), in_order=True)


DEDUPE_PASSAGES_SQL = """
SELECT DISTINCT * FROM passages
"""


def passage_quality_report(passages: DataFrame) -> DataFrame:
    """Per filing date: counts of the data quality problems found (repeats included)."""
    problems = {
        "null_plate_rows": F.col("car_num").isNull(),
        "null_speed_rows": F.col("speed").isNull(),
        "negative_speed_rows": F.col("speed") < 0,
        "null_road_rows": F.col("road_id").isNull(),
        "null_area_rows": F.col("area_id").isNull(),
        "off_date_rows": time.utc_date(F.col("action_time")) != F.col("date")}
    # Copies of a row meet in one task, and each task has its share of the ids to tell apart.
    checked = spread(passages.select("date", "passage_id", *(found.alias(name) for name, found in problems.items())), "date", "passage_id")
    return checked.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) - F.count_distinct("passage_id")).alias("repeated_rows"),
        *(F.count_if(name).alias(name) for name in problems))


PASSAGE_QUALITY_REPORT_SQL = """
SELECT date, count(*) AS row_count, count(*) - count(DISTINCT passage_id) AS repeated_rows,
       count(*) FILTER (WHERE car_num IS NULL) AS null_plate_rows,
       count(*) FILTER (WHERE speed IS NULL) AS null_speed_rows,
       count(*) FILTER (WHERE speed < 0) AS negative_speed_rows,
       count(*) FILTER (WHERE road_id IS NULL) AS null_road_rows,
       count(*) FILTER (WHERE area_id IS NULL) AS null_area_rows,
       count(*) FILTER (WHERE CAST(action_time AT TIME ZONE 'UTC' AS DATE) <> date) AS off_date_rows
FROM passages GROUP BY date
"""


def late_passages(passages: DataFrame) -> DataFrame:
    """Rows filed under another date than their UTC recording date, with the offset in days."""
    recorded = time.utc_date(F.col("action_time"))
    return passages.where(recorded != F.col("date")).select(
        "passage_id", "date", "action_time", "monitor_id",
        F.datediff(F.col("date"), recorded).alias("day_offset"))


LATE_PASSAGES_SQL = """
SELECT passage_id, date, action_time, monitor_id,
       CAST(date - CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS day_offset
FROM passages WHERE CAST(action_time AT TIME ZONE 'UTC' AS DATE) <> date
"""
