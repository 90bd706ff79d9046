"""Row-level passage operators: the date-range filter, area enrichment,
speed bands and time bucketing keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import bands, time
from roadwatch.functions.text import pad_left

AREA_ID_WIDTH = 2


def passages_in_range(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Passages filed under a date in ``[start_date, end_date]``, both inclusive.

    The test is on the filing ``date`` column, not on ``action_time``; it opens
    every batch job. On a table partitioned by date only the overlapping
    partitions are read; on plain files the filter prunes row groups.
    A start after the end keeps nothing.
    """
    return passages.where(F.col("date").between(F.lit(start_date).cast("date"),
                                                F.lit(end_date).cast("date")))


PASSAGES_IN_RANGE_SQL = """
SELECT * FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def with_area_names(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Inner-join passages to area names on the two-character padded area id.

    Ids are padded on both sides ('3' matches '03'); rows with a null or
    unknown area drop. The output ``area_id`` is the padded id. The area
    dimension is broadcast after a size check.
    """
    dim = areas.select(pad_left(F.col("area_id"), AREA_ID_WIDTH).alias("area_key"),
                       "area_name")
    facts = passages.withColumn("area_id", pad_left(F.col("area_id"), AREA_ID_WIDTH))
    return (facts.join(dim, facts["area_id"] == dim["area_key"], "inner")
            .drop("area_key"))


def area_enriched(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Passages in range with their area name: (area_id, area_name, road_id, monitor_id, car_num)."""
    kept = passages_in_range(passages, start_date, end_date)
    return with_area_names(kept.select("area_id", "road_id", "monitor_id", "car_num"), areas) \
        .select("area_id", "area_name", "road_id", "monitor_id", "car_num")


AREA_ENRICHED_SQL = """
SELECT CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END AS area_id,
       a.area_name, p.road_id, p.monitor_id, p.car_num
FROM passages p
JOIN areas a
  ON (CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END)
   = (CASE WHEN length(a.area_id) >= 2 THEN a.area_id ELSE lpad(a.area_id, 2, '0') END)
WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def speed_bands(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Every passage in range labelled ``low``/``normal``/``medium``/``high`` (90 is normal)."""
    kept = passages_in_range(passages, start_date, end_date)
    return kept.select("passage_id", "monitor_id", "speed",
                       bands.speed_band(F.col("speed")).alias("speed_band"))


SPEED_BANDS_SQL = """
SELECT passage_id, monitor_id, speed,
       CASE WHEN speed < 0 THEN NULL
            WHEN speed < 60 THEN 'low'
            WHEN speed <= 90 THEN 'normal'
            WHEN speed < 120 THEN 'medium'
            WHEN speed >= 120 THEN 'high' END AS speed_band
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def passage_time_keys(passages: DataFrame, start_date, end_date, as_of) -> DataFrame:
    """Bucketing keys of each passage in range, all from ``action_time`` in UTC.

    ``date_hour`` ``yyyy-MM-dd_HH``, ``day_text`` ``yyyy-MM-dd``, ``time_text``
    ``yyyy-MM-dd HH:mm:ss``, ``date_key`` ``yyyyMMdd``, ``minute_key``
    ``yyyyMMddHHmm``, and whether the passage fell on ``as_of`` or the day before.
    """
    kept = passages_in_range(passages, start_date, end_date)
    ts = F.col("action_time")
    day = time.utc_date(ts)
    as_of_date = F.lit(as_of if isinstance(as_of, dt.date) else str(as_of)).cast("date")
    return kept.select(
        "passage_id",
        time.date_hour(ts).alias("date_hour"),
        time.day_text(ts).alias("day_text"),
        time.time_text(ts).alias("time_text"),
        time.date_key(ts).alias("date_key"),
        time.minute_key(ts).alias("minute_key"),
        (day == as_of_date).alias("is_today"),
        (day == F.date_sub(as_of_date, 1)).alias("is_yesterday"),
    )


PASSAGE_TIME_KEYS_SQL = """
WITH p AS (SELECT passage_id, action_time AT TIME ZONE 'UTC' AS t FROM passages
           WHERE date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT passage_id, strftime(t, '%Y-%m-%d_%H') AS date_hour, strftime(t, '%Y-%m-%d') AS day_text,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS time_text, strftime(t, '%Y%m%d') AS date_key,
       strftime(t, '%Y%m%d%H%M') AS minute_key,
       CAST(t AS DATE) = DATE '{as_of}' AS is_today,
       CAST(t AS DATE) = DATE '{as_of}' - INTERVAL 1 DAY AS is_yesterday
FROM p
"""
