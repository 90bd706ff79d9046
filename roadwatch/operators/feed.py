"""Normalization of raw feed records into typed passages, with a quarantine.

The same transform serves the batch path (stored feed table) and the
streaming path (live micro-batches), so both classify a record identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import feed as parse
from roadwatch.functions.text import pad_left

FEED_KEY = ["topic", "kafka_partition", "feed_offset"]
NORMALIZED_COLUMNS = ["feed_offset", "topic", "kafka_partition", "date", "monitor_id", "camera_id",
                      "car_num", "action_time", "speed", "road_id", "area_id"]
REJECT_COLUMNS = ["feed_offset", "topic", "kafka_partition", "ingest_time", "value", "reason"]
PARSED_FIELDS = ["date", "monitor_id", "camera_id", "car_num", "action_time", "speed", "road_id",
                 "area_id", "reason"]


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its parsed fields and ``reason`` (null when accepted).

    The parse runs as successive projections — split once, trim each field
    once, type each field once — so Spark evaluates every step a single time
    per record instead of re-splitting the record for every output column.
    """
    keep = feed.columns
    raw = feed.select(*keep, parse.split_fields(F.col("value")).alias("_raw"))
    fields = raw.select(*keep, F.size("_raw").alias("_n"),
                        *[parse.field(F.col("_raw"), i).alias(f"_f{i}")
                          for i in range(1, parse.FIELD_COUNT + 1)])
    typed = fields.select(
        *keep, "_n",
        parse.parse_date(F.col("_f1")).alias("date"),
        pad_left(F.col("_f2"), 6).alias("monitor_id"),
        pad_left(F.col("_f3"), 5).alias("camera_id"),
        F.col("_f4").alias("car_num"),
        parse.parse_time_utc(F.col("_f5")).alias("action_time"),
        parse.parse_speed(F.col("_f6")).alias("speed"),
        F.col("_f7").alias("road_id"),
        F.when(F.col("_n") == 8, pad_left(F.col("_f8"), 2)).alias("area_id"))
    reason = parse.reject_reason(F.col("value"), F.col("_n"), F.col("date"), F.col("action_time"),
                                 F.col("speed"))
    return typed.select(*keep, *PARSED_FIELDS[:-1], reason.alias("reason"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def normalize_feed_records(feed: DataFrame) -> DataFrame:
    """Accepted feed rows as typed passages; replays and retries stay."""
    return accepted(classify_feed(feed)).select(*NORMALIZED_COLUMNS)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Rejected feed rows, unchanged, with the first failing reason."""
    return rejected(classify_feed(feed)).select(*REJECT_COLUMNS)


# Every feed row with its typed fields and reject reason, restated in SQL.
CLASSIFIED_FEED_SQL = """
WITH f AS (SELECT *, string_split(value, chr(9)) AS raw FROM passage_feed),
g AS (SELECT feed_offset, topic, kafka_partition, ingest_time, value, len(raw) AS n,
             nullif(trim(raw[1]), '') AS f1, nullif(trim(raw[2]), '') AS f2, nullif(trim(raw[3]), '') AS f3,
             nullif(trim(raw[4]), '') AS f4, nullif(trim(raw[5]), '') AS f5, nullif(trim(raw[6]), '') AS f6,
             nullif(trim(raw[7]), '') AS f7, nullif(trim(raw[8]), '') AS f8
      FROM f),
t AS (SELECT *,
             CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f1 AS DATE) END AS date,
             CASE WHEN regexp_full_match(f5, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND CAST(substr(f5, 18, 2) AS INTEGER) <= 59
                  THEN TRY_STRPTIME(f5, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS action_time,
             CASE WHEN regexp_full_match(f6, '[0-9]+') THEN TRY_CAST(f6 AS INTEGER) END AS speed
      FROM g)
SELECT feed_offset, topic, kafka_partition, ingest_time, value, date,
       CASE WHEN length(f2) >= 6 THEN f2 ELSE lpad(f2, 6, '0') END AS monitor_id,
       CASE WHEN length(f3) >= 5 THEN f3 ELSE lpad(f3, 5, '0') END AS camera_id,
       f4 AS car_num, action_time, speed, f7 AS road_id,
       CASE WHEN n = 8 THEN (CASE WHEN length(f8) >= 2 THEN f8 ELSE lpad(f8, 2, '0') END) END AS area_id,
       CASE WHEN value IS NULL OR trim(value, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'empty_record'
            WHEN n NOT IN (7, 8) THEN 'bad_field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN action_time IS NULL THEN 'bad_time'
            WHEN speed IS NULL THEN 'bad_speed' END AS reason
FROM t
"""

NORMALIZE_FEED_RECORDS_SQL = """
SELECT feed_offset, topic, kafka_partition, date, monitor_id, camera_id, car_num, action_time, speed,
       road_id, area_id
FROM ({classified}) WHERE reason IS NULL
"""

FEED_REJECTS_SQL = """
SELECT feed_offset, topic, kafka_partition, ingest_time, value, reason FROM ({classified})
WHERE reason IS NOT NULL
"""

LANDED_FEED_SQL = """
SELECT DISTINCT topic, kafka_partition, feed_offset, date, monitor_id, camera_id, car_num, action_time,
       speed, road_id, area_id
FROM ({classified}) WHERE reason IS NULL
"""
