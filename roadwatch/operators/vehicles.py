"""Vehicles as a whole: sightings of listed plates, cloned plates and stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.partitions import by_group
from roadwatch.operators.tasks import watchlist_plates
from roadwatch.operators.tracks import plated_passages

CLONE_SECONDS = 30


def watchlist_sightings(passages: DataFrame, watch_plates: DataFrame) -> DataFrame:
    """For every listed plate: how often and where it was photographed, and where last.

    A plate that was never seen has zero counts and nulls. Of sightings at the same
    time the one with the largest passage id is the last.
    """
    plates = watchlist_plates(watch_plates)
    last = F.max(F.struct("action_time", "passage_id", "monitor_id", "camera_id"))
    seen = passages.join(plates, "car_num", "left_semi").groupBy("car_num").agg(
        F.count(F.lit(1)).alias("passage_count"), F.count_distinct("monitor_id").alias("monitor_count"),
        F.min("action_time").alias("first_time"), last.alias("last"))
    return plates.join(seen, "car_num", "left").select(
        "car_num", F.coalesce("passage_count", F.lit(0)).alias("passage_count"),
        F.coalesce("monitor_count", F.lit(0)).alias("monitor_count"), "first_time",
        F.col("last.action_time").alias("last_time"), F.col("last.monitor_id").alias("last_monitor_id"),
        F.col("last.camera_id").alias("last_camera_id"))


WATCHLIST_SIGHTINGS_SQL = """
SELECT w.car_num, count(p.passage_id) AS passage_count, count(DISTINCT p.monitor_id) AS monitor_count,
       min(p.action_time) AS first_time, max(p.action_time) AS last_time,
       arg_max(p.monitor_id, (p.action_time, p.passage_id)) AS last_monitor_id,
       arg_max(p.camera_id, (p.action_time, p.passage_id)) AS last_camera_id
FROM ({watchlist_plates}) w LEFT JOIN passages p ON p.car_num = w.car_num GROUP BY w.car_num
"""


def cloned_plates(passages: DataFrame, start_date, end_date, seconds: int = CLONE_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Plates photographed at two different monitors within ``seconds`` of each other.

    A passage is in conflict when the monitors around it in time are not all the same, which
    one window over the plate's passages tells. The window is cut into time buckets, so a
    plate with very many passages is spread over tasks; passages near a bucket's edge are
    copied into the next bucket, and only counted in their own. Repeated rows count once.
    """
    reach, width = seconds * 1_000_000, max(bucket_seconds, 2 * seconds) * 1_000_000
    kept = plated_passages(passages, start_date, end_date).select(
        "car_num", "passage_id", "monitor_id", "action_time", F.unix_micros("action_time").alias("at"))
    own = F.expr(f"at div {width}")
    spread = F.array_distinct(F.array(F.expr(f"(at - {reach}) div {width}"), own, F.expr(f"(at + {reach}) div {width}")))
    near = Window.partitionBy("car_num", "bucket").orderBy("at").rangeBetween(-reach, reach)
    conflicts = (kept.withColumn("bucket", F.explode(spread))
                 .withColumn("conflict", F.min("monitor_id").over(near) != F.max("monitor_id").over(near))
                 .where(F.col("conflict") & (F.col("bucket") == own)))
    return conflicts.groupBy("car_num").agg(
        F.count_distinct("passage_id").alias("conflict_count"), F.count_distinct("monitor_id").alias("monitor_count"),
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"))


CLONED_PLATES_SQL = """
WITH k AS (SELECT DISTINCT passage_id, car_num, monitor_id, action_time FROM passages
           WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL)
SELECT car_num, count(*) AS conflict_count, count(DISTINCT monitor_id) AS monitor_count,
       min(action_time) AS first_time, max(action_time) AS last_time
FROM k a WHERE EXISTS (SELECT 1 FROM k b WHERE b.car_num = a.car_num AND b.monitor_id <> a.monitor_id
                       AND abs(epoch_us(b.action_time) - epoch_us(a.action_time)) <= {seconds} * 1000000)
GROUP BY car_num
"""


def vehicle_days(passages: DataFrame) -> DataFrame:
    """What the passages of each filing date add to each plate's history; repeated rows count once."""
    keys = ["date", "car_num"]
    plated = passages.where(F.col("car_num").isNotNull()).select(*keys, "passage_id", "action_time", "monitor_id")
    days = by_group(plated, keys, lambda rows: rows.groupBy(*keys).agg(
        F.count_distinct("passage_id").alias("passage_count"), F.min("action_time").alias("first_time"),
        F.max(F.struct("action_time", "passage_id", "monitor_id")).alias("last")), in_order=True)
    return days.select("car_num", "passage_count", "first_time", "last", "date")


def vehicle_history(days: DataFrame) -> DataFrame:
    """Each plate's whole history from its rows of all dates, whatever order they were stored in."""
    return by_group(days.drop("date"), ["car_num"], lambda rows: rows.groupBy("car_num").agg(
        F.sum("passage_count").alias("passage_count"), F.count(F.lit(1)).alias("day_count"),
        F.min("first_time").alias("first_time"), F.max("last").alias("last"))).select(
        "car_num", "passage_count", "day_count", "first_time", F.col("last.action_time").alias("last_time"),
        F.col("last.monitor_id").alias("last_monitor_id"))


VEHICLE_HISTORY_SQL = """
SELECT car_num, count(DISTINCT passage_id) AS passage_count, count(DISTINCT date) AS day_count,
       min(action_time) AS first_time, max(action_time) AS last_time,
       arg_max(monitor_id, (action_time, passage_id)) AS last_monitor_id
FROM passages WHERE car_num IS NOT NULL GROUP BY car_num
"""
