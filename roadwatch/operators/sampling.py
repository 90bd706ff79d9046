"""Hour-stratified vehicle sampling.

Distinct vehicles are counted per clock hour (from ``action_time``), a total
of at most ``n`` is spread over the hours in proportion to traffic, and each
hour's quota is drawn deterministically by an MD5 ordering so the same seed
always gives the same sample. The draw is a two-step top-k: first within
(hour, hash bucket of the plate), then within the hour over the survivors,
so no single task has to sort all of one hour's vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import time
from roadwatch.functions.joins import bounded_broadcast
from roadwatch.operators.flow import approx_distinct
from roadwatch.operators.health import detail_rows
from roadwatch.operators.passages import passages_in_range

DRAW_BUCKETS = 64


def _plated(passages: DataFrame, start_date, end_date) -> DataFrame:
    return passages_in_range(passages, start_date, end_date).where(F.col("car_num").isNotNull())


def distinct_vehicle_hours(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Distinct (clock hour, plate) pairs in range; the hour comes from ``action_time``."""
    ts = F.col("action_time")
    return _plated(passages, start_date, end_date).select(
        time.utc_date(ts).alias("hour_date"), time.date_hour(ts).alias("date_hour"),
        "car_num").distinct()


DISTINCT_VEHICLE_HOURS_SQL = """
SELECT DISTINCT CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS hour_date,
       strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d_%H') AS date_hour, car_num
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
"""


def _with_hour(vehicle_hours: DataFrame) -> DataFrame:
    return vehicle_hours.withColumn("hour", F.substring("date_hour", 12, 2).cast("int"))


def hourly_vehicle_counts(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Exact distinct plates per (day, hour) present in range."""
    hours = _with_hour(distinct_vehicle_hours(passages, start_date, end_date))
    return hours.groupBy("hour_date", "hour").agg(F.count(F.lit(1)).alias("vehicle_count"))


HOURLY_VEHICLE_COUNTS_SQL = """
SELECT CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS hour_date,
       CAST(hour(action_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(DISTINCT car_num) AS vehicle_count
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
GROUP BY 1, 2
"""


def daily_vehicle_hours(hourly: DataFrame) -> DataFrame:
    """Per day: the sum of hourly distinct counts (a vehicle seen in k hours counts k times)."""
    return hourly.groupBy("hour_date").agg(
        F.sum("vehicle_count").cast("bigint").alias("day_count"),
        F.count(F.lit(1)).cast("int").alias("hours_with_data"))


DAILY_VEHICLE_HOURS_SQL = """
SELECT hour_date, CAST(sum(vehicle_count) AS BIGINT) AS day_count, CAST(count(*) AS INTEGER) AS hours_with_data
FROM ({hourly_vehicle_counts}) GROUP BY hour_date
"""


def sampling_quotas(hourly: DataFrame, n: int) -> DataFrame:
    """How many vehicles to draw from each hour for a sample of at most ``n``.

    ``per_day = n div days``; ``quota = min(vehicle_count, vehicle_count *
    per_day div day_count)`` in exact integer arithmetic. The hourly table has
    one row per hour of the range, so the day totals are joined back directly.
    """
    # The daily table has one row per day of the range, so counting its rows
    # over an unpartitioned window stays small.
    daily = daily_vehicle_hours(hourly)
    scale = daily.select("hour_date", "day_count",
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("days"))
    per_day = F.expr(f"CAST({int(n)} AS BIGINT) div days")
    quota = F.least(F.col("vehicle_count"),
                    F.expr("(vehicle_count * per_day) div day_count"))
    return (hourly.join(scale, "hour_date").withColumn("per_day", per_day)
            .select("hour_date", "hour", "vehicle_count", quota.cast("bigint").alias("quota")))


SAMPLING_QUOTAS_SQL = """
WITH h AS ({hourly_vehicle_counts}),
d AS (SELECT hour_date, sum(vehicle_count) AS day_count FROM h GROUP BY hour_date),
k AS (SELECT {n} // count(*) AS per_day FROM d)
SELECT h.hour_date, h.hour, h.vehicle_count,
       CAST(least(h.vehicle_count, (h.vehicle_count * k.per_day) // d.day_count) AS BIGINT) AS quota
FROM h JOIN d USING (hour_date), k
"""


def draw_key(seed: int) -> F.Column:
    """Lowercase hex MD5 of ``seed|date_hour|car_num``: the sampling order."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit("|"), F.col("date_hour"), F.lit("|"),
                          F.col("car_num")))


def stratified_vehicle_sample(passages: DataFrame, start_date, end_date, n: int,
                              seed: int = 42, buckets: int = DRAW_BUCKETS) -> DataFrame:
    """Exactly each hour's quota of distinct vehicles, drawn by MD5 order (ties by plate)."""
    hours = _with_hour(distinct_vehicle_hours(passages, start_date, end_date))
    quotas = sampling_quotas(
        hours.groupBy("hour_date", "hour").agg(F.count(F.lit(1)).alias("vehicle_count")), n)
    candidates = hours.join(bounded_broadcast(quotas.select("hour_date", "hour", "quota")),
                            ["hour_date", "hour"]).where(F.col("quota") > 0) \
        .withColumn("k", draw_key(seed))
    order = [F.col("k").asc(), F.col("car_num").asc()]
    by_bucket = Window.partitionBy("date_hour", F.pmod(F.xxhash64("car_num"), F.lit(buckets))) \
        .orderBy(*order)
    survivors = candidates.withColumn("r", F.row_number().over(by_bucket)) \
        .where(F.col("r") <= F.col("quota"))
    by_hour = Window.partitionBy("date_hour").orderBy(*order)
    return (survivors.withColumn("r", F.row_number().over(by_hour))
            .where(F.col("r") <= F.col("quota"))
            .select("car_num", "hour_date", "date_hour"))


STRATIFIED_VEHICLE_SAMPLE_SQL = """
WITH v AS ({distinct_vehicle_hours}),
q AS ({sampling_quotas}),
c AS (SELECT v.car_num, v.hour_date, v.date_hour, q.quota,
             row_number() OVER (PARTITION BY v.date_hour ORDER BY md5('{seed}|' || v.date_hour || '|' || v.car_num), v.car_num) AS r
      FROM v JOIN q ON q.hour_date = v.hour_date AND q.hour = CAST(substr(v.date_hour, 12, 2) AS INTEGER))
SELECT car_num, hour_date, date_hour FROM c WHERE r <= quota
"""


def sampled_passages(passages: DataFrame, sample: DataFrame, start_date, end_date) -> DataFrame:
    """All passages in range of the sampled plates, each passage once.

    A vehicle drawn in several hours is one plate in the semi join.
    """
    plates = sample.select("car_num").distinct()
    return _plated(passages, start_date, end_date).join(plates, "car_num", "left_semi")


def sampled_vehicle_details(passages: DataFrame, start_date, end_date, n: int, seed: int,
                            task_id: int) -> DataFrame:
    """Every passage in range of the sampled vehicles, each passage once, as detail rows."""
    sample = stratified_vehicle_sample(passages, start_date, end_date, n, seed)
    return detail_rows(sampled_passages(passages, sample, start_date, end_date), task_id)


SAMPLED_VEHICLE_DETAILS_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, date, monitor_id, camera_id, car_num, action_time, speed, road_id
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
  AND car_num IN (SELECT car_num FROM ({stratified_vehicle_sample}))
"""


def newest_first_tracks(rows: DataFrame, task_id: int) -> DataFrame:
    """One track per plate: monitors newest first (time, then passage id, descending).

    ``track_date`` is the filing date of the oldest passage.
    """
    ordered = F.sort_array(F.collect_list(F.struct("action_time", "passage_id", "monitor_id")),
                           asc=False)
    return rows.groupBy("car_num").agg(
        F.transform(ordered, lambda e: e["monitor_id"]).alias("track"),
        F.min_by("date", F.struct("action_time", "passage_id")).alias("track_date")).select(
        F.lit(task_id).cast("bigint").alias("task_id"), "car_num", "track_date", "track",
        F.size("track").alias("passage_count"))


def sampled_vehicle_tracks(passages: DataFrame, start_date, end_date, n: int, seed: int,
                           task_id: int) -> DataFrame:
    """One newest-first track of monitors per sampled vehicle across the range."""
    sample = stratified_vehicle_sample(passages, start_date, end_date, n, seed)
    return newest_first_tracks(sampled_passages(passages, sample, start_date, end_date), task_id)


SAMPLED_VEHICLE_TRACKS_SQL = """
WITH d AS (SELECT * FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
             AND car_num IN (SELECT car_num FROM ({stratified_vehicle_sample})))
SELECT CAST({task_id} AS BIGINT) AS task_id, car_num,
       arg_min(date, (action_time, passage_id)) AS track_date,
       list(monitor_id ORDER BY action_time DESC, passage_id DESC) AS track,
       CAST(count(*) AS INTEGER) AS passage_count
FROM d GROUP BY car_num
"""


def hourly_vehicle_counts_approx(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Per (day, hour): an HLL estimate of distinct plates, without the distinct shuffle."""
    ts = F.col("action_time")
    return _plated(passages, start_date, end_date).groupBy(
        time.utc_date(ts).alias("hour_date"), time.utc_hour(ts).alias("hour")).agg(
        approx_distinct(F.col("car_num")).alias("approx_vehicle_count"))


VEHICLE_HOURS = "date_hour string, car_num string, date date"


def filed_vehicle_hours(passages: DataFrame) -> DataFrame:
    """Distinct (clock hour, plate) pairs of each filing date; rows without a plate or a date drop."""
    kept = passages.where(F.col("car_num").isNotNull() & F.col("date").isNotNull())
    return kept.select(time.date_hour(F.col("action_time")).alias("date_hour"), "car_num", "date").distinct()


def lowest_draws(vehicle_hours: DataFrame, most: int, seed: int = 42) -> DataFrame:
    """The first ``most`` plates of each filing date and hour in the sampling order.

    Such samples merge exactly: the first k plates of several dates together are among the
    first k of each. Spark applies the rank bound before the shuffle as well as after it.
    """
    order = Window.partitionBy("date", "date_hour").orderBy(draw_key(seed), "car_num")
    return vehicle_hours.withColumn("r", F.row_number().over(order)).where(F.col("r") <= most).drop("r")


def merged_hourly_counts(vehicle_hours: DataFrame) -> DataFrame:
    """:func:`hourly_vehicle_counts` from stored pairs, which are unique within a filing date.

    An hour's pairs filed on its own day are counted as they are. Only those filed on another
    day, which are few, are compared: with each other, and with the pairs of the day itself.
    """
    on_time = F.coalesce(F.substring("date_hour", 1, 10) == F.col("date").cast("string"), F.lit(False))
    own, late = (vehicle_hours.where(c).select("date_hour", "car_num") for c in (on_time, ~on_time))
    late = late.distinct()
    count = lambda pairs, sign: pairs.groupBy("date_hour").agg((F.count(F.lit(1)) * sign).alias("n"))
    parts = count(own, 1).union(count(late, 1)).union(count(own.join(late, ["date_hour", "car_num"]), -1))
    hours = parts.groupBy("date_hour").agg(F.sum("n").alias("vehicle_count"))
    return _with_hour(hours).select(F.to_date(F.substring("date_hour", 1, 10)).alias("hour_date"), "hour", "vehicle_count")


def merged_vehicle_sample(vehicle_hours: DataFrame, draws: DataFrame, start_date, end_date, n: int, seed: int = 42) -> DataFrame:
    """:func:`stratified_vehicle_sample` from stored pairs and draws, which must hold ``n`` plates an hour or more."""
    pairs, drawn = (passages_in_range(stored, start_date, end_date) for stored in (vehicle_hours, draws))
    quotas = sampling_quotas(merged_hourly_counts(pairs), n).where(F.col("quota") > 0)
    candidates = (_with_hour(drawn.select("date_hour", "car_num").distinct())
                  .withColumn("hour_date", F.to_date(F.substring("date_hour", 1, 10)))
                  .join(bounded_broadcast(quotas.select("hour_date", "hour", "quota")), ["hour_date", "hour"]))
    by_hour = Window.partitionBy("date_hour").orderBy(draw_key(seed), "car_num")
    return (candidates.withColumn("r", F.row_number().over(by_hour)).where(F.col("r") <= F.col("quota"))
            .select("car_num", "hour_date", "date_hour"))
