"""Ready-to-run reports over a folder of stored tables.

Each report takes ``(spark, tables_dir)`` and returns a DataFrame. Its
parameters (date range, top-n, sample size, route) come from a stored task:
the one named by ``task_id``, or by default the standing task of the matching
job type, so that a task that finishes later changes no report. Fixed
constants (ranks kept, window sizes, the sampling seed) are the keyword
defaults of the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import (
    areas,
    feed,
    flow,
    health,
    passages as rows,
    quality,
    reach,
    sampling,
    speed,
    tasks as task_ops,
    tracks,
    vehicles,
)
from roadwatch.operators.tasks import TaskParams
from roadwatch.sources import Tables

DEFAULT_SEED = 42


def _task(tables: Tables, task_type: str, task_id: int | None, *needed: str) -> TaskParams:
    """The parameters of the given stored task, or of the standing task of the type."""
    return task_ops.load_task_params(tables.tasks(), task_id or schemas.STANDING_TASKS[task_type]).require(*needed)


def _flow_task(tables: Tables, task_id: int | None = None) -> TaskParams:
    return _task(tables, schemas.TASK_TYPE_MONITOR_FLOW, task_id, "start_date", "end_date")


def _sample_task(tables: Tables, task_id: int | None = None) -> TaskParams:
    return _task(tables, schemas.TASK_TYPE_VEHICLE_SAMPLE, task_id, "start_date", "end_date",
                 "extract_num")


def _area_task(tables: Tables, task_id: int | None = None) -> TaskParams:
    return _task(tables, schemas.TASK_TYPE_AREA_TOP_ROADS, task_id, "start_date", "end_date")


def _route_task(tables: Tables, task_id: int | None = None) -> TaskParams:
    return _task(tables, schemas.TASK_TYPE_ROUTE_CONVERSION, task_id, "start_date", "end_date",
                 "road_flow")


# --- range filter and row-level reports -------------------------------------------------

def passages_in_range(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passages filed under a date in ``[start_date, end_date]``, both inclusive."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return rows.passages_in_range(t.passages(), p.start_date, p.end_date)


def speed_bands(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every passage in range labelled ``low``/``normal``/``medium``/``high`` (90 is normal)."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return rows.speed_bands(t.passages(), p.start_date, p.end_date)


def passage_time_keys(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Time keys with ``as_of`` set to the task's last day."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return rows.passage_time_keys(t.passages(), p.start_date, p.end_date, p.end_date)


# --- areas -----------------------------------------------------------------------------

def area_enriched(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passages in range with their area name: (area_id, area_name, road_id, monitor_id, car_num)."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return rows.area_enriched(t.passages(), t.areas(), p.start_date, p.end_date)


def area_road_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passages per (area_name, road_id) in range, with a sorted per-monitor breakdown."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.area_road_flow(t.passages(), t.areas(), p.start_date, p.end_date)


def area_road_flow_levels(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every area-road group of the range graded A/B/C/D by its passage count."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.area_road_flow_levels(t.passages(), t.areas(), p.start_date, p.end_date)


def area_top_roads(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The ``k`` busiest roads of each area by passages in range, ties included."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.area_top_roads(t.passages(), t.areas(), p.start_date, p.end_date)


def composite_key_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passages per ``area_id + sep + road_id`` as stored; a null part gives a null key."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.composite_key_flow(t.passages(), p.start_date, p.end_date)


def salted_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Area-road flow that stays balanced when one key carries a large share of rows."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.salted_flow(t.passages(), t.areas(), p.start_date, p.end_date)


def merge_value_counts(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Range totals folded from the per-day partial count maps."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    partials = areas.daily_area_road_counts(t.passages(), t.areas(), p.start_date, p.end_date)
    return areas.merge_value_counts(partials)


def unpack_monitor_infos(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """One row per (keys..., monitor_id) of a packed count record."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.unpack_monitor_infos(
        areas.area_road_flow(t.passages(), t.areas(), p.start_date, p.end_date))


def monitor_flow_rollup(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passage totals at four levels in one result."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.monitor_flow_rollup(t.passages(), t.areas(), p.start_date, p.end_date)


def area_daily_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per area name and filing date: passages, distinct plates and distinct monitors."""
    t = Tables(spark, tables_dir)
    p = _area_task(t, task_id)
    return areas.area_daily_flow(t.passages(), t.areas(), p.start_date, p.end_date)


# --- checkpoint flow and health ----------------------------------------------------------

def monitor_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor seen in range: area of its latest passage, sorted cameras, passages."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.monitor_flow(t.passages(), p.start_date, p.end_date)


def pack_monitor_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Export each monitor's flow summary as one ``key=value|...`` record."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.pack_monitor_flow(flow.monitor_flow(t.passages(), p.start_date, p.end_date))


def daily_monitor_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per filing date and monitor: passages and distinct non-null plates."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.daily_monitor_flow(t.passages(), p.start_date, p.end_date)


def hourly_monitor_flow(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor and clock hour (``yyyy-MM-dd_HH`` of ``action_time``): passages."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.hourly_monitor_flow(t.passages(), p.start_date, p.end_date)


def camera_counts_by_monitor(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor: a map from each camera seen to its passages, and the same as sorted text."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.camera_counts_by_monitor(t.passages(), p.start_date, p.end_date)


def distinct_vehicles_per_monitor_approx(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor: passages with a plate and an HLL estimate of distinct plates."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return flow.distinct_vehicles_per_monitor_approx(t.passages(), p.start_date, p.end_date)


def registry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered monitor: its distinct registered cameras, sorted, and how many."""
    return health.registry_summary(Tables(spark, tables_dir).monitor_cameras())


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry pairs listed more than once, with how many times."""
    return health.registry_duplicates(Tables(spark, tables_dir).monitor_cameras())


def registry_vs_observed(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Each registered monitor beside what was observed there in range."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.registry_vs_observed(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def missing_cameras(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Registered (monitor, camera) pairs with no passage in range (an anti join)."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.missing_cameras(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def monitor_health(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Each registered monitor as ``silent``, ``normal`` or ``degraded`` over the range."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.monitor_health(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def monitor_health_daily(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Health of every registered monitor on every day of the range (filing date)."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.monitor_health_daily(t.passages(), t.monitor_cameras(), p.start_date,
                                       p.end_date).drop("normal_cameras")


def network_health(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """One row: normal/abnormal monitor and camera totals and the fault list."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.network_health(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def top_monitors(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The ``top_n`` busiest monitors in range among those that are registered."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id).require("top_num")
    return health.top_monitors(t.passages(), t.monitor_cameras(), p.start_date, p.end_date, p.top_num)


def top_monitor_details(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every passage in range at the ``top_n`` busiest registered monitors."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id).require("top_num")
    return health.top_monitor_details(t.passages(), t.monitor_cameras(), p.start_date, p.end_date,
                                      p.top_num, p.task_id)


def unregistered_monitors(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Monitors that recorded passages in range but are absent from the registry."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.unregistered_monitors(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def camera_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every registered camera: its last passage time and total passages (whole table)."""
    t = Tables(spark, tables_dir)
    return health.camera_last_seen(t.passages(), t.monitor_cameras())


def network_health_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health summary of every stored monitor-flow task with a usable range, in one pass."""
    t = Tables(spark, tables_dir)
    decoded = task_ops.task_parameters(t.tasks()).where(
        (F.col("task_type") == schemas.TASK_TYPE_MONITOR_FLOW)
        & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    ranges = [(r["task_id"], r["start_date"], r["end_date"])
              for r in decoded.select("task_id", "start_date", "end_date").collect()]
    per_monitor = health.health_for_ranges(t.passages(), t.monitor_cameras(), ranges)
    summary = health.summarize_health(per_monitor, ["task_id"])
    # A task whose range holds no registered monitor still gets a row of zeros.
    ids = spark.createDataFrame([(r[0],) for r in ranges], "task_id bigint")
    return ids.join(summary, "task_id", "left").select(
        "task_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "normal_monitor_count", "normal_camera_count", "abnormal_monitor_count",
            "abnormal_camera_count")],
        F.coalesce(F.col("abnormal_monitor_camera_infos"), F.lit("")).alias(
            "abnormal_monitor_camera_infos"))


# --- speed ------------------------------------------------------------------------------

def speed_profile(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor seen in range: passages in each speed band."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.speed_profile(t.passages(), p.start_date, p.end_date)


def top_speeding_monitors(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The ``n`` monitors with the most fast traffic, ranked 1..n."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.top_speeding_monitors(t.passages(), p.start_date, p.end_date)


def speeding_monitor_passages(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every passage in range at the ``n`` top speeding monitors (broadcast semi join)."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.speeding_monitor_passages(t.passages(), p.start_date, p.end_date)


def fastest_passages(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The ``k`` fastest passages at each of the ``n`` top speeding monitors."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.fastest_passages(t.passages(), p.start_date, p.end_date, p.task_id)


def speed_outliers(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Passages far faster than usual for their monitor and hour of day."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.speed_outliers(t.passages(), p.start_date, p.end_date)


def monitor_speed_percentiles_approx(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Approximate median and 85th-percentile speed per monitor."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.monitor_speed_percentiles_approx(t.passages(), p.start_date, p.end_date)


def hourly_monitor_speed(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per monitor and hour of day: passages, valid speeds and their mean."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return speed.hourly_monitor_speed(t.passages(), p.start_date, p.end_date)


# --- sampling ---------------------------------------------------------------------------

def distinct_vehicle_hours(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Distinct (clock hour, plate) pairs in range; the hour comes from ``action_time``."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.distinct_vehicle_hours(t.passages(), p.start_date, p.end_date)


def hourly_vehicle_counts(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Exact distinct plates per (day, hour) present in range."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.hourly_vehicle_counts(t.passages(), p.start_date, p.end_date)


def daily_vehicle_hours(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per day: the sum of hourly distinct counts (a vehicle seen in k hours counts k times)."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.daily_vehicle_hours(
        sampling.hourly_vehicle_counts(t.passages(), p.start_date, p.end_date))


def sampling_quotas(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """How many vehicles to draw from each hour for a sample of at most ``n``."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.sampling_quotas(
        sampling.hourly_vehicle_counts(t.passages(), p.start_date, p.end_date), p.extract_num)


def stratified_vehicle_sample(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Exactly each hour's quota of distinct vehicles, drawn by MD5 order (ties by plate)."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.stratified_vehicle_sample(t.passages(), p.start_date, p.end_date,
                                              p.extract_num, DEFAULT_SEED)


def sampled_vehicle_details(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every passage in range of the sampled vehicles, each passage once, as detail rows."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.sampled_vehicle_details(t.passages(), p.start_date, p.end_date,
                                            p.extract_num, DEFAULT_SEED, p.task_id)


def sampled_vehicle_tracks(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """One newest-first track of monitors per sampled vehicle across the range."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.sampled_vehicle_tracks(t.passages(), p.start_date, p.end_date,
                                           p.extract_num, DEFAULT_SEED, p.task_id)


def hourly_vehicle_counts_approx(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per (day, hour): an HLL estimate of distinct plates, without the distinct shuffle."""
    t = Tables(spark, tables_dir)
    p = _sample_task(t, task_id)
    return sampling.hourly_vehicle_counts_approx(t.passages(), p.start_date, p.end_date)


# --- tracks and routes ------------------------------------------------------------------

def vehicle_tracks(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """One oldest-first track of monitor ids per plate; repeated monitors stay."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.vehicle_tracks(t.passages(), p.start_date, p.end_date)


def passage_gaps(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Every passage with the time since the same plate's previous passage."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.passage_gaps(t.passages(), p.start_date, p.end_date)


def route_matches(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per plate and step i: how often the route's first i monitors occur consecutively."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.route_matches(t.passages(), p.start_date, p.end_date, p.road_flow)


def route_conversion(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Share of traffic that continues from each step of the task's route to the next."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.route_conversion(t.passages(), p.start_date, p.end_date, p.road_flow)


def camera_outages(spark: SparkSession, tables_dir: str, task_id: int | None = None) -> DataFrame:
    """When each registered camera recorded nothing, from which day to which, for the repair list."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return health.camera_outages(t.passages(), t.monitor_cameras(), p.start_date, p.end_date)


def vehicle_day_tracks(spark: SparkSession, tables_dir: str, task_id: int | None = None) -> DataFrame:
    """One oldest-first track of monitor ids per plate and filing date."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return tracks.vehicle_day_tracks(t.passages(), p.start_date, p.end_date)


def reachable_monitors(spark: SparkSession, tables_dir: str, task_id: int | None = None, start: str = "000001") -> DataFrame:
    """How soon a vehicle that leaves one checkpoint can reach each other one."""
    t = Tables(spark, tables_dir)
    p = _flow_task(t, task_id)
    return reach.reachable_monitors(reach.fastest_links(t.passages(), p.start_date, p.end_date), start)


def route_conversion_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much traffic follows each stored route, step by step, over its task's own dates."""
    t = Tables(spark, tables_dir)
    return tracks.route_conversion_by_task(t.passages(), t.tasks())


def route_conversion_daily(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Route conversion per filing date: tracks are cut at day boundaries (the date column)."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.route_conversion_daily(t.passages(), p.start_date, p.end_date, p.road_flow)


def monitor_transitions(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Origin-destination counts between consecutive monitors of all tracks."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.monitor_transitions(t.passages(), p.start_date, p.end_date)


def monitor_travel_times(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Travel time statistics between different consecutive monitors passed within the gap."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.monitor_travel_times(t.passages(), p.start_date, p.end_date)


def vehicle_trips(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Split each plate's passages into trips at gaps longer than ``max_gap_seconds``."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.vehicle_trips(t.passages(), p.start_date, p.end_date)


def follow_car_pairs(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Vehicles that repeatedly pass checkpoints right behind the same other vehicle."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.follow_car_pairs(t.passages(), p.start_date, p.end_date)


def vehicle_daily_summary(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Per plate and filing date: passages, distinct monitors, first/last sighting, top speed."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return flow.vehicle_daily_summary(t.passages(), p.start_date, p.end_date)


def frequent_vehicles(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The ``n`` plates with the most passages in range (ties by plate), ranked 1..n."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return flow.frequent_vehicles(t.passages(), p.start_date, p.end_date)


def cloned_plates(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """Plates photographed at two different monitors almost at once: two vehicles may carry them."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return vehicles.cloned_plates(t.passages(), p.start_date, p.end_date)


def area_trip_matrix(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """How many trips lead from each area to each other area, by hour of departure."""
    t = Tables(spark, tables_dir)
    p = _route_task(t, task_id)
    return tracks.area_trip_matrix(t.passages(), p.start_date, p.end_date)


# --- tables as a whole ------------------------------------------------------------------

def passage_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing date: counts of the data quality problems found (repeats included)."""
    return quality.passage_quality_report(Tables(spark, tables_dir).passages())


def late_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under another date than their UTC recording date, with the offset in days."""
    return quality.late_passages(Tables(spark, tables_dir).passages())


def task_lookup(spark: SparkSession, tables_dir: str,
        task_id: int | None = None) -> DataFrame:
    """The stored row of the latest finished monitor-flow task."""
    t = Tables(spark, tables_dir)
    return task_ops.task_lookup(t.tasks(), _flow_task(t, task_id).task_id)


def task_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task with its JSON parameters decoded into typed columns."""
    return task_ops.task_parameters(Tables(spark, tables_dir).tasks())


def watchlist_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watch-listed plates, trimmed; empty lines dropped; case kept."""
    return task_ops.watchlist_plates(Tables(spark, tables_dir).watch_plates())


def watchlist_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed plate, how often it was photographed and where it was last seen."""
    t = Tables(spark, tables_dir)
    return vehicles.watchlist_sightings(t.passages(), t.watch_plates())


def normalize_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed rows as typed passages; replays and retries stay."""
    return feed.normalize_feed_records(Tables(spark, tables_dir).feed())


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows, unchanged, with the first failing reason."""
    return feed.feed_rejects(Tables(spark, tables_dir).feed())
