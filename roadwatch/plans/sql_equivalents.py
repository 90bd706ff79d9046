"""Plain-SQL statements of what the reports return, for cross-checking.

The statements are written for DuckDB over the stored tables registered as
views under their table names. They restate each report's result
independently of the Spark plan; tests run both and compare. They are not
used to compute anything in the library.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from roadwatch.operators import areas, feed, flow, health, passages, quality, sampling, speed, tasks, tracks, vehicles
from roadwatch.streaming import live, system


@dataclass(frozen=True)
class ReportParams:
    """The parameters the reports run with (those of the stored tasks)."""

    start: str
    end: str
    top_n: int
    flow_task_id: int
    extract_n: int
    sample_task_id: int
    route: list[str] = field(default_factory=list)
    area_task_id: int | None = None
    route_task_id: int | None = None
    seed: int = 42
    speeding_n: int = 5
    fastest_k: int = 10
    top_roads_k: int = 3
    frequent_n: int = 100


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def report_sql(p: ReportParams) -> dict[str, str]:
    """Report name to SQL text, rendered with ``p``."""
    rng = {"start": p.start, "end": p.end}
    flow_sql = areas.AREA_ROAD_FLOW_SQL.format(**rng)
    levels_sql = areas.AREA_ROAD_FLOW_LEVELS_SQL.format(area_road_flow=flow_sql)
    monitor_flow_sql = flow.MONITOR_FLOW_SQL.format(**rng)
    monitor_health_sql = health.MONITOR_HEALTH_SQL.format(**rng)
    top_monitors_sql = health.TOP_MONITORS_SQL.format(**rng, top_n=p.top_n)
    speed_profile_sql = speed.SPEED_PROFILE_SQL.format(**rng)
    top_speeding_sql = speed.TOP_SPEEDING_MONITORS_SQL.format(speed_profile=speed_profile_sql,
                                                              n=p.speeding_n)
    hourly_sql = sampling.HOURLY_VEHICLE_COUNTS_SQL.format(**rng)
    vehicle_hours_sql = sampling.DISTINCT_VEHICLE_HOURS_SQL.format(**rng)
    quotas_sql = sampling.SAMPLING_QUOTAS_SQL.format(hourly_vehicle_counts=hourly_sql, n=p.extract_n)
    sample_sql = sampling.STRATIFIED_VEHICLE_SAMPLE_SQL.format(
        distinct_vehicle_hours=vehicle_hours_sql, sampling_quotas=quotas_sql, seed=p.seed)
    out = {
        "passages_in_range": passages.PASSAGES_IN_RANGE_SQL.format(**rng),
        "area_enriched": passages.AREA_ENRICHED_SQL.format(**rng),
        "speed_bands": passages.SPEED_BANDS_SQL.format(**rng),
        "passage_time_keys": passages.PASSAGE_TIME_KEYS_SQL.format(**rng, as_of=p.end),
        "area_road_flow": flow_sql,
        "salted_flow": flow_sql,
        "merge_value_counts": flow_sql,
        "area_road_flow_levels": levels_sql,
        "area_top_roads": areas.AREA_TOP_ROADS_SQL.format(area_road_flow_levels=levels_sql,
                                                          k=p.top_roads_k),
        "composite_key_flow": areas.COMPOSITE_KEY_FLOW_SQL.format(**rng),
        "unpack_monitor_infos": areas.UNPACK_MONITOR_INFOS_SQL.format(**rng),
        "monitor_flow_rollup": areas.MONITOR_FLOW_ROLLUP_SQL.format(**rng),
        "area_daily_flow": areas.AREA_DAILY_FLOW_SQL.format(**rng),
        "monitor_flow": monitor_flow_sql,
        "pack_monitor_flow": flow.PACK_MONITOR_FLOW_SQL.format(monitor_flow=monitor_flow_sql),
        "daily_monitor_flow": flow.DAILY_MONITOR_FLOW_SQL.format(**rng),
        "hourly_monitor_flow": flow.HOURLY_MONITOR_FLOW_SQL.format(**rng),
        "camera_counts_by_monitor": flow.CAMERA_COUNTS_TEXT_SQL.format(**rng),
        "vehicle_daily_summary": flow.VEHICLE_DAILY_SUMMARY_SQL.format(**rng),
        "frequent_vehicles": flow.FREQUENT_VEHICLES_SQL.format(**rng, n=p.frequent_n),
        "registry_summary": health.REGISTRY_SUMMARY_SQL,
        "registry_duplicates": health.REGISTRY_DUPLICATES_SQL,
        "registry_vs_observed": health.REGISTRY_VS_OBSERVED_SQL.format(**rng),
        "missing_cameras": health.MISSING_CAMERAS_SQL.format(**rng),
        "monitor_health": monitor_health_sql,
        "network_health": health.NETWORK_HEALTH_SQL.format(monitor_health=monitor_health_sql),
        "monitor_health_daily": health.MONITOR_HEALTH_DAILY_SQL.format(**rng),
        "top_monitors": top_monitors_sql,
        "top_monitor_details": health.TOP_MONITOR_DETAILS_SQL.format(
            **rng, task_id=p.flow_task_id, top_monitors=top_monitors_sql),
        "unregistered_monitors": health.UNREGISTERED_MONITORS_SQL.format(**rng),
        "camera_last_seen": health.CAMERA_LAST_SEEN_SQL,
        "speed_profile": speed_profile_sql,
        "top_speeding_monitors": top_speeding_sql,
        "speeding_monitor_passages": speed.SPEEDING_MONITOR_PASSAGES_SQL.format(
            **rng, top_speeding_monitors=top_speeding_sql),
        "fastest_passages": speed.FASTEST_PASSAGES_SQL.format(
            **rng, task_id=p.flow_task_id, k=p.fastest_k, top_speeding_monitors=top_speeding_sql),
        "hourly_monitor_speed": speed.HOURLY_MONITOR_SPEED_SQL.format(**rng),
        "speed_outliers": speed.SPEED_OUTLIERS_SQL.format(**rng),
        "distinct_vehicle_hours": vehicle_hours_sql,
        "hourly_vehicle_counts": hourly_sql,
        "daily_vehicle_hours": sampling.DAILY_VEHICLE_HOURS_SQL.format(hourly_vehicle_counts=hourly_sql),
        "sampling_quotas": quotas_sql,
        "stratified_vehicle_sample": sample_sql,
        "stored_sample_job": sample_sql,
        "sampled_vehicle_details": sampling.SAMPLED_VEHICLE_DETAILS_SQL.format(
            **rng, task_id=p.sample_task_id, stratified_vehicle_sample=sample_sql),
        "sampled_vehicle_tracks": sampling.SAMPLED_VEHICLE_TRACKS_SQL.format(
            **rng, task_id=p.sample_task_id, stratified_vehicle_sample=sample_sql),
        "vehicle_tracks": tracks.VEHICLE_TRACKS_SQL.format(**rng),
        "vehicle_day_tracks": tracks.VEHICLE_DAY_TRACKS_SQL.format(**rng),
        "camera_outages": health.CAMERA_OUTAGES_SQL.format(**rng),
        "passage_gaps": tracks.PASSAGE_GAPS_SQL.format(**rng),
        "track_store_job": tracks.PASSAGE_GAPS_SQL.format(**rng),
        "monitor_transitions": tracks.MONITOR_TRANSITIONS_SQL.format(**rng),
        "monitor_travel_times": tracks.MONITOR_TRAVEL_TIMES_SQL.format(**rng),
        "vehicle_trips": tracks.VEHICLE_TRIPS_SQL.format(**rng),
        "area_trip_matrix": tracks.AREA_TRIP_MATRIX_SQL.format(**rng),
        "cloned_plates": vehicles.CLONED_PLATES_SQL.format(**rng, seconds=vehicles.CLONE_SECONDS),
        "watchlist_sightings": vehicles.WATCHLIST_SIGHTINGS_SQL.format(watchlist_plates=tasks.WATCHLIST_PLATES_SQL),
        "vehicle_history_job": vehicles.VEHICLE_HISTORY_SQL,
        "passage_quality_report": quality.PASSAGE_QUALITY_REPORT_SQL,
        "late_passages": quality.LATE_PASSAGES_SQL,
        "watchlist_plates": tasks.WATCHLIST_PLATES_SQL,
        "task_lookup": tasks.TASK_LOOKUP_SQL.format(task_id=p.flow_task_id),
        "task_parameters": tasks.TASK_PARAMETERS_SQL,
        "network_health_by_task": health.NETWORK_HEALTH_BY_TASK_SQL.format(
            task_parameters=tasks.TASK_PARAMETERS_SQL),
    }
    classified = feed.CLASSIFIED_FEED_SQL.format()
    normalized = feed.NORMALIZE_FEED_RECORDS_SQL.format(classified=classified)
    windows = live.CONGESTION_WINDOWS_SQL.format(classified=classified)
    alerts = live.WATCHLIST_ALERTS_SQL.format(classified=classified)
    out.update({
        "normalize_feed_records": normalized,
        "stream_parse_passages": normalized,
        "feed_rejects": feed.FEED_REJECTS_SQL.format(classified=classified),
        "feed_ingest_job": feed.LANDED_FEED_SQL.format(classified=classified),
        "stream_congestion": windows,
        "live_speed_windows_job": windows,
        "live_congestion_job": live.CONGESTIONS_SQL.format(windows=windows),
        "live_pursuit_job": live.PURSUITS_SQL.format(alerts=alerts),
        "stream_monitor_minute_counts": live.MINUTE_COUNTS_SQL.format(classified=classified),
        "stream_reject_counts": live.REJECT_COUNTS_SQL.format(classified=classified),
        "stream_feed_dedup": live.FEED_DEDUP_SQL,
        "stream_watchlist": alerts,
        "live_watchlist_job": alerts,
        "live_roads_job": system.FEED_ACCOUNTS_SQL.format(classified=classified, watchlist_plates=tasks.WATCHLIST_PLATES_SQL),
        "dedupe_passages": quality.DEDUPE_PASSAGES_SQL,
        "checkpoint_flow_job": f"SELECT CAST({p.flow_task_id} AS BIGINT) AS task_id, * FROM ("
                               + out["network_health"] + ")",
        "vehicle_sampling_job": f"SELECT CAST({p.sample_task_id} AS BIGINT) AS task_id, car_num, hour_date, "
                                "date_hour FROM (" + out["stratified_vehicle_sample"] + ")",
    })
    if len(p.route) == 5:
        route_vals = {f"r{i}": _quoted(m) for i, m in enumerate(p.route)}
        prefixes = {f"p{i}": _quoted(",".join(p.route[:i])) for i in range(1, 6)}
        matches = tracks.ROUTE_MATCHES_SQL.format(**rng, **route_vals, **prefixes)
        out["route_matches"] = matches
        out["route_conversion"] = tracks.ROUTE_CONVERSION_SQL.format(route_matches=matches, **prefixes)
        out["route_conversion_daily"] = tracks.ROUTE_CONVERSION_DAILY_SQL.format(
            **rng, **route_vals, **prefixes)
        if p.route_task_id is not None:
            out["route_conversion_job"] = (f"SELECT CAST({p.route_task_id} AS BIGINT) AS task_id, * FROM ("
                                           + out["route_conversion"] + ")")
    if p.area_task_id is not None:
        out["area_ranking_job"] = (f"SELECT CAST({p.area_task_id} AS BIGINT) AS task_id, * FROM ("
                                   + out["area_top_roads"] + ")")
    return out
