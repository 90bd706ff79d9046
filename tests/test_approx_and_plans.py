"""Approximate reports stay within their error bounds; plans keep their shape.

The plan checks read ``explain`` output: filters reach the Parquet scan, no
Python evaluation or Cartesian product appears, per-group top-k is limited
before the shuffle.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadwatch.plans import reports
from roadwatch.sources import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_vehicles_per_monitor_approx_bounds(spark, sf001):
    got = reports.distinct_vehicles_per_monitor_approx(spark, sf001)
    exact = (reports.passages_in_range(spark, sf001).where(F.col("car_num").isNotNull())
             .groupBy("monitor_id").agg(F.count_distinct("car_num").alias("exact"),
                                        F.count(F.lit(1)).alias("rows")))
    for r in got.join(exact, "monitor_id").collect():
        assert r["car_count"] == r["rows"]
        if r["exact"] <= 100:
            assert r["approx_vehicles"] == r["exact"]
        else:
            assert abs(r["approx_vehicles"] - r["exact"]) <= 0.03 * r["exact"]


def test_hourly_vehicle_counts_approx_bounds(spark, sf001):
    got = reports.hourly_vehicle_counts_approx(spark, sf001)
    exact = reports.hourly_vehicle_counts(spark, sf001)
    joined = got.join(exact, ["hour_date", "hour"], "full").collect()
    assert joined
    for r in joined:
        assert r["approx_vehicle_count"] is not None and r["vehicle_count"] is not None
        if r["vehicle_count"] <= 100:
            assert r["approx_vehicle_count"] == r["vehicle_count"]
        else:
            assert abs(r["approx_vehicle_count"] - r["vehicle_count"]) <= 0.05 * r["vehicle_count"]


def test_speed_percentiles_within_rank_error(spark, sf001):
    got = {r["monitor_id"]: r for r in reports.monitor_speed_percentiles_approx(spark, sf001).collect()}
    speeds = {}
    for r in (reports.passages_in_range(spark, sf001).where(F.col("speed") >= 0)
              .select("monitor_id", "speed").collect()):
        speeds.setdefault(r["monitor_id"], []).append(r["speed"])
    assert set(got) == set(speeds)
    for monitor, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[monitor]["n_speeds"] == n
        for q, col in ((0.5, "p50_speed"), (0.85, "p85_speed")):
            target = math.ceil(q * n)
            value = got[monitor][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (monitor, col, value)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_stream_distinct_approx_bounds(spark, sf0001):
    from roadwatch.operators import feed as feed_ops
    from roadwatch.streaming import replays
    got = replays.stream_distinct_vehicles_approx(spark, sf0001)
    norm = feed_ops.normalize_feed_records(Tables(spark, sf0001).feed()).where(F.col("car_num").isNotNull())
    exact = norm.groupBy(F.window("action_time", "10 minutes").start.alias("window_start"), "monitor_id") \
        .agg(F.count_distinct("car_num").alias("exact"))
    rows = got.join(exact, ["window_start", "monitor_id"], "full").collect()
    for r in rows:
        assert r["exact"] is not None and r["approx_vehicles"] is not None
        if r["exact"] <= 100:
            assert r["approx_vehicles"] == r["exact"]


@pytest.mark.parametrize("name", ["passages_in_range", "monitor_flow", "area_top_roads",
                                  "fastest_passages", "vehicle_trips", "route_matches",
                                  "stratified_vehicle_sample", "monitor_health"])
def test_plans_stay_native(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_date_filter_reaches_the_scan(spark, sf001):
    df = reports.passages_in_range(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.composite_key_flow(spark, sf001))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "car_num" not in scan and "speed" not in scan


def test_fastest_passages_limit_before_shuffle(spark, sf001):
    df = reports.fastest_passages(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_date_partitions_are_pruned(spark, sf0001):
    from roadwatch.plans import jobs
    landed = jobs.dedupe_passages(spark, sf0001)
    path = landed.inputFiles()[0].rsplit("/date=", 1)[0]
    from roadwatch.operators.passages import passages_in_range
    from roadwatch.sources import read_passages
    df = passages_in_range(read_passages(spark, path), "2024-05-02", "2024-05-03")
    scan = [line for line in plan_text(df).splitlines() if "PartitionFilters" in line][0]
    assert "PartitionFilters: [isnotnull(date" in scan and "2024-05-02" in scan
    assert {r["date"].isoformat() for r in df.select("date").distinct().collect()} == \
        {"2024-05-02", "2024-05-03"}
