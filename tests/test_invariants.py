"""Laws that hold on the stored tables whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows

from roadwatch.plans import reports


def test_each_hour_yields_exactly_its_quota(spark, sf001):
    sample = reports.stratified_vehicle_sample(spark, sf001)
    drawn = sample.groupBy("hour_date", F.substring("date_hour", 12, 2).cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("drawn"))
    quotas = reports.sampling_quotas(spark, sf001)
    rows = quotas.join(drawn, ["hour_date", "hour"], "left").collect()
    assert rows
    for r in rows:
        assert (r["drawn"] or 0) == r["quota"]
    assert sum(r["quota"] for r in rows) <= 1400


def test_route_counts_never_rise(spark, sf001):
    counts = [r["match_count"] for r in reports.route_conversion(spark, sf001).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)
    daily = reports.route_conversion_daily(spark, sf001).collect()
    by_day = {}
    for r in daily:
        by_day.setdefault(r["date"], {})[r["step"]] = r["match_count"]
    for steps in by_day.values():
        ordered = [steps[i] for i in sorted(steps)]
        assert ordered == sorted(ordered, reverse=True)


def test_camera_totals_add_up(spark, sf001):
    health = reports.monitor_health(spark, sf001)
    registered = reports.registry_summary(spark, sf001)
    joined = health.join(registered, "monitor_id").collect()
    assert joined
    for r in joined:
        assert r["normal_cameras"] + r["abnormal_cameras"] == r["camera_count"]


def test_salted_flow_equals_plain_flow(spark, sf001):
    assert spark_rows(reports.area_road_flow(spark, sf001)) == spark_rows(reports.salted_flow(spark, sf001))


def test_rollup_levels_have_equal_totals(spark, sf001):
    totals = {r["level"]: r["t"] for r in reports.monitor_flow_rollup(spark, sf001)
              .groupBy("level").agg(F.sum("car_count").alias("t")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {0, 1, 2, 3}
