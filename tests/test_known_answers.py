"""Reports over the small hand-made set of passages, against answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from roadwatch.operators import areas, health, passages as rows, quality
from test_fixture import END, START, area_dim, passages, registry  # fixtures among them

FIRST, SECOND = START, END
RANGE = (START, END)
A, B, C = "京A00001", "沪B00002", "鲁C00003"


def at(day: str, time: str) -> str:
    return f"{day}T{time}"

REGISTRY_REPORTS = {
    "camera_last_seen": (lambda p, r: health.camera_last_seen(p, r), [
        ("0001", "00001", at(SECOND, "07:00:00"), 3), ("0001", "00002", at(FIRST, "08:00:15"), 1),
        ("0002", "00003", at(SECOND, "07:20:00"), 3), ("0002", "00004", None, 0), ("0003", "00005", at(FIRST, "09:00:00"), 1),
        ("0003", "00006", None, 0), ("0004", "00008", at("2024-03-03", "00:00:00"), 1)]),
    "monitor_health_daily": (lambda p, r: health.monitor_health_daily(p, r, *RANGE).drop("normal_cameras"), [
        (FIRST, "0001", "normal", 0, (), 3), (FIRST, "0002", "degraded", 1, ("00004",), 2),
        (FIRST, "0003", "degraded", 1, ("00006",), 2), (FIRST, "0004", "silent", 1, ("00008",), 0),
        (SECOND, "0001", "degraded", 1, ("00002",), 1), (SECOND, "0002", "degraded", 1, ("00004",), 1),
        (SECOND, "0003", "silent", 2, ("00005", "00006"), 0), (SECOND, "0004", "silent", 1, ("00008",), 0)]),
    "registry_vs_observed": (lambda p, r: health.registry_vs_observed(p, r, *RANGE), [
        ("0001", ("00001", "00002"), ("00001", "00002"), 4), ("0002", ("00003", "00004"), ("00003",), 3),
        ("0003", ("00005", "00006"), ("00005", "00007"), 2), ("0004", ("00008",), None, None)]),
    "missing_cameras": (lambda p, r: health.missing_cameras(p, r, *RANGE), [("0002", "00004"), ("0003", "00006"), ("0004", "00008")]),
    "camera_outages": (lambda p, r: health.camera_outages(p, r, START, "2024-03-03"), [
        ("0001", "00001", "2024-03-03", "2024-03-03", 1, True), ("0001", "00002", "2024-03-02", "2024-03-03", 2, True),
        ("0002", "00003", "2024-03-03", "2024-03-03", 1, True), ("0002", "00004", "2024-03-01", "2024-03-03", 3, True),
        ("0003", "00005", "2024-03-02", "2024-03-03", 2, True), ("0003", "00006", "2024-03-01", "2024-03-03", 3, True),
        ("0004", "00008", "2024-03-01", "2024-03-02", 2, False)]),
    "no camera_outages": (lambda p, r: health.camera_outages(p, r, END, START), []),
    "unregistered_monitors": (lambda p, r: health.unregistered_monitors(p, r, *RANGE), [
        ("0009", ("00009",), 1, at(FIRST, "09:30:00"), at(FIRST, "09:30:00"))]),
    "registry_duplicates": (lambda p, r: health.registry_duplicates(r.union(r.where("camera_id = '00004'"))), [("0002", "00004", 2)]),
}


@pytest.mark.parametrize("name", REGISTRY_REPORTS)
def test_registry_report(passages, registry, name):
    report, expected = REGISTRY_REPORTS[name]
    assert sorted(spark_rows(report(passages, registry))) == expected


def test_area_reports(passages, area_dim):
    enriched = spark_rows(rows.area_enriched(passages, area_dim, *RANGE))
    assert len(enriched) == 9 and enriched.count(("00", "North", "1", "0001", A)) == 1
    assert [r for r in enriched if r[1] == "South"] == [("01", "South", "5", "0001", A), ("01", "South", "5", "0009", B)]
    assert spark_rows(areas.area_daily_flow(passages, area_dim, *RANGE)) == [
        ("North", FIRST, 7, 3, 3), ("South", FIRST, 1, 1, 1), ("South", SECOND, 1, 1, 1)]


def test_quality_reports(passages):
    # Made up for this test: passage 5 filed a day late and without plate and speed, passage 1 twice, passage 6 with a negative speed.
    late = F.col("passage_id") == 5
    broken = passages.where("date = '2024-03-01'").select(
        "passage_id", F.when(late, F.date_add("date", 1)).otherwise(F.col("date")).alias("date"), "monitor_id", "camera_id",
        F.when(~late, F.col("car_num")).alias("car_num"), "action_time",
        F.when(F.col("passage_id") == 6, -1).when(~late, F.col("speed")).alias("speed"), "road_id", "area_id")
    broken = broken.union(broken.where("passage_id = 1"))
    assert spark_rows(quality.passage_quality_report(broken)) == [(FIRST, 8, 1, 0, 0, 1, 0, 0, 0), (SECOND, 1, 0, 1, 1, 0, 0, 0, 1)]
    assert spark_rows(quality.late_passages(broken)) == [(5, SECOND, at(FIRST, "08:12:00"), "0002", 1)]
