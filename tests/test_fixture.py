"""Operators on a small hand-made set of passages with known answers.

All plates, ids and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.operators import areas, health, passages as rows, sampling, tracks
from roadwatch.streaming import live

PASSAGES = [
    (1, "2024-03-01", "0001", "00001", "京A00001", "2024-03-01 08:00:05", 50, "1", "00"),
    (2, "2024-03-01", "0001", "00002", "沪B00002", "2024-03-01 08:00:15", 61, "1", "00"),
    (3, "2024-03-01", "0001", "00001", "鲁C00003", "2024-03-01 08:01:00", 20, "1", "00"),
    (4, "2024-03-01", "0002", "00003", "京A00001", "2024-03-01 08:10:00", 90, "1", "00"),
    (5, "2024-03-01", "0002", "00003", "沪B00002", "2024-03-01 08:12:00", 91, "2", "00"),
    (6, "2024-03-01", "0003", "00005", "京A00001", "2024-03-01 09:00:00", 120, "3", "00"),
    (7, "2024-03-01", "0003", "00007", "鲁C00003", "2024-03-01 09:05:00", 119, "4", "00"),
    (8, "2024-03-01", "0009", "00009", "沪B00002", "2024-03-01 09:30:00", 200, "5", "01"),
    (9, "2024-03-02", "0001", "00001", "京A00001", "2024-03-02 07:00:00", 60, "5", "01"),
    (10, "2024-03-02", "0002", "00003", "京A00001", "2024-03-02 07:20:00", 59, "6", "07"),
    (11, "2024-03-03", "0004", "00008", "鲁C00003", "2024-03-03 00:00:00", 80, "1", "00"),
]
REGISTRY = [("0001", "00001"), ("0001", "00002"), ("0002", "00003"), ("0002", "00004"),
            ("0003", "00005"), ("0003", "00006"), ("0004", "00008")]
AREAS = [("00", "North"), ("01", "South")]
START, END = "2024-03-01", "2024-03-02"


@pytest.fixture(scope="module")
def passages(spark):
    typed = [(r[0], dt.date.fromisoformat(r[1]), r[2], r[3], r[4],
              dt.datetime.fromisoformat(r[5]).replace(tzinfo=dt.timezone.utc), r[6], r[7], r[8])
             for r in PASSAGES]
    return spark.createDataFrame(typed, schemas.PASSAGES)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(REGISTRY, schemas.MONITOR_CAMERAS)


@pytest.fixture(scope="module")
def area_dim(spark):
    return spark.createDataFrame(AREAS, schemas.AREAS)


def ids(df):
    return sorted(r["passage_id"] for r in df.collect())


def test_range_filter_uses_filing_date(passages):
    assert ids(rows.passages_in_range(passages, START, END)) == list(range(1, 11))
    assert rows.passages_in_range(passages, END, START).count() == 0


def test_monitor_health_compares_camera_sets(passages, registry):
    got = {r["monitor_id"]: (r["status"], r["normal_cameras"], r["abnormal_cameras"],
                             list(r["missing_camera_ids"]), r["car_count"])
           for r in health.monitor_health(passages, registry, START, END).collect()}
    assert got == {
        "0001": ("normal", 2, 0, [], 4),
        "0002": ("degraded", 1, 1, ["00004"], 3),
        "0003": ("degraded", 1, 1, ["00006"], 2),
        "0004": ("silent", 0, 1, ["00008"], 0),
    }
    for status, normal, abnormal, _, _ in got.values():
        assert normal + abnormal in (1, 2)


def test_network_health(passages, registry):
    r = health.network_health(passages, registry, START, END).collect()
    assert len(r) == 1
    assert tuple(r[0]) == (1, 4, 3, 3, "0002:00004-0003:00006-0004:00008")


def test_network_health_with_empty_range_marks_all_silent(passages, registry):
    r = health.network_health(passages, registry, END, START).collect()[0]
    assert (r["normal_monitor_count"], r["abnormal_monitor_count"], r["abnormal_camera_count"]) == (0, 4, 7)


def test_top_monitors_and_details(passages, registry):
    top = [tuple(r) for r in health.top_monitors(passages, registry, START, END, 2).collect()]
    assert top == [("0001", 4), ("0002", 3)]
    details = health.top_monitor_details(passages, registry, START, END, 2, 77)
    assert details.count() == 7
    assert details.columns == schemas.DETAIL_COLUMNS
    assert {r["task_id"] for r in details.collect()} == {77}


def test_area_top_roads_keep_ties(passages, area_dim):
    got = sorted((r["area_name"], r["road_id"], r["car_count"], r["monitor_infos"], r["road_rank"])
                 for r in areas.area_top_roads(passages, area_dim, START, END).collect())
    assert got == [("North", "1", 4, "0001=3|0002=1", 1), ("North", "2", 1, "0002=1", 2),
                   ("North", "3", 1, "0003=1", 2), ("North", "4", 1, "0003=1", 2),
                   ("South", "5", 2, "0001=1|0009=1", 1)]


@pytest.mark.parametrize("salts", [1, 3, 16, 1000])
def test_salted_flow_equals_plain_flow(passages, area_dim, salts):
    plain = sorted(tuple(r) for r in areas.area_road_flow(passages, area_dim, START, END).collect())
    salted = sorted(tuple(r) for r in areas.salted_flow(passages, area_dim, START, END, salts).collect())
    assert salted == plain


def test_flow_levels_at_threshold_edges(spark):
    counts = spark.createDataFrame([(n,) for n in (150, 151, 160, 161, 170, 171)], "car_count bigint")
    got = [r["flow_level"] for r in areas.with_flow_level(counts).orderBy("car_count").collect()]
    assert got == ["D LEVEL", "C LEVEL", "C LEVEL", "B LEVEL", "B LEVEL", "A LEVEL"]


def test_sampling_quotas_and_sample(passages):
    hourly = sampling.hourly_vehicle_counts(passages, START, END)
    quotas = sorted((str(r["hour_date"]), r["hour"], r["vehicle_count"], r["quota"])
                    for r in sampling.sampling_quotas(hourly, 6).collect())
    assert quotas == [("2024-03-01", 8, 3, 1), ("2024-03-01", 9, 3, 1), ("2024-03-02", 7, 1, 1)]
    sample = sampling.stratified_vehicle_sample(passages, START, END, 6, seed=42)
    assert sample.groupBy("date_hour").count().where("count <> 1").count() == 0
    again = sampling.stratified_vehicle_sample(passages.repartition(5), START, END, 6, seed=42)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_sample_with_empty_range_is_empty(passages):
    assert sampling.stratified_vehicle_sample(passages, END, START, 6).count() == 0


def test_sampled_details_emit_each_passage_once(passages):
    details = sampling.sampled_vehicle_details(passages, START, END, 6, 42, task_id=9)
    plates = {r["car_num"] for r in sampling.stratified_vehicle_sample(passages, START, END, 6, 42).collect()}
    expected = [r for r in PASSAGES[:10] if r[4] in plates]
    assert details.count() == len(expected)


def test_vehicle_tracks_oldest_first(passages):
    got = {r["car_num"]: list(r["track"]) for r in tracks.vehicle_tracks(passages, START, END).collect()}
    assert got == {"京A00001": ["0001", "0002", "0003", "0001", "0002"],
                   "沪B00002": ["0001", "0002", "0009"], "鲁C00003": ["0001", "0003"]}


def test_newest_first_tracks(passages):
    got = sampling.newest_first_tracks(rows.passages_in_range(passages, START, END), 3)
    r = {x["car_num"]: x for x in got.collect()}["京A00001"]
    assert list(r["track"]) == ["0002", "0001", "0003", "0002", "0001"]
    assert r["track_date"] == dt.date(2024, 3, 1)


def test_route_conversion(passages):
    got = [(r["step"], r["route_prefix"], r["match_count"],
            None if r["conversion_rate"] is None else round(r["conversion_rate"], 4))
           for r in tracks.route_conversion(passages, START, END, ["0001", "0002", "0003"])
           .orderBy("step").collect()]
    assert got == [(1, "0001", 4, None), (2, "0001,0002", 3, 0.75), (3, "0001,0002,0003", 1, 0.3333)]


def test_route_matches_count_overlaps(spark):
    base = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)
    data = [(i, dt.date(2024, 3, 1), "0001", "00001", "京A00001", base + dt.timedelta(minutes=i), 50, "1", "00")
            for i in range(3)]
    df = spark.createDataFrame(data, schemas.PASSAGES)
    got = sorted((r["step"], r["match_count"]) for r in
                 tracks.route_matches(df, START, END, ["0001", "0001"]).collect())
    assert got == [(1, 3), (2, 2)]


def test_route_without_matches_still_lists_steps(passages):
    got = tracks.route_conversion(passages, START, END, ["9999", "0001"]).orderBy("step").collect()
    assert [(r["step"], r["match_count"], r["conversion_rate"]) for r in got] == [(1, 0, None), (2, 0, None)]


def test_sliding_windows_on_three_passages(passages):
    first3 = passages.where(F.col("passage_id") <= 3)
    got = sorted((r["window_start"].strftime("%H:%M:%S"), r["speed_sum"], r["car_count"], r["avg_speed"])
                 for r in live.congestion_windows(first3).collect())
    assert len(got) == 12
    assert got[0] == ("07:59:10", 50, 1, 50)
    assert got[1:6] == [(t, 111, 2, 55) for t in ("07:59:20", "07:59:30", "07:59:40", "07:59:50", "08:00:00")]
    assert got[6] == ("08:00:10", 81, 2, 40)
    assert got[7:] == [(t, 20, 1, 20) for t in ("08:00:20", "08:00:30", "08:00:40", "08:00:50", "08:01:00")]


def test_passage_gaps_and_trips(passages):
    gaps = {r["passage_id"]: r["gap_seconds"] for r in tracks.passage_gaps(passages, START, END).collect()}
    assert gaps[1] is None and gaps[4] == 595 and gaps[9] == (dt.datetime(2024, 3, 2, 7) - dt.datetime(2024, 3, 1, 9)).total_seconds()
    trips = sorted((r["car_num"], r["trip_no"], r["passage_count"], list(r["monitors"]))
                   for r in tracks.vehicle_trips(passages, START, END).collect())
    assert trips[0] == ("京A00001", 1, 2, ["0001", "0002"])
    assert trips[1] == ("京A00001", 2, 1, ["0003"])
    assert trips[2] == ("京A00001", 3, 2, ["0001", "0002"])


def test_merge_value_counts_rules(spark):
    partial = spark.createDataFrame(
        [("N", "1", "0001=3|0002=1"), ("N", "1", "0002|0003=2||"), ("N", "1", None),
         ("N", "1", "0004=x")], "area_name string, road_id string, monitor_infos string")
    got = areas.merge_value_counts(partial).collect()[0]
    assert (got["car_count"], got["monitor_infos"]) == (7, "0001=3|0002=2|0003=2")


def test_unpack_first_well_formed_pair_wins(spark):
    packed = spark.createDataFrame(
        [("N", "1", "a=1|a=2|b|c=x|d=4|b=5")], "area_name string, road_id string, monitor_infos string")
    got = sorted((r["monitor_id"], r["car_count"]) for r in areas.unpack_monitor_infos(packed).collect())
    assert got == [("a", 1), ("b", 5), ("d", 4)]


def test_results_survive_repartition(passages, registry):
    a = sorted(map(tuple, health.monitor_health(passages, registry, START, END).collect()))
    b = sorted(map(tuple, health.monitor_health(passages.repartition(7), registry.repartition(3),
                                                START, END).collect()))
    assert a == b
