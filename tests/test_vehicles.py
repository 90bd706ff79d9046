"""Cloned plates, listed plates, area trips and stored histories, with hand-made answers.

All plates, ids and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roadwatch import schemas
from roadwatch.operators import tracks, vehicles
from roadwatch.plans import history

DAY, NEXT = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def at(clock: str, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(clock), dt.timezone.utc)


def passage(number, plate, monitor, clock, area="3", day=DAY):
    return number, day, monitor, f"camera-{monitor}", plate, at(clock, day), 50, "1", area


ROWS = [
    passage(1, "A", "m1", "08:59:45"), passage(2, "A", "m2", "09:00:15"), passage(2, "A", "m2", "09:00:15"),
    passage(3, "A", "m2", "09:00:46", "12"),
    passage(4, "B", "m1", "10:00:00"), passage(5, "B", "m2", "10:00:31", None),
    passage(6, "C", "m1", "11:00:00"), passage(7, "C", "m1", "11:00:10"),
    passage(8, None, "m1", "12:00:00"), passage(9, None, "m2", "12:00:00"),
    passage(10, "A", "m3", "09:00:00", day=NEXT),
]


@pytest.fixture(scope="module")
def passages(spark):
    return spark.createDataFrame(ROWS, schemas.PASSAGES)


def instants(row, *names):
    return [row[n].astimezone(dt.timezone.utc) for n in names]


def test_cloned_plates_across_a_bucket_edge(passages):
    (row,) = vehicles.cloned_plates(passages, DAY, NEXT).collect()
    assert (row["car_num"], row["conflict_count"], row["monitor_count"]) == ("A", 2, 2)
    assert instants(row, "first_time", "last_time") == [at("08:59:45"), at("09:00:15")]


def test_sightings_include_plates_never_seen(spark, passages):
    listed = spark.createDataFrame([("A\t",), ("A",), ("Z",), (" ",)], "car_num string")
    got = {r["car_num"]: r for r in vehicles.watchlist_sightings(passages, listed).collect()}
    assert set(got) == {"A", "Z"}
    assert tuple(got["Z"])[1:] == (0, 0, None, None, None, None)
    assert (got["A"]["passage_count"], got["A"]["monitor_count"]) == (5, 3)
    assert (got["A"]["last_monitor_id"], got["A"]["last_camera_id"]) == ("m3", "camera-m3")


def test_area_trips_pad_ids_and_keep_unknown_areas(passages):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in tracks.area_trip_matrix(passages, DAY, NEXT).collect()}
    assert got == {(8, "03", "12"): (1, 1, 61.0), (10, "03", None): (1, 1, 31.0)}


def test_history_does_not_depend_on_the_order_of_loads(spark, passages, scratch):
    for date in (NEXT, DAY, NEXT):
        history.load_date(passages, date, scratch)
    got = {r["car_num"]: r for r in history.refresh_history(spark, scratch).collect()}
    assert {k: (r["passage_count"], r["day_count"], r["last_monitor_id"]) for k, r in got.items()} == {
        "A": (4, 2, "m3"), "B": (2, 1, "m2"), "C": (2, 1, "m1")}


def test_date_loaded_again_without_rows_leaves_nothing(spark, passages, scratch):
    for date in (DAY, NEXT):
        history.load_date(passages, date, scratch)
    history.refresh_history(spark, scratch)
    history.load_date(passages.where("date <> '2024-03-02'"), NEXT, scratch)
    got = {r["car_num"]: r["passage_count"] for r in history.refresh_history(spark, scratch).collect()}
    assert got == {"A": 3, "B": 2, "C": 2}
