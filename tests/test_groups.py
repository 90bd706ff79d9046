"""Whole groups are dealt over tasks before they are combined; keys with very many rows are combined first.

All plates, ids and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roadwatch import schemas
from roadwatch.functions import partitions
from roadwatch.operators import quality, vehicles
from roadwatch.sources import Tables

DAY, NEXT = dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def passage(number, plate, monitor="m1", minute=0, speed=50, day=DAY, road="1"):
    return number, day, monitor, f"camera-{monitor}", plate, dt.datetime(day.year, day.month, day.day, 9, minute, tzinfo=dt.timezone.utc), speed, road, None


# Passage 1 was replayed many times, passage 3 is a second read of passage 2.
ROWS = [*[passage(1, "A")] * 9, passage(2, "A", "m2", 5), passage(3, "A", "m2", 5), passage(4, "A", "m1", 7, None, NEXT),
        passage(5, None, "m3", 8), passage(5, None, "m3", 8), passage(6, "", "m3", 9, -1, road=None)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=[partitions.GROUP_ROWS, 4], ids=["usual keys", "crowded keys"])
def passages(spark, monkeypatch, request):
    monkeypatch.setattr(partitions, "GROUP_ROWS", request.param)
    return spark.createDataFrame(ROWS, schemas.PASSAGES)


def test_each_replayed_passage_stays_once(spark, passages):
    kept = [tuple(r) for r in quality.dedupe_passages(passages).collect()]
    assert sorted(kept, key=str) == sorted(map(tuple, spark.createDataFrame([*{r[0]: r for r in ROWS}.values()], schemas.PASSAGES).collect()), key=str)
    assert quality.dedupe_passages(passages.limit(0)).count() == 0


def test_replayed_passages_are_removed_in_one_sort(spark, sf0001):
    plan = plan_of(quality.dedupe_passages(Tables(spark, sf0001).passages()))
    assert plan.count("Sort [") == 1 and "Sort [date" in plan


def test_history_counts_each_replayed_passage_once(passages):
    history = vehicles.vehicle_history(vehicles.vehicle_days(passages)).collect()
    assert {r["car_num"]: (r["passage_count"], r["day_count"], r["last_monitor_id"]) for r in history} == {"A": (4, 2, "m1"), "": (1, 1, "m3")}
    first, last = next((r["first_time"], r["last_time"]) for r in history if r["car_num"] == "A")
    assert last - first == dt.timedelta(days=1, minutes=7)


def test_passages_are_shuffled_once_for_the_history(spark, sf0001):
    plan = plan_of(vehicles.vehicle_days(Tables(spark, sf0001).passages()))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Sort [date" in plan
