"""Stored daily summaries against exact answers, and the conversion of all stored routes against one at a time."""

from __future__ import annotations

import datetime as dt
import math

from compare import spark_rows
from roadwatch.operators import tracks
from roadwatch.operators.tasks import load_task_params
from roadwatch.plans import reports
from roadwatch.sources import Tables


def exact_monitors(rows, start, end):
    out = {}
    for r in rows:
        if start <= r["date"] <= end:
            out.setdefault(r["monitor_id"], []).append(r)
    return out


def test_all_stored_routes_at_once_equal_one_at_a_time(spark, sf0001):
    tables = Tables(spark, sf0001)
    together = {}
    for r in reports.route_conversion_by_task(spark, sf0001).collect():
        together.setdefault(r["task_id"], []).append(tuple(r)[1:])
    assert together.keys() == {1004, 1008, 1012, 1016, 1020, 1025, 1026}
    for task_id in (1004, 1020, 1025, 1026):
        task = load_task_params(tables.tasks(), task_id)
        alone = tracks.route_conversion(tables.passages(), task.start_date, task.end_date, task.road_flow)
        assert sorted(together[task_id]) == sorted(tuple(r) for r in alone.collect())


def test_reversed_ranges_and_unusable_routes(spark, sf0001):
    tables = Tables(spark, sf0001)
    # Made up for this test.
    tasks = spark.createDataFrame(
        [(i, "t", "", None, None, "route_conversion", "new", text) for i, text in enumerate((
            '{"startDate": ["2024-05-09"], "endDate": ["2024-05-02"], "roadFlow": ["000001,000002"]}',
            '{"startDate": ["2024-05-02"], "endDate": ["2024-05-09"], "roadFlow": [" "]}',
            '{"startDate": ["2024-05-02"], "roadFlow": ["000001"]}'))], tables.tasks().schema)
    assert spark_rows(tracks.route_conversion_by_task(tables.passages(), tasks)) == [(0, 1, "000001", 0, None), (0, 2, "000001,000002", 0, None)]
    assert tracks.route_conversion_by_task(tables.passages(), tasks.where("task_id > 0")).count() == 0
