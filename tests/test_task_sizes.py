"""Reports over all passages deal them over every task, however small they are when compressed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from test_track_store import RANGE, shuffles_of_passages

from roadwatch.functions import partitions
from roadwatch.operators import quality, tracks
from roadwatch.sources import Tables

REPORTS = {
    "monitor_transitions": lambda t: tracks.monitor_transitions(t.passages(), *RANGE),
    "passage_quality_report": lambda t: quality.passage_quality_report(t.passages()),
    "area_trip_matrix": lambda t: tracks.area_trip_matrix(t.passages(), *RANGE),
    "route_conversion_by_task": lambda t: tracks.route_conversion_by_task(t.passages(), t.tasks()),
}


@pytest.mark.parametrize("name", REPORTS)
def test_partitions_of_passages_are_not_merged(spark, sf0001, name):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffles = [s for s in shuffles_of_passages(REPORTS[name](Tables(spark, sf0001))) if "car_num" in s or "passage_id" in s]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert shuffles and all("REPARTITION_BY_NUM" in s for s in shuffles)


def test_no_task_gets_most_of_the_gaps(spark, sf0001):
    gaps = tracks.passage_gaps(Tables(spark, sf0001).passages(), *RANGE)
    rows = [r["count"] for r in gaps.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert len(rows) > 1 and max(rows) < sum(rows) / 2


def test_tasks_of_the_gaps_grow_in_number_not_in_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 100, raising=False)
    gaps = tracks.passage_gaps(Tables(spark, sf0001).passages(), *RANGE)
    rows = [r["count"] for r in gaps.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert len(rows) > int(spark.conf.get("spark.sql.shuffle.partitions")) and len(rows) > sum(rows) / 200


def test_no_task_counts_every_plate(spark, sf0001):
    gaps = tracks.passage_gaps(Tables(spark, sf0001).passages(), *RANGE)
    assert not re.search(r"keys?=\[car_num#\d+\]", gaps._jdf.queryExecution().executedPlan().toString())
