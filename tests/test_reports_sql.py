"""Every report with a SQL restatement equals that statement run in DuckDB.

The parameters come from the stored task table, read here with DuckDB and
Python's JSON parser, independently of the Spark decoding under test.
"""

from __future__ import annotations

import json

import pytest

from compare import diff, duckdb_connection
from roadwatch.plans import history, jobs, reports, samples, track_store
from roadwatch.plans.sql_equivalents import ReportParams, report_sql
from roadwatch.streaming import replays

JOB_RUNS = {
    "checkpoint_flow_job": jobs.run_checkpoint_flow,
    "vehicle_sampling_job": jobs.run_vehicle_sampling,
    "area_ranking_job": jobs.run_area_ranking,
    "route_conversion_job": jobs.run_route_conversion,
    "dedupe_passages": jobs.dedupe_passages,
    "vehicle_history_job": history.run_vehicle_history,
    "stored_sample_job": samples.stored_sample_job,
    "track_store_job": track_store.track_store_job,
}


def runner(name):
    """The ready-to-run function of a report, job or stream replay by name."""
    if name in JOB_RUNS:
        return JOB_RUNS[name]
    return getattr(reports, name, None) or getattr(replays, name)


def stored_params(con) -> ReportParams:
    rows = con.execute(
        "SELECT task_type, task_params FROM tasks WHERE task_status = 'finished' "
        "ORDER BY finish_time DESC NULLS LAST, task_id DESC").fetchall()
    ids = con.execute(
        "SELECT task_type, task_id FROM tasks WHERE task_status = 'finished' "
        "ORDER BY finish_time DESC NULLS LAST, task_id DESC").fetchall()
    latest, latest_id = {}, {}
    for (task_type, text), (_, task_id) in zip(rows, ids):
        if task_type not in latest:
            latest[task_type] = json.loads(text)
            latest_id[task_type] = task_id
    flow, sample, route = (latest["monitor_flow"], latest["vehicle_sample"],
                           latest["route_conversion"])
    area = latest["area_top_roads"]
    assert area["startDate"] == flow["startDate"] == sample["startDate"] == route["startDate"]
    assert area["endDate"] == flow["endDate"] == sample["endDate"] == route["endDate"]
    return ReportParams(
        start=flow["startDate"][0], end=flow["endDate"][0], top_n=int(flow["topNum"][0]),
        flow_task_id=latest_id["monitor_flow"], extract_n=int(sample["extractNum"][0].strip()),
        sample_task_id=latest_id["vehicle_sample"],
        route=[m.strip() for m in route["roadFlow"][0].split(",")],
        area_task_id=latest_id["area_top_roads"], route_task_id=latest_id["route_conversion"])


def _names():
    return sorted(report_sql(ReportParams("2024-01-01", "2024-01-02", 1, 1, 1, 1,
                                          ["a", "b", "c", "d", "e"], 1, 1)))


@pytest.mark.parametrize("name", _names())
def test_report_matches_sql_sf001(spark, sf001, name):
    con = duckdb_connection(sf001)
    sql = report_sql(stored_params(con))[name]
    problem = diff(runner(name)(spark, sf001), con, sql)
    assert problem is None, problem


@pytest.mark.parametrize("name", _names())
def test_report_matches_sql_odd_tables(spark, odd_dir, name):
    con = duckdb_connection(odd_dir)
    sql = report_sql(stored_params(con))[name]
    problem = diff(runner(name)(spark, odd_dir), con, sql)
    assert problem is None, problem
