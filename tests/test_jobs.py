"""Task-driven jobs and the following-vehicle search."""

from __future__ import annotations

import pytest

from roadwatch.operators import tracks
from roadwatch.plans import jobs
from roadwatch.sources import Tables


def brute_force_follow_pairs(rows, max_gap, min_monitors, min_times):
    by_monitor = {}
    for r in rows:
        by_monitor.setdefault(r["monitor_id"], []).append(r)
    pairs = {}
    for monitor, seq in by_monitor.items():
        seq.sort(key=lambda r: (r["action_time"], r["passage_id"]))
        firsts = [r for i, r in enumerate(seq) if i == 0 or seq[i - 1]["car_num"] != r["car_num"]]
        for a, b in zip(firsts, firsts[1:]):
            gap = (b["action_time"] - a["action_time"]).total_seconds()
            if a["car_num"] != b["car_num"] and gap <= max_gap:
                pairs.setdefault((a["car_num"], b["car_num"]), []).append(monitor)
    return {k: (len(v), len(set(v))) for k, v in pairs.items()
            if len(v) >= min_times and len(set(v)) >= min_monitors}


@pytest.mark.parametrize("max_gap,min_monitors,min_times", [(60, 2, 2), (30, 3, 3), (120, 1, 2)])
def test_follow_car_pairs_matches_brute_force(spark, sf001, max_gap, min_monitors, min_times):
    passages = Tables(spark, sf001).passages()
    got = tracks.follow_car_pairs(passages, "2024-05-02", "2024-05-27", max_gap, min_monitors, min_times)
    got_pairs = {(r["leader_car"], r["follower_car"]): (r["follow_count"], r["monitor_count"])
                 for r in got.collect()}
    rows = tracks.plated_passages(passages, "2024-05-02", "2024-05-27") \
        .select("passage_id", "monitor_id", "car_num", "action_time").collect()
    want = brute_force_follow_pairs(rows, max_gap, min_monitors, min_times)
    assert got_pairs == want
    if max_gap >= 60:
        assert want


def test_health_by_task_equals_each_task_alone(spark, sf001):
    from roadwatch.operators import health
    from roadwatch.operators.tasks import task_parameters
    from roadwatch.plans import reports
    tables = Tables(spark, sf001)
    together = {r["task_id"]: tuple(r)[1:] for r in reports.network_health_by_task(spark, sf001).collect()}
    decoded = task_parameters(tables.tasks()).where(
        "task_type = 'monitor_flow' AND start_date IS NOT NULL AND end_date IS NOT NULL").collect()
    assert set(together) == {r["task_id"] for r in decoded}
    for r in decoded:
        alone = health.network_health(tables.passages(), tables.monitor_cameras(),
                                      r["start_date"], r["end_date"]).collect()[0]
        assert together[r["task_id"]] == tuple(alone), r["task_id"]


def test_reports_run_for_a_named_task(spark, sf0001):
    from roadwatch.operators import areas
    from roadwatch.plans import reports
    tables = Tables(spark, sf0001)
    week = reports.area_top_roads(spark, sf0001, task_id=1003)
    direct = areas.area_top_roads(tables.passages(), tables.areas(), "2024-05-02", "2024-05-08")
    assert sorted(map(str, week.collect())) == sorted(map(str, direct.collect()))
    with pytest.raises(ValueError):
        reports.top_monitors(spark, sf0001, task_id=1022)


def test_new_tables_never_overwrite_a_given_path(spark, sf0001, scratch):
    from roadwatch.streaming import sinks as stream_sinks
    passages = Tables(spark, sf0001).passages()
    jobs.dedupe_passages_table(passages, f"{scratch}/dedup")
    with pytest.raises(Exception):
        jobs.dedupe_passages_table(passages, f"{scratch}/dedup")
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    stream_sinks.write_batch(df, 0, f"{scratch}/log")
    stream_sinks.compact_change_log(spark, f"{scratch}/log", df.schema, ["k"], f"{scratch}/snap")
    with pytest.raises(Exception):
        stream_sinks.compact_change_log(spark, f"{scratch}/log", df.schema, ["k"], f"{scratch}/snap")
    assert spark.read.parquet(f"{scratch}/snap").count() == 1
