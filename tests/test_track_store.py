"""Stored tracks give the same answers without shuffling the passages; fastest ways between monitors."""

from __future__ import annotations

import heapq
from collections import Counter

from compare import spark_rows
from roadwatch.operators import reach, tracks
from roadwatch.plans import track_store
from roadwatch.sources import Tables
from roadwatch.streaming import live, replays

RANGE = "2024-05-02", "2024-05-27"
ROUTE = ["000001", "000002", "000003"]


def shuffles_of_passages(frame) -> list[str]:
    """Shuffles that take rows straight from the scan, not from an aggregation of it."""
    plan = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line:
            # A shuffle that is used again at the plan's end has nothing below it; it counts as well.
            below = next((x for x in plan[i + 1:] if "FileScan" in x or "Aggregate" in x), "FileScan")
            found += [line] if "FileScan" in below else []
    return found


def test_stored_tracks_give_the_same_answers_without_a_shuffle(spark, sf0001, scratch):
    passages = Tables(spark, sf0001).passages()
    # So few rows make a plate a hot one that the frequent plates are cut into stretches.
    track_store.write_tracks(passages, f"{scratch}/tracks", 4, hot_rows=50)
    stored = track_store.read_tracks(spark, f"{scratch}/tracks", 4)
    assert stored.count() == passages.where("car_num is not null").count()
    assert stored.select("car_num", "_seq_bucket").distinct().count() > stored.select("car_num").distinct().count()
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for report in (tracks.passage_gaps, tracks.monitor_transitions, tracks.vehicle_trips, lambda *a: tracks.route_matches(*a, ROUTE)):
            from_store = report(stored, *RANGE)
            assert not shuffles_of_passages(from_store) and shuffles_of_passages(report(passages, *RANGE))
            assert spark_rows(from_store) == spark_rows(report(passages, *RANGE))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_fastest_ways_match_a_plain_search(spark, sf0001):
    links = reach.fastest_links(Tables(spark, sf0001).passages(), *RANGE).persist()
    after = {}
    for r in links.collect():
        after.setdefault(r["from_monitor"], []).append((r["to_monitor"], r["min_seconds"]))
    best, queue = {}, [((0, 0), "000001")]
    while queue:
        cost, monitor = heapq.heappop(queue)
        if monitor not in best:
            best[monitor] = cost
            for other, seconds in after.get(monitor, []):
                heapq.heappush(queue, ((cost[0] + seconds, cost[1] + 1), other))
    del best["000001"]
    got = {r["monitor_id"]: (r["total_seconds"], r["link_count"]) for r in reach.reachable_monitors(links, "000001").collect()}
    assert got == best and max(n for _, n in got.values()) > 1
    assert reach.reachable_monitors(links, "none").count() == 0


def test_frequent_plates_of_each_hour(spark, sf0001):
    plates, hours = Counter(), Counter()
    for r in live.normalized_stream(Tables(spark, sf0001).feed()).where("car_num is not null").selectExpr("date_trunc('HOUR', action_time) as h", "car_num").collect():
        plates[r["h"], r["car_num"]] += 1
        hours[r["h"]] += 1
    got = {(r["hour_start"], r["car_num"]): (r["car_count"], r["hour_records"]) for r in replays.stream_frequent_vehicles_approx(spark, sf0001).collect()}
    assert max(hours.values()) < 2000
    assert got == {key: (n, hours[key[0]]) for key, n in plates.items() if n * 500 > hours[key[0]]}


def test_frequent_plates_of_a_busy_hour_are_within_the_bound(spark):
    # Made up: plate n passes about 1500 / n times among many that pass once.
    rows = spark.range(400_000).selectExpr("if(id < 200000, concat('f', int(pow(400, (id % 1000) / 1000))), concat('x', id)) as car_num",
                                           "timestamp'2024-05-01 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 3600) as action_time")
    exact = {r["car_num"]: r["count"] for r in rows.groupBy("car_num").count().collect()}
    got = {r["car_num"]: r["car_count"] for r in live.frequent_plates(live.plate_shares(rows)).collect()}
    assert {p for p, n in exact.items() if n > 800} <= got.keys() <= {p for p, n in exact.items() if n >= 600}
    assert all(abs(n - exact[p]) <= 200 for p, n in got.items())
