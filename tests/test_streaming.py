"""Live jobs: replay equals batch, restart resumes exactly, the watch list reloads.

Feed files for the multi-batch runs are slices of the stored feed table;
the short watch lists and late records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from roadwatch import schemas
from roadwatch.operators import feed as feed_ops
from roadwatch.sources import Tables
from roadwatch.streaming import live, replays, sinks
from roadwatch.streaming.source import file_feed


def split_feed(src_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the stored feed as ``parts`` files in arrival order; return their pending paths."""
    table = pq.read_table(f"{src_dir}/passage_feed.parquet")
    order = pc.sort_indices(table, sort_keys=[("ingest_time", "ascending"), ("feed_offset", "ascending")])
    table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{out_dir}/part-{i}.parquet.pending"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def release(path: str) -> None:
    """Make a pending feed file visible to the stream (files appear atomically by rename)."""
    os.rename(path, path[: -len(".pending")])


def test_replay_equals_batch(spark, sf0001):
    fd = Tables(spark, sf0001).feed()
    assert spark_rows(replays.stream_parse_passages(spark, sf0001)) == \
        spark_rows(feed_ops.normalize_feed_records(fd))
    assert spark_rows(replays.stream_congestion(spark, sf0001)) == \
        spark_rows(live.congestion_windows(live.normalized_stream(fd)))
    assert spark_rows(replays.stream_monitor_minute_counts(spark, sf0001)) == \
        spark_rows(live.minute_counts(live.normalized_stream(fd)))
    assert spark_rows(replays.stream_feed_dedup(spark, sf0001)) == spark_rows(live.feed_dedup(fd))
    assert spark_rows(replays.stream_reject_counts(spark, sf0001)) == spark_rows(live.reject_counts(fd))


def test_restart_resumes_without_loss_or_double_counts(spark, sf0001, scratch):
    feed_dir = f"{scratch}/feed"
    pending = split_feed(sf0001, feed_dir, 4)
    paths = live.Paths(f"{scratch}/job")

    def run():
        stream = file_feed(spark, feed_dir, "*.parquet", max_files_per_trigger=1)
        live.await_end(live.start_parse(stream, paths, live.CATCH_UP))

    release(pending[0])
    release(pending[1])
    run()
    release(pending[2])
    release(pending[3])
    run()
    run()
    schema = feed_ops.normalize_feed_records(Tables(spark, sf0001).feed()).schema
    got = sinks.read_batches(spark, paths.out("passages"), schema)
    assert spark_rows(got) == spark_rows(feed_ops.normalize_feed_records(Tables(spark, sf0001).feed()))


def test_window_state_survives_restart(spark, sf0001, scratch):
    # Files are cut at whole hours of event time so no record is late across a restart.
    norm = live.normalized_stream(Tables(spark, sf0001).feed())
    expected = spark_rows(live.congestion_windows(norm))
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    classified = feed_ops.classify_feed(Tables(spark, sf0001).feed()).where("reason IS NULL")
    cut = classified.select(F.max("action_time"), F.min("action_time")).collect()[0]
    middle = cut[1] + (cut[0] - cut[1]) / 2
    middle = middle.replace(minute=0, second=0, microsecond=0)
    raw = Tables(spark, sf0001).feed().join(
        classified.select("feed_offset", "topic", "kafka_partition", "action_time")
        .dropDuplicates(["feed_offset", "topic", "kafka_partition"]),
        ["feed_offset", "topic", "kafka_partition"], "left")
    early = raw.where(F.col("action_time") < middle).drop("action_time")
    late = raw.where(F.col("action_time").isNull() | (F.col("action_time") >= middle)) \
        .drop("action_time")
    paths = live.Paths(f"{scratch}/job")

    def run():
        stream = file_feed(spark, feed_dir, "*.parquet")
        live.await_end(live.start_aggregate(live.congestion_windows(live.normalized_stream(stream)),
                                            paths, "windows", live.CATCH_UP),
                       live.start_speed_windows(stream, paths, live.CATCH_UP))

    early.coalesce(1).write.parquet(f"{scratch}/early")
    late.coalesce(1).write.parquet(f"{scratch}/late")
    first = [f for f in os.listdir(f"{scratch}/early") if f.endswith(".parquet")][0]
    second = [f for f in os.listdir(f"{scratch}/late") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/early/{first}", f"{feed_dir}/a.parquet")
    run()
    os.rename(f"{scratch}/late/{second}", f"{feed_dir}/b.parquet")
    run()
    schema = live.congestion_windows(norm).schema
    got = sinks.read_latest(spark, paths.out("windows"), schema, ["window_start", "monitor_id"])
    assert spark_rows(got) == expected
    # Windows put together from panes are the same, with one state row per record instead of six.
    assert spark_rows(live.read_speed_windows(spark, paths)) == expected


def test_pursuits_survive_restarts_and_late_records(spark, sf0001, scratch):
    # Many plates are listed here, so that there are many pairs; every file is in arrival order and brings late records.
    plates = live.normalized_stream(Tables(spark, sf0001).feed()).where("car_num is not null and crc32(car_num) % 9 > 0").select("car_num").distinct()
    plates.coalesce(1).write.parquet(f"{scratch}/listed.parquet")
    pending = split_feed(sf0001, f"{scratch}/feed", 5)
    paths = live.Paths(f"{scratch}/job")
    for released in (pending[:2], pending[2:4], pending[4:]):
        for path in released:
            release(path)
        stream = file_feed(spark, f"{scratch}/feed", "*.parquet", max_files_per_trigger=1)
        live.await_end(live.start_pursuit(stream, f"{scratch}/listed.parquet", paths, live.CATCH_UP))
    seen = {}
    for r in live.normalized_stream(Tables(spark, sf0001).feed()).join(plates, "car_num", "left_semi").collect():
        seen.setdefault(r["car_num"], {}).setdefault(r["action_time"], set()).add(r["monitor_id"])
    want = set()
    for plate, moments in seen.items():
        times = sorted(moments)
        want |= {(plate, a, m, b, n, int((b - a).total_seconds())) for a, b in zip(times, times[1:]) if (b - a).total_seconds() <= 600
                 for m in moments[a] for n in moments[b]}
    got = [tuple(r) for r in live.read_pursuits(spark, paths).collect()]
    assert set(got) == want and len(got) == len(want) > 20


def test_congestions_end_at_fast_missing_and_nearly_empty_windows(spark):
    at = lambda seconds: dt.datetime.fromtimestamp(1_700_000_000 + seconds, dt.timezone.utc)
    windows = spark.createDataFrame(
        [(at(s), at(s + 60), m, 0, cars, speed) for m, s, cars, speed in (
            ("a", 0, 2, 59), ("a", 10, 5, 30), ("a", 20, 9, 60), ("a", 30, 3, 10), ("a", 50, 2, 20), ("a", 60, 1, 20), ("b", 10, 2, 0), (None, 0, 4, 1))],
        "window_start timestamp, window_end timestamp, monitor_id string, speed_sum long, car_count long, avg_speed long")
    got = {tuple(r) for r in live.congestions(windows).selectExpr(
        "monitor_id", "unix_seconds(start_time) - 1700000000", "unix_seconds(end_time) - 1700000000", "window_count", "lowest_avg_speed", "max_car_count").collect()}
    assert got == {("a", 0, 70, 2, 30, 5), ("a", 30, 90, 1, 10, 3), ("a", 50, 110, 1, 20, 2), ("b", 10, 70, 1, 0, 2), (None, 0, 60, 1, 1, 4)}


def test_late_record_behind_watermark_is_dropped(spark, scratch):
    t = "\t"
    base = dt.datetime(2024, 5, 26, 8, 0, 0)

    def record(offset, minutes, speed):
        when = base + dt.timedelta(minutes=minutes)
        value = t.join([when.strftime("%Y-%m-%d"), "000007", "00001", "京A00001",
                        when.strftime("%Y-%m-%d %H:%M:%S"), str(speed), "3", "01"])
        return (offset, "road_passages", 0, base.replace(tzinfo=dt.timezone.utc), value)

    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    first = spark.createDataFrame([record(1, 0, 50), record(2, 10, 60)], schemas.PASSAGE_FEED)
    behind = spark.createDataFrame([record(3, 1, 70)], schemas.PASSAGE_FEED)
    first.coalesce(1).write.parquet(f"{scratch}/f1")
    behind.coalesce(1).write.parquet(f"{scratch}/f2")
    paths = live.Paths(f"{scratch}/job")

    def run():
        stream = file_feed(spark, feed_dir, "*.parquet")
        live.await_end(live.start_aggregate(live.congestion_windows(live.normalized_stream(stream)),
                                            paths, "windows", live.CATCH_UP))

    name1 = [f for f in os.listdir(f"{scratch}/f1") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/f1/{name1}", f"{feed_dir}/1.parquet")
    run()
    name2 = [f for f in os.listdir(f"{scratch}/f2") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/f2/{name2}", f"{feed_dir}/2.parquet")
    run()
    schema = live.congestion_windows(live.normalized_stream(first)).schema
    got = sinks.read_latest(spark, paths.out("windows"), schema, ["window_start", "monitor_id"])
    assert got.agg(F.sum("car_count")).collect()[0][0] == 12
    assert got.where("speed_sum >= 70").count() == 0


def test_watch_list_reloads_each_batch(spark, sf0001, scratch):
    fd = Tables(spark, sf0001).feed()
    plates = [r["car_num"] for r in feed_ops.normalize_feed_records(fd)
              .where(F.col("car_num").isNotNull()).groupBy("car_num").count()
              .orderBy(F.desc("count"), "car_num").limit(2).collect()]
    watch = f"{scratch}/watch.txt"
    with open(watch, "w", encoding="utf-8") as out:
        out.write(f"{plates[0]}\n{plates[0]} \n\n")
    feed_dir = f"{scratch}/feed"
    pending = split_feed(sf0001, feed_dir, 2)
    paths = live.Paths(f"{scratch}/job")

    def run():
        stream = file_feed(spark, feed_dir, "*.parquet", max_files_per_trigger=1)
        live.await_end(live.start_watchlist(stream, watch, paths, live.CATCH_UP))

    release(pending[0])
    run()
    with open(watch, "w", encoding="utf-8") as out:
        out.write(f"{plates[1]}\n")
    release(pending[1])
    run()
    schema = feed_ops.normalize_feed_records(fd).withColumn("ingest_time", F.col("date").cast("timestamp")) \
        .select(*live.ALERT_COLUMNS).schema
    alerts = sinks.read_batches(spark, paths.out("alerts"), schema)
    first_half = pq.read_table(pending[0][: -len(".pending")]).column("feed_offset").to_pylist()
    got = {(r["feed_offset"], r["car_num"]) for r in alerts.collect()}
    assert got
    for offset, plate in got:
        assert plate == (plates[0] if offset in set(first_half) else plates[1])
    norm = feed_ops.normalize_feed_records(fd)
    want_first = norm.where(F.col("feed_offset").isin(first_half) & (F.col("car_num") == plates[0])).count()
    want_second = norm.where(~F.col("feed_offset").isin(first_half) & (F.col("car_num") == plates[1])).count()
    assert len(alerts.collect()) == want_first + want_second


def test_unreadable_watch_list_fails_the_batch(spark, sf0001, scratch):
    stream = file_feed(spark, sf0001, "passage_feed.parquet")
    query = live.start_watchlist(stream, f"{scratch}/missing.txt", live.Paths(f"{scratch}/job"),
                                 live.CATCH_UP)
    with pytest.raises(Exception):
        live.await_end(query)


def test_batch_writes_are_idempotent(spark, scratch):
    df = spark.range(5).withColumnRenamed("id", "x")
    for _ in range(2):
        sinks.write_batch(df, 3, f"{scratch}/log")
    sinks.write_batch(df.limit(2), 4, f"{scratch}/log")
    assert sinks.read_batches(spark, f"{scratch}/log", df.schema).count() == 7


def test_feed_landing_is_an_upsert(spark, sf0001, scratch):
    fd = Tables(spark, sf0001).feed()
    landed, quarantine = f"{scratch}/landed", f"{scratch}/quarantine"
    live.land_feed(fd, landed, quarantine)
    live.land_feed(fd, landed, quarantine)
    got = spark.read.parquet(landed)
    keys = feed_ops.normalize_feed_records(fd).select(*feed_ops.FEED_KEY).distinct().count()
    assert got.count() == keys
    assert spark.read.parquet(quarantine).count() == \
        feed_ops.feed_rejects(fd).select(*feed_ops.FEED_KEY).distinct().count()
    assert os.path.isdir(landed) and any(d.startswith("date=") for d in os.listdir(landed))


def test_fixed_list_semi_join_equals_reloading_job(spark, sf0001, scratch):
    from roadwatch.sources.tables import read_watch_plates
    feed_dir = f"{scratch}/feed"
    pending = split_feed(sf0001, feed_dir, 1)
    release(pending[0])
    plates = read_watch_plates(spark, f"{sf0001}/watch_plates.parquet")
    result = live.fixed_watchlist_alerts(file_feed(spark, feed_dir, "*.parquet"), plates)
    paths = live.Paths(f"{scratch}/job")
    live.await_end(live.start_append(result, paths, "fixed", live.CATCH_UP))
    got = sinks.read_batches(spark, paths.out("fixed"), result.schema)
    assert spark_rows(got) == spark_rows(replays.stream_watchlist(spark, sf0001))


def test_arrival_time_windows(spark, sf0001):
    norm = live.normalized_stream(Tables(spark, sf0001).feed())
    by_arrival = live.congestion_windows(norm, time_col="ingest_time")
    total = by_arrival.agg(F.sum("car_count")).collect()[0][0]
    assert total == 6 * norm.count()


def test_readers_skip_batches_that_a_snapshot_covers(spark, scratch):
    path, schema = f"{scratch}/log", "k string, v long"
    write = sinks.change_log_writer(path, ["k"], compact_every=2)
    state = {}
    for batch_id in range(6):
        rows = {"all": batch_id, f"only {batch_id}": batch_id}
        state |= rows
        frame = spark.createDataFrame([*rows.items()], schema)
        write(frame, batch_id)
        write(frame, batch_id)  # as after a failure between the write and its commit
        latest = sinks.read_latest(spark, path, frame.schema, ["k"])
        assert {r["k"]: r["v"] for r in latest.collect()} == state
    assert sinks.current_snapshot(spark, path)[0] == 3
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_batch_id#\d+L? > 3", plan)


def test_change_log_compaction_keeps_latest_rows(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    sinks.write_batch(df, 0, f"{scratch}/log")
    sinks.write_batch(spark.createDataFrame([("a", 5)], "k string, v long"), 1, f"{scratch}/log")
    last = sinks.compact_change_log(spark, f"{scratch}/log", df.schema, ["k"], f"{scratch}/snap")
    assert last == 1
    got = {r["k"]: r["v"] for r in spark.read.parquet(f"{scratch}/snap").collect()}
    assert got == {"a": 5, "b": 2}
    assert spark_rows(sinks.read_latest(spark, f"{scratch}/log", df.schema, ["k"])) == [("a", 5), ("b", 2)]
