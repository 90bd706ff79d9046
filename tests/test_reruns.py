"""A re-run replaces what an earlier run stored, also when it finds nothing; order and white space don't matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadwatch.functions import params
from roadwatch.operators import tasks, tracks
from roadwatch.streaming import live, sinks


def test_empty_retry_replaces_the_first_attempt(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    for partition_by in (None, ["k"]):
        path = f"{scratch}/{len(partition_by or [])}"
        sinks.write_batch(rows, 0, path, partition_by)
        sinks.write_batch(rows, 1, path, partition_by)
        sinks.write_batch(rows.limit(0), 1, path, partition_by)
        assert sinks.read_batches(spark, path, rows.schema).count() == 2


def test_white_space_of_all_kinds_is_trimmed(spark):
    plates = spark.createDataFrame([("A1",), ("A1\t",), ("\rA1 \n",), ("\t",)], "car_num string")
    assert [r[0] for r in tasks.watchlist_plates(plates).collect()] == ["A1"]
    texts = spark.createDataFrame([('{"topNum":["\\t5\\r"],"roadFlow":["1\\t, 2"]}',)], "p string")
    row = texts.select(*params.decoded_columns(F.col("p"))).first()
    assert (row.top_num, row.road_flow) == (5, ["1", "2"])


def test_trips_do_not_depend_on_row_order(spark):
    at = dt.datetime(2024, 5, 3, 8, tzinfo=dt.timezone.utc)
    rows = [(1, at.date(), "m", "c", "P", at, 50, "1", "01")] * 2 + [(2, at.date(), "n", "c", "P", at + dt.timedelta(minutes=5), 50, "1", "01")]
    schema = "passage_id long, date date, monitor_id string, camera_id string, car_num string, action_time timestamp, speed int, road_id string, area_id string"
    for order in (rows, rows[::-1]):
        got = tracks.vehicle_trips(spark.createDataFrame(order, schema).coalesce(1), "2024-05-01", "2024-05-09").collect()
        assert [(r.trip_no, r.passage_count) for r in got] in ([(1, 3)], [(1, 1), (2, 2)]) and all(r.trip_no > 0 for r in got)


def test_late_rejects_are_counted(spark, scratch):
    """Three batches of made-up junk records; the last arrives three hours after its hour."""
    hour = lambda h: dt.datetime(2024, 5, 3, h, 30, tzinfo=dt.timezone.utc)
    schema = "feed_offset long, topic string, kafka_partition int, ingest_time timestamp, value string"
    for i, h in enumerate((8, 12, 8)):
        spark.createDataFrame([(i, "t", 0, hour(h), "junk")], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    counts = live.reject_counts(feed)
    query = (counts.writeStream.outputMode("update").foreachBatch(sinks.change_log_writer(f"{scratch}/log"))
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sinks.read_latest(spark, f"{scratch}/log", counts.schema, ["ingest_hour", "reason"])
    assert sorted(r.rejected for r in got.collect()) == [1, 2]
