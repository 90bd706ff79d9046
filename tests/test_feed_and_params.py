"""Dirty feed records, task parameters and the watch list.

Every record, plate and task below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from roadwatch import schemas
from roadwatch.operators import feed, tasks

T = "\t"
NOW = dt.datetime(2024, 5, 26, 0, 0, 3, tzinfo=dt.timezone.utc)
GOOD = T.join(["2024-05-26", "000022", "00004", "豫G61684", "2024-05-26 00:00:02", "68", "30", "05"])


def feed_df(spark, values):
    return spark.createDataFrame([(i, "road_passages", 1, NOW, v) for i, v in enumerate(values)],
                                 schemas.PASSAGE_FEED)


def test_records_of_white_space_only_are_empty(spark):
    values = ["\t\t\t\t\t\t\t", "\r\n", " \t\r\n\f\x0b ", "\t" * 2]
    assert {r["reason"] for r in feed.classify_feed(feed_df(spark, values)).collect()} == {"empty_record"}


def test_feed_reasons_in_order(spark):
    values = [
        GOOD,
        None,
        "   ",
        "ping",
        T.join(["2024-05-26", "22", "4", "豫G61684", "2024-05-26 00:00:02", " 68 ", "3005"]),
        T.join(["2024-02-30", "1", "1", "X", "2024-05-26 00:00:02", "68", "3", "5"]),
        T.join(["2024-05-25", "1", "1", "X", "2024-05-25 24:00:53", "46", "41", "05"]),
        T.join(["2024-05-25", "1", "1", "X", "2024-05-25 23:00:60", "46", "41", "05"]),
        T.join(["2024-05-26", "1", "1", "X", "2024-05-26 00:00:02", "x", "3", "5"]),
        T.join(["2024-05-26", "1", "1", "X", "2024-05-26 00:00:02", "-1", "3", "5"]),
        T.join(["2024-05-26", "1", "1", "X", "2024-05-26 00:00:02", "", "3", "5"]),
        T.join(["2024-05-26", "1234567", "1", "X", "2024-05-26 00:00:02", "7", "3", "123"]),
        T.join(["bad", "1", "1", "X", "bad time", "x", "3", "5"]),
    ]
    got = {r["feed_offset"]: r for r in feed.classify_feed(feed_df(spark, values)).collect()}
    reasons = [got[i]["reason"] for i in range(len(values))]
    assert reasons == [None, "empty_record", "empty_record", "bad_field_count", None, "bad_date",
                       "bad_time", "bad_time", "bad_speed", "bad_speed", "bad_speed", None, "bad_date"]
    ok = got[0]
    assert (ok["date"], ok["monitor_id"], ok["camera_id"], ok["car_num"], ok["speed"], ok["road_id"],
            ok["area_id"]) == (dt.date(2024, 5, 26), "000022", "00004", "豫G61684", 68, "30", "05")
    assert ok["action_time"] == dt.datetime(2024, 5, 26, 0, 0, 2)
    seven = got[4]
    assert (seven["monitor_id"], seven["camera_id"], seven["speed"], seven["road_id"], seven["area_id"]) \
        == ("000022", "00004", 68, "3005", None)
    long_ids = got[11]
    assert (long_ids["monitor_id"], long_ids["area_id"]) == ("1234567", "123")


def test_accepted_plus_rejected_is_whole_feed(spark, sf001):
    from roadwatch.sources import Tables
    f = Tables(spark, sf001).feed()
    assert feed.normalize_feed_records(f).count() + feed.feed_rejects(f).count() == f.count()


def test_task_parameters_decoding(spark):
    rows = [
        (1, "ok", '{"startDate": ["2024-05-02"], "endDate": ["2024-05-27"], "topNum": ["5"], '
                  '"extractNum": [" 25000 "], "roadFlow": ["000002, 000003 ,000004", "000009"]}'),
        (2, "empty", '{"startDate": ["2024-05-01"], "endDate": ["2024-05-29"], "topNum": []}'),
        (3, "word", '{"topNum": ["five"], "startDate": ["2024-13-01"]}'),
        (4, "cut", '{"startDate": ["2024-05-01"], "endDate":'),
    ]
    df = spark.createDataFrame(
        [(i, "t", "2024-05-30 00:00:00", None, None, kind, "new", p) for i, kind, p in rows],
        schemas.TASKS)
    got = {r["task_id"]: r for r in tasks.task_parameters(df).collect()}
    one = got[1]
    assert (one["start_date"], one["end_date"], one["top_num"], one["extract_num"], list(one["road_flow"])) \
        == (dt.date(2024, 5, 2), dt.date(2024, 5, 27), 5, 25000, ["000002", "000003", "000004"])
    assert got[2]["top_num"] is None and got[2]["start_date"] == dt.date(2024, 5, 1)
    assert got[3]["top_num"] is None and got[3]["start_date"] is None
    assert all(got[4][c] is None for c in ("start_date", "end_date", "top_num", "extract_num", "road_flow"))


def test_task_lookup_absent_id_gives_no_rows(spark, sf001):
    from roadwatch.sources import Tables
    assert tasks.task_lookup(Tables(spark, sf001).tasks(), 999999).count() == 0


def test_watchlist_trims_and_dedupes(spark):
    df = spark.createDataFrame([("京A1",), ("京A1 ",), ("",), ("  ",), ("京a1",)], schemas.WATCH_PLATES)
    assert sorted(r[0] for r in tasks.watchlist_plates(df).collect()) == ["京A1", "京a1"]
