"""Generic count maps, packed-record edits and the database sink.

The small tables here are made up for the test. The database is an embedded
in-memory Derby database inside the test's own JVM.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from roadwatch.operators import counts
from roadwatch.sources import read_tasks_jdbc


def test_value_counts_by_group(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x"), ("b", None), ("b", "z")],
                               "g string, v string")
    got = {r["g"]: (r["total"], dict(r["counts"]), r["counts_text"])
           for r in counts.value_counts_by_group(df, ["g"], "v").collect()}
    assert got == {"a": (3, {"x": 2, "y": 1}, "x=2|y=1"), "b": (1, {"z": 1}, "z=1")}


def test_composite_key_counts_keep_null_key(spark):
    df = spark.createDataFrame([("1", "2"), ("1", "2"), (None, "2"), ("1", None)], "a string, b string")
    got = {r["key"]: r["count"] for r in counts.composite_key_counts(df, "a", "b").collect()}
    assert got == {"1_2": 2, None: 2}


def test_set_record_field_rewrites_present_fields_only(spark):
    df = spark.createDataFrame([("monitorId=1|carCount=5",), ("monitorId=2",), (None,)], "r string")
    got = [r["r"] for r in counts.set_record_field(df, "r", "carCount", 9).collect()]
    assert got == ["monitorId=1|carCount=9", "monitorId=2", None]


def test_record_fields_first_entry_wins(spark):
    df = spark.createDataFrame([("a=1|b|a=2|c=3",)], "r string")
    got = counts.record_fields(df, "r", ["a", "b", "c", "d"]).collect()[0]
    assert (got["a"], got["b"], got["c"], got["d"]) == ("1", None, "3", None)


DERBY = "jdbc:derby:memory:roadwatch_tests;create=true"
PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_task_lookup_is_pushed_down(spark):
    tasks = spark.createDataFrame(
        [(1, "t", "2024-05-30 00:00:00", "2024-05-30 00:01:00", "2024-05-30 00:02:00", "monitor_flow",
          "finished", "{}"), (2, "u", "2024-05-30 00:00:00", "2024-05-30 00:01:00", "2024-05-30 00:02:00",
                              "monitor_flow", "finished", "{}")],
        "task_id bigint, task_name string, create_time string, start_time string, finish_time string, "
        "task_type string, task_status string, task_params string")
    tasks.write.mode("overwrite").option(
        "createTableColumnTypes",
        "task_name VARCHAR(64), create_time VARCHAR(32), start_time VARCHAR(32), finish_time VARCHAR(32), "
        "task_type VARCHAR(32), task_status VARCHAR(16), task_params VARCHAR(512)") \
        .jdbc(DERBY, "TASKS_T", properties=PROPS)
    df = read_tasks_jdbc(spark, DERBY, "TASKS_T", PROPS).where(F.col("task_id") == 1)
    assert df.count() == 1
    assert "PushedFilters" in df._jdf.queryExecution().executedPlan().toString()
