"""Stored tasks and the watch list: lookup, parameter decoding, plate clean-up."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import params
from roadwatch.functions.text import blank_to_null


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The stored row(s) of one task id, all eight columns; none when the id is absent."""
    return tasks.where(F.col("task_id") == F.lit(task_id).cast("bigint"))


def task_parameters(tasks: DataFrame) -> DataFrame:
    """Every task with its JSON parameters decoded into typed columns."""
    return tasks.select("task_id", "task_type", *params.decoded_columns(F.col("task_params")))


@dataclass(frozen=True)
class TaskParams:
    """Decoded parameters of one stored task."""

    task_id: int
    task_type: str | None
    start_date: dt.date | None
    end_date: dt.date | None
    top_num: int | None
    extract_num: int | None
    road_flow: list[str] | None

    def require(self, *names: str) -> "TaskParams":
        """Fail when any named parameter is missing, so a broken task writes nothing."""
        missing = [n for n in names if getattr(self, n) in (None, [])]
        if missing:
            raise ValueError(f"task {self.task_id} lacks parameters: {', '.join(missing)}")
        return self


def load_task_params(tasks: DataFrame, task_id: int) -> TaskParams:
    """Decode one task's parameters on the cluster and bring that single row back.

    The parameter row is the only thing a job brings to the driver.
    """
    rows = task_parameters(task_lookup(tasks, task_id)).limit(2).collect()
    if not rows:
        raise LookupError(f"no stored task with id {task_id}")
    if len(rows) > 1:
        raise LookupError(f"task id {task_id} is stored more than once")
    r = rows[0]
    return TaskParams(r["task_id"], r["task_type"], r["start_date"], r["end_date"], r["top_num"],
                      r["extract_num"], list(r["road_flow"]) if r["road_flow"] is not None else None)


def watchlist_plates(watch_plates: DataFrame) -> DataFrame:
    """Distinct watch-listed plates, trimmed; empty lines dropped; case kept."""
    return (watch_plates.select(blank_to_null(F.col("car_num")).alias("car_num"))
            .where(F.col("car_num").isNotNull()).distinct())


WATCHLIST_PLATES_SQL = """
SELECT DISTINCT trim(car_num) AS car_num FROM watch_plates WHERE trim(car_num) <> ''
"""

TASK_LOOKUP_SQL = """
SELECT * FROM tasks WHERE task_id = {task_id}
"""


TASK_PARAMETERS_SQL = """
WITH j AS (SELECT task_id, task_type,
                  CASE WHEN json_valid(task_params) THEN task_params END AS p FROM tasks),
t AS (SELECT task_id, task_type, CASE WHEN json_type(p) = 'OBJECT' THEN p END AS p FROM j),
v AS (SELECT task_id, task_type,
             trim(json_extract_string(p, '$.startDate[0]')) AS s,
             trim(json_extract_string(p, '$.endDate[0]')) AS e,
             trim(json_extract_string(p, '$.topNum[0]')) AS n,
             trim(json_extract_string(p, '$.extractNum[0]')) AS x,
             json_extract_string(p, '$.roadFlow[0]') AS r
      FROM t)
SELECT task_id, task_type,
       CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(e AS DATE) END AS end_date,
       CASE WHEN regexp_full_match(n, '[+-]?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS top_num,
       CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END AS extract_num,
       list_transform(string_split(r, ','), lambda p: trim(p)) AS road_flow
FROM v
"""
