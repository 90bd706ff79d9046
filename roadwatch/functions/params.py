"""Decoding of a task's JSON parameters.

``task_params`` is a JSON object whose values are arrays of strings; a
parameter is the first element of its key's array. A missing key, an empty
array or an unparseable value gives null; text that is not a JSON object
gives null for every parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.text import trimmed

PARAMS_TYPE = "map<string,array<string>>"

# Parameter keys read from a task's JSON.
START_DATE = "startDate"
END_DATE = "endDate"
TOP_NUM = "topNum"
EXTRACT_NUM = "extractNum"
ROAD_FLOW = "roadFlow"


def params_map(task_params: Column) -> Column:
    return F.from_json(task_params, PARAMS_TYPE, {"mode": "PERMISSIVE"})


def first_value(params: Column, key: str) -> Column:
    return F.try_element_at(F.try_element_at(params, F.lit(key)), F.lit(1))


def as_date(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def as_int(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def as_route(text: Column) -> Column:
    """Comma-separated monitor ids, each trimmed."""
    return F.transform(F.split(text, ",", -1), lambda part: trimmed(part))


def decoded_columns(task_params: Column) -> list[Column]:
    m = params_map(task_params)
    return [
        as_date(first_value(m, START_DATE)).alias("start_date"),
        as_date(first_value(m, END_DATE)).alias("end_date"),
        as_int(first_value(m, TOP_NUM)).alias("top_num"),
        as_int(first_value(m, EXTRACT_NUM)).alias("extract_num"),
        as_route(first_value(m, ROAD_FLOW)).alias("road_flow"),
    ]
