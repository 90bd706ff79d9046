"""Parsing of raw feed records into typed passage fields.

A feed record is tab-separated: date, monitor_id, camera_id, car_num,
action_time, speed, road_id and area_id. Older senders run road and area
together and send seven fields; those records are accepted with a null area.
Every check is a native expression, so a malformed record is classified, not
raised, and a bad record never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.text import blank_to_null, trimmed

# Reasons a record is rejected, in the order they are tested; the first failing one is kept.
REJECT_REASONS = ("empty_record", "bad_field_count", "bad_date", "bad_time", "bad_speed")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SPEED_PATTERN = r"^[0-9]+$"
# The feed's time layout, read with an explicit UTC offset appended so the
# result does not depend on the session time zone. Hour 24, second 60 and
# impossible days do not parse.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
FIELD_COUNT = 8


def split_fields(value: Column) -> Column:
    """The record's raw tab-separated fields (trailing empty fields kept)."""
    return F.split(value, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, trimmed; empty or missing fields are null."""
    return blank_to_null(F.try_element_at(fields, F.lit(position)))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC instant; null when it is not a valid time."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(TIME_FORMAT))


def parse_speed(text: Column) -> Column:
    """A non-negative integer speed, null otherwise."""
    return F.when(text.rlike(SPEED_PATTERN), text.try_cast("int"))


def reject_reason(value: Column, field_count: Column, date: Column, action_time: Column,
                  speed: Column) -> Column:
    """The first failing check, or null when the record is accepted."""
    return (F.when(value.isNull() | (trimmed(value) == ""), F.lit("empty_record"))
            .when(~field_count.isin(7, 8), F.lit("bad_field_count"))
            .when(date.isNull(), F.lit("bad_date"))
            .when(action_time.isNull(), F.lit("bad_time"))
            .when(speed.isNull(), F.lit("bad_speed")))
