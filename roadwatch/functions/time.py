"""Calendar keys of passage instants, always in UTC.

Passage times are stored as UTC instants. The keys here are computed from
epoch seconds rather than through the session time zone, so results do not
change with ``spark.sql.session.timeZone``. All are native expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0..23) of an instant in UTC."""
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / 60), F.lit(60)).cast("int")


def utc_second(ts: Column) -> Column:
    return F.pmod(epoch_seconds(ts), F.lit(60)).cast("int")


def two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def date_hour(ts: Column) -> Column:
    """Hour bucket key ``yyyy-MM-dd_HH``."""
    return F.concat(day_text(ts), F.lit("_"), two_digits(utc_hour(ts)))


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(day_text(ts), F.lit(" "), two_digits(utc_hour(ts)), F.lit(":"),
                    two_digits(utc_minute(ts)), F.lit(":"), two_digits(utc_second(ts)))


def date_key(ts: Column) -> Column:
    """``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def minute_key(ts: Column) -> Column:
    """``yyyyMMddHHmm``."""
    return F.concat(date_key(ts), two_digits(utc_hour(ts)), two_digits(utc_minute(ts)))


def hour_start(ts: Column) -> Column:
    """The instant truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` as a long."""
    return epoch_seconds(later) - epoch_seconds(earlier)
