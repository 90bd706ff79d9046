"""String clean-up expressions shared by the readers of dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` characters; longer values are kept whole.

    Spark's ``lpad`` truncates longer input, which would silently turn one id
    into another; this never shortens.
    """
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def trimmed(c: Column) -> Column:
    """Without surrounding white space: spaces, tabs, returns, line and form feeds."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def blank_to_null(c: Column) -> Column:
    """Trim surrounding white space; an empty result becomes null."""
    return F.nullif(trimmed(c), F.lit(""))


def join_sorted_entries(entries: Column, key: str, value: str, sep: str = "|",
                        kv_sep: str = "=") -> Column:
    """Render an array of (key, value) structs as ``k=v|k=v`` sorted by key."""
    return F.array_join(
        F.transform(F.sort_array(entries),
                    lambda e: F.concat(e[key], F.lit(kv_sep), e[value].cast("string"))),
        sep)
