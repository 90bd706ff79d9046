"""Expressions over packed ``key=value|key=value`` records.

Some result columns pack small maps into text. These helpers split a
record into entries and read an entry's key and value; the table-level
operators that use them live in :mod:`roadwatch.operators.counts`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_SEP_PATTERN = r"\|"


def entries(record: Column) -> Column:
    """The ``|``-separated entries of a record, empty ones included."""
    return F.split(record, ENTRY_SEP_PATTERN, -1)


def entry_key(entry: Column) -> Column:
    """Text before the first ``=``, or the whole entry when it has none."""
    return F.substring_index(entry, "=", 1)


def entry_has_value(entry: Column) -> Column:
    return F.instr(entry, "=") > 0


def entry_value_text(entry: Column) -> Column:
    """Text after the first ``=``; null when the entry has no ``=``."""
    return F.when(entry_has_value(entry), F.substr(entry, F.instr(entry, "=") + 1))


def entry_count(entry: Column) -> Column:
    """The entry's value as a non-negative long, null when not an integer."""
    text = entry_value_text(entry)
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), F.trim(text).try_cast("bigint"))
