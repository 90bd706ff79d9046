"""Join helpers that keep broadcasts bounded.

A side is broadcast by hint only when its size is bounded by construction. Every other
join is left to Spark, which broadcasts a side once its own statistics show it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction (e.g. ``limit(k)``)."""
    return F.broadcast(df)
