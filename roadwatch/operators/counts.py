"""Generic count maps and packed-record edits over any table.

``value_counts_by_group`` is the frequency map behind the per-monitor
breakdowns (``id=n|id=n`` sorted by id); ``merge_value_counts`` in
:mod:`roadwatch.operators.areas` folds such maps back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import records
from roadwatch.functions.text import join_sorted_entries


def value_counts_by_group(df: DataFrame, keys: list[str], value: str,
                          out: str = "counts") -> DataFrame:
    """Per group of ``keys``: how often each non-null ``value`` occurs.

    Returns ``keys``, ``total`` (rows counted), ``<out>`` as a map and
    ``<out>_text`` as ``value=n`` entries sorted by value and joined by ``|``.
    Rows are first counted per (keys, value), so the map is built from one
    row per distinct value rather than from the raw rows.
    """
    per_value = (df.where(F.col(value).isNotNull())
                 .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    entries = F.sort_array(F.collect_list(F.struct(F.col(value).cast("string").alias("k"),
                                                   F.col("_n").alias("v"))))
    return per_value.groupBy(*keys).agg(F.sum("_n").alias("total"), entries.alias("_e")).select(
        *keys, "total", F.map_from_entries("_e").alias(out),
        join_sorted_entries(F.col("_e"), "k", "v").alias(f"{out}_text"))


def composite_key_counts(df: DataFrame, first: str, second: str, sep: str = "_",
                         out: str = "key") -> DataFrame:
    """Rows per key made of two columns joined by ``sep``; a null part gives a null key."""
    key = F.concat(F.col(first).cast("string"), F.lit(sep), F.col(second).cast("string"))
    return df.groupBy(key.alias(out)).agg(F.count(F.lit(1)).alias("count"))


def set_record_field(df: DataFrame, column: str, field: str, value) -> DataFrame:
    """Rewrite one field of a packed ``k=v|k=v`` record column across a table.

    Every entry whose key is ``field`` gets the new value; records without
    that field are left as they are (the field is not added). ``value`` is a
    literal or a column, so the new value may differ per row.
    """
    new_value = value if isinstance(value, F.Column) else F.lit(str(value))
    rewritten = F.array_join(
        F.transform(records.entries(F.col(column)),
                    lambda e: F.when(records.entry_has_value(e) & (records.entry_key(e) == field),
                                     F.concat(F.lit(field + "="), new_value.cast("string")))
                    .otherwise(e)),
        "|")
    return df.withColumn(column, F.when(F.col(column).isNull(), F.col(column)).otherwise(rewritten))


def record_fields(df: DataFrame, column: str, fields: list[str]) -> DataFrame:
    """Read named fields of a packed record into columns (first well-formed entry wins)."""
    pairs = F.filter(
        F.transform(records.entries(F.col(column)),
                    lambda e: F.struct(records.entry_key(e).alias("k"),
                                       records.entry_value_text(e).alias("v"))),
        lambda p: p["v"].isNotNull())

    def first_value(name: str):
        return F.try_element_at(F.filter(pairs, lambda p: p["k"] == name), F.lit(1))["v"].alias(name)

    return df.select("*", *[first_value(name) for name in fields])
