"""Neighbours in ordered per-key sequences, split so that hot keys stay parallel.

A plain window partitioned by plate puts every passage of one plate into one
task; a fleet plate that carries a large share of all rows would then be one
straggler. Here a key with more than ``hot_rows`` rows is cut into time buckets
that hold about ``hot_rows`` rows each, so it is spread over many tasks. To find
such keys, rows are first counted by a hash of the key with few values, so that
no task holds all keys; only keys under a frequent hash are counted one by one.
There are at most ``rows / hot_rows`` hot keys, so their list is broadcast.

Neighbours inside a bucket come from a window over (key, bucket). Rows at the
edges of a cut key's buckets take theirs from a table of bucket edges (the last
row, or the first few rows, of each bucket). Keys in one piece, which is almost
every key, have no rows in that table, so it is small and broadcast too.

All steps are native joins, aggregates and windows; the big side is shuffled
once on (key, bucket) and sorted once there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import time
from roadwatch.functions.joins import bounded_broadcast
from roadwatch.functions.partitions import spread

DEFAULT_BUCKET_SECONDS = 3600
# Keys with more rows than this are cut into buckets of about this many rows.
HOT_KEY_ROWS = 2_000_000
# Values of the hash by which rows are counted before keys are.
KEY_HASHES = 1 << 16
BUCKET = "_seq_bucket"


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(time.epoch_seconds(ts) / int(bucket_seconds))


def with_buckets(df: DataFrame, keys: list[str], time_col: str, bucket_seconds: int,
                 hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Add the time bucket of each row and bring each bucket's rows together.

    Keys in one piece have bucket 0; a hot key has several, none of them 0.

    The helpers below add buckets themselves; bucket once up front to share
    one hot-key pass between several helpers on the same rows. Rows that
    have their buckets, such as stored tracks, keep them.

    A hot key's width is its time span times ``hot_rows / rows``, at least one
    second. The hot-key list has at most ``rows / hot_rows`` entries and is
    broadcast. The rows are counted at once, which also sets the number of tasks.
    Without ``hot_rows`` all keys are cut, every ``bucket_seconds``.
    """
    if BUCKET in df.columns:
        return df
    secs = time.epoch_seconds(F.col(time_col))
    if hot_rows is None:
        bucket = F.floor(secs / int(bucket_seconds))
        return spread(df.withColumn(BUCKET, F.when(bucket < 0, bucket).otherwise(bucket + 1)), *keys, BUCKET)
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES))
    rows, frequent = df.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n"), F.collect_list(F.when(F.col("_n") > int(hot_rows), F.col("_hash")))).first()
    hot = (df.where(key_hash.isin(frequent)).groupBy(*keys).agg(
               F.count(F.lit(1)).alias("_n"), F.min(secs).alias("_t0"), F.max(secs).alias("_t1"))
           .where(F.col("_n") > int(hot_rows))
           .select(*keys, "_t0", F.greatest(
               F.lit(1), F.floor((F.col("_t1") - F.col("_t0") + 1) * int(hot_rows) / F.col("_n")))
               .cast("bigint").alias("_width")))
    widened = df.join(bounded_broadcast(hot), keys, "left")
    bucket = F.coalesce(F.floor((secs - F.col("_t0")) / F.col("_width")) + 1, F.lit(0))
    return spread(widened.withColumn(BUCKET, bucket).drop("_width", "_t0"), *keys, BUCKET, rows=rows or 0)


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _cut(bucketed: DataFrame) -> DataFrame:
    """The rows of keys that are cut into several buckets."""
    return bucketed.where(F.col(BUCKET) != 0)


def _join_edges(rows: DataFrame, edges: DataFrame, keys: list[str], hot_rows: int | None) -> DataFrame:
    """Add what the buckets' neighbours say; hot keys have about ``rows / hot_rows`` buckets in all."""
    return rows.join(edges if hot_rows is None else bounded_broadcast(edges), [*keys, BUCKET], "left")


def with_previous(df: DataFrame, key, order: list[str], carry: list[str],
                  time_col: str = "action_time",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  prefix: str = "prev_", hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the row before in key order.

    Rows are ordered by ``order`` within ``key``; the first row of a key gets nulls.
    """
    keys = _as_list(key)
    bucketed = with_buckets(df, keys, time_col, bucket_seconds, hot_rows)
    payload = F.struct(*[F.col(c) for c in carry])
    last_per_bucket = _cut(bucketed).groupBy(*keys, BUCKET).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = last_per_bucket.select(
        *keys, BUCKET,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_edge"))
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    inside = bucketed.withColumn("_prev", F.lag(payload).over(w_in))
    out = _join_edges(inside, carried, keys, hot_rows).withColumn("_prev", F.coalesce("_prev", "_edge"))
    return out.select(*df.columns, *[F.col("_prev")[c].alias(prefix + c) for c in carry])


def with_following(df: DataFrame, key, order: list[str], value: str, n: int,
                   time_col: str = "action_time",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   prefix: str = "next_", hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Add ``next_1 .. next_n``: ``value`` on the 1st..nth rows after each row in key order.

    Past the end of a key's sequence the columns are null.
    """
    keys = _as_list(key)
    if n < 1:
        return df
    bucketed = with_buckets(df, keys, time_col, bucket_seconds, hot_rows)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    heads = (_cut(bucketed).withColumn("_rn", F.row_number().over(w_in)).where(F.col("_rn") <= n)
             .groupBy(*keys, BUCKET)
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("_rn", value))),
                              lambda e: e[value]).alias("_head")))
    w_next = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(1, n)
    halo = heads.select(*keys, BUCKET,
                        F.slice(F.flatten(F.collect_list("_head").over(w_next)), 1, n).alias("_halo"))
    # A value may be null; a struct around it is null only past the bucket's end.
    inside = bucketed.select("*", *[F.lead(F.struct(value), k).over(w_in).alias(f"_lead{k}") for k in range(1, n + 1)])
    left = sum((F.col(f"_lead{k}").isNotNull().cast("int") for k in range(1, n + 1)), F.lit(0))
    nexts = [F.when(F.col(f"_lead{k}").isNotNull(), F.col(f"_lead{k}")[value])
             .otherwise(F.try_element_at(F.col("_halo"), F.lit(k) - left)).alias(f"{prefix}{k}") for k in range(1, n + 1)]
    return _join_edges(inside, halo, keys, hot_rows).select(*df.columns, *nexts)


def running_count(df: DataFrame, key, order: list[str], flag: str, out: str,
                  time_col: str = "action_time",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including each row, per key."""
    keys = _as_list(key)
    bucketed = with_buckets(df, keys, time_col, bucket_seconds, hot_rows)
    hits = F.col(flag).cast("int")
    per_bucket = _cut(bucketed).groupBy(*keys, BUCKET).agg(F.sum(hits).alias("_s"))
    before = per_bucket.select(
        *keys, BUCKET,
        F.sum("_s").over(Window.partitionBy(*keys).orderBy(BUCKET)
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_base"))
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = bucketed.withColumn("_inside_count", F.sum(hits).over(w_in))
    return _join_edges(inside, before, keys, hot_rows).select(
        *df.columns, (F.coalesce("_base", F.lit(0)) + F.col("_inside_count")).cast("int").alias(out))
