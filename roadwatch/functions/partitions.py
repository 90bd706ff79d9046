"""How rows are dealt over tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task sorts so many narrow rows in less than 200 MB.
TASK_ROWS = 1_000_000
# Shuffles into more partitions than this cost more than tasks that spill.
MOST_TASKS = 20_000
# A task sorts so many whole passages in less than 100 MB. A hash map of more rows takes twice the slots.
GROUP_ROWS = 1 << 18
# Values of the hash by which rows are counted to find keys with very many of them.
KEY_HASHES = 1 << 16


def spread(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """Deal the rows by ``columns`` over as many tasks as the session has shuffle partitions.

    Where the number of ``rows`` is known, there are more tasks if each would get over ``TASK_ROWS``.

    Left to itself, adaptive execution merges partitions by their compressed size. Narrow rows
    compress so well that one task then sorts or counts many millions of them. A number of
    partitions that is asked for stays.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, min(-(-rows // TASK_ROWS), MOST_TASKS)), *columns)


def by_group(df: DataFrame, keys: list[str], step: Callable[[DataFrame], DataFrame], in_order: bool = False) -> DataFrame:
    """Apply ``step``, which combines rows with equal ``keys``, to whole groups in tasks of about ``GROUP_ROWS`` rows.

    Where groups are small, combining the rows of each input split first hardly makes them fewer, but holds
    them all in memory. So the rows are dealt over tasks as they are. Keys under a frequent hash may have too
    many rows for one task; their rows are left to ``step`` alone, which combines them before they are shuffled.

    With ``in_order`` each task gets a range of the keys, so a table partitioned by the first key gets few files.
    The rows are counted at once.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES))
    rows, frequent = df.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n"), F.collect_list(F.when(F.col("_n") > GROUP_ROWS, F.col("_hash")))).first()
    tasks = max(1, min(-(-(rows or 0) // GROUP_ROWS), MOST_TASKS))
    usual = df.where(~key_hash.isin(frequent)) if frequent else df
    done = step(usual.repartitionByRange(tasks, *keys) if in_order else usual.repartition(tasks, *keys))
    return done.union(step(df.where(key_hash.isin(frequent)))) if frequent else done
