"""Shuffled shards of a corpus that is larger than memory, in two passes.

The first pass scatters records over buckets by seeded hashes of their ids; the second
draws a random order within each bucket (``shuffle`` swaps each place with a random one
not yet settled) and writes it. Buckets hold about ``bucket_bytes`` each, whatever the
size of the corpus, and the number of tasks grows with it, so each holds a few.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_BYTES = 16
#: Records that one task holds, about.
TASK_BYTES = 64 << 20


def record_bytes(text: Column) -> Column:
    """What a record takes: the UTF-8 bytes of its text, none for null, and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def _weight(doc_id: Column, shard: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, shard.cast("int"), F.lit(seed))


def shard_of(doc_id: Column, shards: int, seed: int) -> Column:
    """The shard with the largest hash for this id. With one more shard, rows only ever move into that one."""
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(_weight(doc_id, s, seed).alias("weight"), s.alias("shard")))
    return F.array_max(ranked)["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 7, bucket_bytes: int = 8 << 20) -> None:
    """Write every row of ``docs`` to one of ``shards`` shards, in random order within it.

    ``docs`` needs doc_id and text. The table at ``path``, which must be new, has shard,
    slot (the place in the shard, from 0 without gaps) and ``doc`` (the whole row, whatever
    its columns are called). The shard depends on doc_id, ``shards`` and ``seed`` alone; rows
    that repeat an id share a shard and keep a slot each. Null texts are kept. An empty
    table writes no rows.
    """
    total = docs.agg(F.sum(record_bytes(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    placed = docs.select(
        shard_of(docs["doc_id"], shards, seed).alias("shard"),
        F.pmod(F.xxhash64(docs["doc_id"], F.lit(seed), F.lit("bucket")), F.lit(buckets)).alias("bucket"),
        F.struct(F.xxhash64(docs["doc_id"], docs["text"]).alias("name"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")).alias("record"))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")
    first_slot = placed.groupBy("shard", "bucket").count().select("shard", "bucket", before.alias("first_slot"))
    # Records arrive in any order. Sorted by name first, whatever their columns hold, they are shuffled alike each time.
    by_name = lambda a, b: F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0)
    mixed = (placed.repartition(tasks, "shard", "bucket").groupBy("shard", "bucket")
             .agg(F.shuffle(F.array_sort(F.collect_list("record"), by_name), seed).alias("records")))
    (mixed.join(first_slot, ["shard", "bucket"]).select("shard", "first_slot", F.posexplode("records").alias("place", "record"))
     .select("shard", (F.col("first_slot") + F.col("place")).alias("slot"), "record.doc")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The written shards; ``docs`` gives the columns, so that a table without rows can be read too."""
    row = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")).schema["doc"].dataType.simpleString()
    return spark.read.schema(f"slot long, doc {row}, shard int").parquet(path)


def grown_shard(doc_id: Column, shard: Column, shards: int, seed: int = 7) -> Column:
    """Where a row would go with one more shard: it stays, or moves to the new one."""
    return F.when(_weight(doc_id, F.lit(shards), seed) > _weight(doc_id, shard, seed), F.lit(shards)).otherwise(shard)
