"""Shards hold every row once, in a random order, and grow by moving rows into the new shard only."""

from collections import Counter

from pyspark.sql import functions as F

from roadwatch.llm import sharding


def test_every_row_once_in_gapless_slots(spark, scratch):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 90), i % 3) for i in range(3000)] + [(5, "again", None), (5, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    sharding.write_shards(docs, f"{scratch}/a", 6, bucket_bytes=4000)
    read = sharding.read_shards(spark, f"{scratch}/a", docs)
    got = read.withColumn("grown", sharding.grown_shard(F.col("doc.doc_id"), F.col("shard"), 6)).collect()
    assert Counter((r.doc.doc_id, r.doc.text, r.doc.shard) for r in got) == Counter(rows)
    for shard in range(6):
        own = sorted((r.slot, r.doc.doc_id) for r in got if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and 400 < len(own) < 600
        steps = [b > a for (_, a), (_, b) in zip(own, own[1:])]
        assert 0.4 < sum(steps) / len(steps) < 0.6
    seven = {r.doc_id: r.s for r in docs.select("doc_id", sharding.shard_of(F.col("doc_id"), 7, 7).alias("s")).collect()}
    assert all(r.grown == seven[r.doc.doc_id] and r.grown in (r.shard, 6) for r in got)
    assert 300 < sum(r.grown == 6 for r in got) < 560


def test_columns_that_have_no_order(spark, scratch):
    docs = spark.range(60).selectExpr("id as doc_id", "string(id) as text", "map('id', id) as facts", "array(map(id, 'x')) as more")
    for run in "ab":
        sharding.write_shards(docs.repartition(5), f"{scratch}/{run}", 3)
    one, other = ({(r.shard, r.slot): r.doc for r in sharding.read_shards(spark, f"{scratch}/{run}", docs).collect()} for run in "ab")
    assert one == other and sorted(r.facts["id"] for r in one.values()) == list(range(60))


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sharding.write_shards(docs, f"{scratch}/none", 4)
    assert sharding.read_shards(spark, f"{scratch}/none", docs).count() == 0
