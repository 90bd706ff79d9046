"""The live passage feed as a streaming DataFrame.

In production the feed is a set of Kafka topics; the Kafka connector is then
on the classpath and :func:`kafka_feed` reads it. A folder of stored feed
files (for instance a landed copy of the topics) replays through
:func:`file_feed` with the same columns, so every live job also runs over
stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas

FEED_TOPICS = ("road_passages", "road_passages_east")
BATCH_INTERVAL = "5 seconds"


def topic_list(topics: str | tuple[str, ...] | list[str]) -> list[str]:
    """Topics given as a comma-separated string or a sequence, trimmed, empties dropped."""
    parts = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in parts if t.strip()]


def kafka_feed(spark: SparkSession, bootstrap_servers: str,
               topics: str | tuple[str, ...] = FEED_TOPICS, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read the feed topics from Kafka; the record value is kept as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topic_list(topics)))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("feed_offset"), "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value").cast("string").alias("value"))


def file_feed(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
              topics: str | tuple[str, ...] = FEED_TOPICS,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored feed files from ``folder`` (those matching ``file_pattern``) as a stream.

    New files that appear in the folder are picked up by later micro-batches.
    Only the listed topics are kept.
    """
    reader = (spark.readStream.schema(schemas.PASSAGE_FEED)
              .option("pathGlobFilter", file_pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).where(F.col("topic").isin(*topic_list(topics)))


def stored_feed_stream(spark: SparkSession, tables_dir: str,
                       topics: str | tuple[str, ...] = FEED_TOPICS) -> DataFrame:
    """The stored ``passage_feed`` table of a tables folder, replayed as a stream."""
    return file_feed(spark, tables_dir, "passage_feed.parquet", topics)
