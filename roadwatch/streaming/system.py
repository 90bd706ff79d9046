"""The whole live system: speed windows, watch-list alerts, and an account of every record.

Start it over Kafka topics, or over a folder that feed files are put into::

    python -m roadwatch.streaming.system --kafka host:9092 --watch-list /data/watch_plates.parquet --out /data/live
    python -m roadwatch.streaming.system --feed /data/feed --watch-list /data/watch_plates.parquet --out /data/live

Started again with the same ``--out`` it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.feed import REJECT_COLUMNS, classify_feed
from roadwatch.operators.tasks import watchlist_plates
from roadwatch.sources.tables import read_watch_plates
from roadwatch.streaming import live, sinks
from roadwatch.streaming.source import FEED_TOPICS, file_feed, kafka_feed

ACCOUNTS = "topic string, kafka_partition int, records long, rejected long, alerts long, last_offset long"


def start_system(feed: DataFrame, watch_list_path: str, paths: live.Paths,
                 trigger: live.Trigger = live.LIVE) -> list[StreamingQuery]:
    """Start both queries: ``panes`` (read by :func:`live.read_speed_windows`), and ``alerts`` with ``quarantine`` and ``accounts``.

    Alerts, rejects and counts of a micro-batch come from one pass over it and are stored
    under its batch id, so a batch that is run again replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        plates = watchlist_plates(read_watch_plates(batch.sparkSession, watch_list_path)).withColumn("listed", F.lit(True))
        records = classify_feed(batch).join(plates, "car_num", "left").persist()
        bad = F.col("reason").isNotNull()
        alert = ~bad & F.col("listed").isNotNull()
        try:
            sinks.write_batch(records.where(alert).select(*live.ALERT_COLUMNS), batch_id, paths.out("alerts"))
            sinks.write_batch(records.where(bad).select(*REJECT_COLUMNS), batch_id, paths.out("quarantine"))
            counts = records.groupBy("topic", "kafka_partition").agg(
                F.count(F.lit(1)).alias("records"), F.count_if(bad).alias("rejected"),
                F.count_if(alert).alias("alerts"), F.max("feed_offset").alias("last_offset"))
            sinks.write_batch(counts, batch_id, paths.out("accounts"))
        finally:
            records.unpersist()

    return [live.start_speed_windows(feed, paths, trigger),
            live.run_batches(feed, paths.checkpoint("records"), trigger, "append", write)]


def feed_accounts(spark: SparkSession, paths: live.Paths) -> DataFrame:
    """Per topic and partition: records read, rejected and alerted so far, and the last offset."""
    empty = spark.createDataFrame([], ACCOUNTS)
    return sinks.read_batches(spark, paths.out("accounts"), empty.schema).groupBy("topic", "kafka_partition").agg(
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected"), F.sum("alerts").alias("alerts"),
        F.max("last_offset").alias("last_offset"))


FEED_ACCOUNTS_SQL = """
SELECT topic, kafka_partition, count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND car_num IN ({watchlist_plates})) AS alerts,
       max(feed_offset) AS last_offset
FROM ({classified}) WHERE topic IN ('road_passages', 'road_passages_east') GROUP BY topic, kafka_partition
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the live traffic system.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the feed")
    source.add_argument("--feed", help="folder of feed files")
    parser.add_argument("--topics", default=",".join(FEED_TOPICS), help="comma-separated topics")
    parser.add_argument("--watch-list", required=True, help="table or text file of listed plates")
    parser.add_argument("--out", required=True, help="folder of results and progress")
    parser.add_argument("--catch-up", action="store_true", help="stop once everything available is read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("roadwatch-live").getOrCreate()
    feed = kafka_feed(spark, args.kafka, args.topics) if args.kafka else file_feed(spark, args.feed, topics=args.topics)
    paths = live.Paths(args.out)
    queries = start_system(feed, args.watch_list, paths, live.CATCH_UP if args.catch_up else live.LIVE)
    if args.catch_up:
        live.await_end(*queries)
        feed_accounts(spark, paths).orderBy("topic", "kafka_partition").show(truncate=False)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
