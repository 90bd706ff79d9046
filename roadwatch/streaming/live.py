"""Live jobs over the passage feed.

Each job is a stream transform plus a retry-safe sink, with its progress and
state in a checkpoint folder so that a stopped job resumes where it left off.
Transforms are shared with the batch path (:mod:`roadwatch.operators.feed`),
so a record is parsed identically live and in a backfill.

Windowed aggregations use event time (``action_time``) with a watermark:
records more than ``lateness`` behind the latest event time seen in earlier
micro-batches may be dropped, which bounds the window state. Results are
written in update mode to a change log whose latest row per key is the
current answer, so windows the watermark has not yet closed are visible too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.feed import FEED_KEY, NORMALIZED_COLUMNS, REJECT_COLUMNS, accepted, \
    classify_feed, rejected
from roadwatch.operators.flow import HLL_LG_K
from roadwatch.operators.tasks import watchlist_plates
from roadwatch.sources.tables import read_watch_plates
from roadwatch.streaming import sinks
from roadwatch.streaming.source import BATCH_INTERVAL

LATENESS = "2 minutes"
PANE = "10 seconds"
PURSUIT_SECONDS = 600
TRACKED_PLATES = 10_000


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: every ``interval``, or once over what is available."""

    interval: str | None = BATCH_INTERVAL
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


LIVE = Trigger()
CATCH_UP = Trigger(interval=None, available_now=True)


def run_batches(stream: DataFrame, checkpoint: str, trigger: Trigger, output_mode: str,
                batch_writer, name: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``batch_writer``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def await_end(*queries: StreamingQuery) -> None:
    """Wait for catch-up queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- transforms ------------------------------------------------------------------------

def normalized_stream(feed: DataFrame) -> DataFrame:
    """Accepted records as typed passages (with arrival time)."""
    return accepted(classify_feed(feed)).select(*NORMALIZED_COLUMNS, "ingest_time")


def congestion_windows(passages: DataFrame, length: str = "60 seconds", slide: str = "10 seconds",
                       lateness: str = LATENESS, time_col: str = "action_time") -> DataFrame:
    """Per monitor and sliding window: speed sum, record count and integer average speed.

    Windows start at whole multiples of ``slide`` since the epoch; a record
    lies in ``length / slide`` windows. There is no row for an empty window.
    Pass ``time_col="ingest_time"`` for arrival-time windows.
    """
    w = F.window(F.col(time_col), length, slide)
    return (passages.withWatermark(time_col, lateness).groupBy(w.alias("w"), "monitor_id")
            .agg(F.sum("speed").cast("bigint").alias("speed_sum"),
                 F.count(F.lit(1)).alias("car_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "monitor_id", "speed_sum", "car_count",
                    F.expr("speed_sum div car_count").alias("avg_speed")))


def speed_panes(passages: DataFrame, pane: str = PANE, lateness: str = LATENESS) -> DataFrame:
    """Per monitor and pane of time: speed sum and record count.

    Panes don't overlap, so each record updates one state row, where sliding windows would take
    one for every window it lies in. :func:`windows_of_panes` puts the windows together.
    """
    return (passages.withWatermark("action_time", lateness).groupBy(F.window("action_time", pane).alias("w"), "monitor_id")
            .agg(F.sum("speed").cast("bigint").alias("speed_sum"), F.count(F.lit(1)).alias("car_count"))
            .select(F.col("w.start").alias("pane_start"), "monitor_id", "speed_sum", "car_count"))


def windows_of_panes(panes: DataFrame, length: str = "60 seconds", slide: str = PANE) -> DataFrame:
    """The rows of :func:`congestion_windows` from the sums of panes that are ``slide`` long."""
    first = F.col("pane_start") - F.expr(f"interval {length}") + F.expr(f"interval {slide}")
    starts = F.sequence(first, F.col("pane_start"), F.expr(f"interval {slide}"))
    return (panes.withColumn("window_start", F.explode(starts)).groupBy("window_start", "monitor_id")
            .agg(F.sum("speed_sum").alias("speed_sum"), F.sum("car_count").alias("car_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"interval {length}")).alias("window_end"),
                    "monitor_id", "speed_sum", "car_count", F.expr("speed_sum div car_count").alias("avg_speed")))


def congestions(windows: DataFrame, slide: str = PANE, slow_below: int = 60, min_cars: int = 2) -> DataFrame:
    """Longest unbroken runs of slow windows at each monitor, with when and how slow they were.

    A window is slow if its average speed is below ``slow_below`` and it holds ``min_cars`` or
    more. A window that is missing or not slow ends the run.
    """
    order = Window.partitionBy("monitor_id").orderBy("window_start")
    slow = windows.where((F.col("avg_speed") < slow_below) & (F.col("car_count") >= min_cars))
    follows = F.lag("window_start").over(order) + F.expr(f"interval {slide}") == F.col("window_start")
    run = F.sum(F.when(follows, 0).otherwise(1)).over(order)
    return slow.withColumn("run", run).groupBy("monitor_id", "run").agg(
        F.min("window_start").alias("start_time"), F.max("window_end").alias("end_time"), F.count(F.lit(1)).alias("window_count"),
        F.min("avg_speed").alias("lowest_avg_speed"), F.max("car_count").alias("max_car_count")).drop("run")


def next_sightings(sightings: DataFrame, seconds: int = PURSUIT_SECONDS) -> DataFrame:
    """For each sighting (car_num, monitor_id, action_time) where its plate was seen next, if within ``seconds``.

    ``to_monitors`` lists all monitors of that next moment; it and ``to_time`` are null without one.
    """
    moments = sightings.groupBy("car_num", "action_time").agg(F.sort_array(F.collect_set(F.struct("monitor_id"))).alias("monitors"))
    then = F.lead(F.struct("action_time", "monitors")).over(Window.partitionBy("car_num").orderBy("action_time"))
    near = F.when(F.unix_seconds(then["action_time"]) - F.unix_seconds("action_time") <= seconds, then)
    return moments.withColumn("then", near).select(
        "car_num", F.col("action_time").alias("from_time"), F.explode("monitors.monitor_id").alias("from_monitor_id"),
        F.col("then.action_time").alias("to_time"), F.col("then.monitors.monitor_id").alias("to_monitors"))


def minute_counts(passages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per monitor and minute: records and exact distinct plates.

    The distinct count keeps each window's plate set in state, which the
    watermark releases once the minute is closed.
    """
    w = F.window("action_time", "1 minute")
    return (passages.withWatermark("action_time", lateness).groupBy(w.alias("w"), "monitor_id")
            .agg(F.count(F.lit(1)).alias("car_count"),
                 F.size(F.collect_set("car_num")).cast("bigint").alias("vehicle_count"))
            .select(F.col("w.start").alias("minute_start"), "monitor_id", "car_count",
                    "vehicle_count"))


def distinct_vehicle_windows(passages: DataFrame, length: str = "10 minutes",
                             lateness: str = LATENESS) -> DataFrame:
    """Per monitor and tumbling window: an HLL estimate of distinct plates."""
    w = F.window("action_time", length)
    return (passages.where(F.col("car_num").isNotNull()).withWatermark("action_time", lateness)
            .groupBy(w.alias("w"), "monitor_id")
            .agg(F.hll_sketch_agg("car_num", HLL_LG_K).alias("sketch"))
            .select(F.col("w.start").alias("window_start"), "monitor_id",
                    F.hll_sketch_estimate("sketch").cast("double").alias("approx_vehicles")))


def plate_shares(passages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per hour: the number of records and a summary of the plates that make up most of them.

    The summary tracks a fixed number of plates, whatever passes. Its counts are off by at most
    0.02 % of the records, and exact while it has room for all plates.
    """
    return (passages.where(F.col("car_num").isNotNull()).withWatermark("action_time", lateness).groupBy(F.window("action_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("hour_records"), F.expr(f"approx_top_k_accumulate(car_num, {TRACKED_PLATES})").alias("plates"))
            .select(F.col("w.start").alias("hour_start"), "hour_records", "plates"))


def frequent_plates(shares: DataFrame) -> DataFrame:
    """Plates with more than 0.2 % of an hour's records, from :func:`plate_shares`.

    Counts may be off by 0.02 % of the records, so plates from 0.175 % on are listed. Hours
    with fewer than 2,000 records are exact, and so is their limit.
    """
    listed = shares.select("hour_start", "hour_records", F.explode(F.expr("approx_top_k_estimate(plates, 1000)")).alias("plate"))
    share = F.col("plate.count") / F.col("hour_records")
    frequent = F.when(F.col("hour_records") < 2000, F.col("plate.count") * 500 > F.col("hour_records")).otherwise(share > 0.00175)
    return listed.where(frequent).select("hour_start", F.col("plate.item").alias("car_num"), F.col("plate.count").alias("car_count"), "hour_records")


def reject_counts(feed: DataFrame) -> DataFrame:
    """Rejected records per arrival hour and reason, however late a record comes in.

    State is one row per hour and reason, so no watermark is needed to bound it.
    """
    bad = rejected(classify_feed(feed))
    w = F.window("ingest_time", "1 hour")
    return (bad.groupBy(w.alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("rejected"))
            .select(F.col("w.start").alias("ingest_hour"), "reason", "rejected"))


def feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct record text with its first delivery and number of copies.

    State holds one row per distinct text seen; keep it in a state store
    that spills (RocksDB) on long-running clusters.
    """
    first = F.min_by(F.struct("feed_offset", "ingest_time", "topic", "kafka_partition"),
                     F.struct("ingest_time", "feed_offset"))
    return (feed.where(F.col("value").isNotNull()).groupBy("value")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("value", F.col("f.feed_offset").alias("first_offset"),
                    F.col("f.ingest_time").alias("first_ingest_time"),
                    F.col("f.topic").alias("first_topic"),
                    F.col("f.kafka_partition").alias("first_partition"), "copies"))


# --- jobs ------------------------------------------------------------------------------

@dataclass(frozen=True)
class Paths:
    """Output and checkpoint folders of one live job."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_parse(feed: DataFrame, paths: Paths, trigger: Trigger = LIVE) -> StreamingQuery:
    """Land accepted records as typed passages and quarantine the rejects, per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_feed(batch).persist()
        try:
            sinks.write_batch(accepted(classified).select(*NORMALIZED_COLUMNS), batch_id,
                              paths.out("passages"))
            sinks.write_batch(rejected(classified).select(*REJECT_COLUMNS), batch_id,
                              paths.out("quarantine"))
        finally:
            classified.unpersist()
    return run_batches(feed, paths.checkpoint("parse"), trigger, "append", write, None)


def start_aggregate(result: DataFrame, paths: Paths, name: str, trigger: Trigger = LIVE,
                    keys: list[str] | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into the change log ``name``.

    Name its ``keys`` to have the log compacted as the job runs.
    """
    return run_batches(result, paths.checkpoint(name), trigger, "update",
                sinks.change_log_writer(paths.out(name), keys))


PANE_KEYS = ["pane_start", "monitor_id"]
PANES = "pane_start timestamp, monitor_id string, speed_sum long, car_count long"


def start_speed_windows(feed: DataFrame, paths: Paths, trigger: Trigger = LIVE) -> StreamingQuery:
    """Keep the sums that the sliding speed windows are made of."""
    return start_aggregate(speed_panes(normalized_stream(feed)), paths, "panes", trigger, PANE_KEYS)


def read_speed_windows(spark: SparkSession, paths: Paths) -> DataFrame:
    """The sliding speed windows as they stand now; the job may be running."""
    return windows_of_panes(sinks.read_latest(spark, paths.out("panes"), spark.createDataFrame([], PANES).schema, PANE_KEYS))


PURSUIT_KEYS = ["car_num", "from_time", "from_monitor_id"]
SIGHTINGS = "car_num string, monitor_id string, action_time timestamp"
PURSUITS = "car_num string, from_time timestamp, from_monitor_id string, to_time timestamp, to_monitors array<string>"


def start_pursuit(feed: DataFrame, watch_list_path: str, paths: Paths, trigger: Trigger = LIVE,
                  seconds: int = PURSUIT_SECONDS) -> StreamingQuery:
    """Follow listed vehicles: store where each was seen next, for every sighting.

    A record may arrive late and stand between two sightings that were paired before. So each
    batch looks at all stored sightings around its own, and writes the next sighting of each of
    them anew; the latest one counts. Batches that run again replace their own rows.
    """
    sightings, pursuits = paths.out("sightings"), paths.out("pursuits")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = watchlist_plates(read_watch_plates(spark, watch_list_path))
        columns = spark.createDataFrame([], SIGHTINGS).schema
        sinks.write_batch(accepted(classify_feed(batch)).join(listed, "car_num", "left_semi").select(*columns.fieldNames()).distinct(), batch_id, sightings)
        stored = spark.read.schema(f"{SIGHTINGS}, {sinks.BATCH_COL} long").parquet(sightings)
        new = stored.where(F.col(sinks.BATCH_COL) == batch_id)
        first, last = new.agg(F.min("action_time"), F.max("action_time")).first()
        reach = F.expr(f"interval {int(seconds)} seconds")
        around = stored.where((F.col(sinks.BATCH_COL) <= batch_id) & F.col("action_time").between(F.lit(first) - reach, F.lit(last) + reach))
        around = around.join(new.select("car_num").distinct(), "car_num", "left_semi")
        sinks.write_batch(next_sightings(around, seconds).where(F.col("from_time") <= F.lit(last)), batch_id, pursuits)

    return run_batches(feed, paths.checkpoint("pursuit"), trigger, "append", write)


def read_pursuits(spark: SparkSession, paths: Paths) -> DataFrame:
    """Pairs of successive sightings of a listed plate as they stand now."""
    latest = sinks.read_latest(spark, paths.out("pursuits"), spark.createDataFrame([], PURSUITS).schema, PURSUIT_KEYS)
    return latest.where(F.col("to_time").isNotNull()).select(
        *PURSUIT_KEYS, "to_time", F.explode("to_monitors").alias("to_monitor_id"),
        (F.unix_seconds("to_time") - F.unix_seconds("from_time")).alias("gap_seconds"))


def start_append(result: DataFrame, paths: Paths, name: str,
                 trigger: Trigger = LIVE) -> StreamingQuery:
    """Run a stateless stream, writing each batch's rows under its batch id into ``name``."""
    return run_batches(result, paths.checkpoint(name), trigger, "append",
                sinks.change_log_writer(paths.out(name)))


def start_quarantine(feed: DataFrame, paths: Paths, trigger: Trigger = LIVE) -> StreamingQuery:
    """Write rejected records with their reason, per batch."""
    bad = rejected(classify_feed(feed)).select(*REJECT_COLUMNS)
    return run_batches(bad, paths.checkpoint("quarantine"), trigger, "append",
                sinks.change_log_writer(paths.out("quarantine")))


def watchlist_alert_writer(watch_list_path: str, alerts_path: str):
    """A ``foreachBatch`` function that re-reads the watch list and writes that batch's alerts.

    The list is read again for every micro-batch, so edits take effect at the
    next batch; an unreadable list fails the batch. Alerts are keyed by batch
    id, so a retried batch replaces its own alerts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        plates = watchlist_plates(read_watch_plates(spark, watch_list_path))
        passages = accepted(classify_feed(batch))
        alerts = passages.join(plates, "car_num", "left_semi").select(
            *ALERT_COLUMNS)
        sinks.write_batch(alerts, batch_id, alerts_path)
    return write


ALERT_COLUMNS = ["feed_offset", "ingest_time", "monitor_id", "camera_id", "car_num", "action_time",
                 "speed", "road_id", "area_id"]


def fixed_watchlist_alerts(feed: DataFrame, plates: DataFrame) -> DataFrame:
    """Alerts against a list that does not change while the job runs.

    A stream-static semi join: the plate list is read once when the query
    starts. Use :func:`start_watchlist` when the list may be edited.
    """
    passages = accepted(classify_feed(feed))
    return passages.join(watchlist_plates(plates), "car_num", "left_semi").select(*ALERT_COLUMNS)


def start_console(result: DataFrame, output_mode: str = "update", trigger: Trigger = LIVE,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Print a live result to the driver's console, for watching a job by eye."""
    writer = result.writeStream.outputMode(output_mode).format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_watchlist(feed: DataFrame, watch_list_path: str, paths: Paths,
                    trigger: Trigger = LIVE) -> StreamingQuery:
    return run_batches(feed, paths.checkpoint("alerts"), trigger, "append",
                watchlist_alert_writer(watch_list_path, paths.out("alerts")))


def land_feed(batch: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Upsert one batch of feed records into the landed table and the quarantine.

    The landed table is partitioned by ``date``. A record lands once per
    (topic, partition, offset): copies within the batch collapse, and keys
    already present are skipped, reading only the batch's date partitions
    and the row groups whose offsets overlap the batch. Running a batch
    again — a retry, a restart or a re-run over the same records — therefore
    leaves both tables unchanged.
    """
    spark = batch.sparkSession
    classified = classify_feed(batch).dropDuplicates(FEED_KEY).persist()
    try:
        bounds = classified.agg(F.min("feed_offset").alias("lo"), F.max("feed_offset").alias("hi"),
                                F.collect_set("date").alias("dates")).collect()[0]
        if bounds["lo"] is None:
            return
        good = accepted(classified).select(*LANDED_COLUMNS)
        bad = rejected(classified).select(*REJECT_COLUMNS)
        _insert_new(spark, good, landed_path, bounds["lo"], bounds["hi"], bounds["dates"], ["date"])
        _insert_new(spark, bad, quarantine_path, bounds["lo"], bounds["hi"], None, [])
    finally:
        classified.unpersist()


LANDED_COLUMNS = ["topic", "kafka_partition", "feed_offset", "date", "monitor_id", "camera_id",
                  "car_num", "action_time", "speed", "road_id", "area_id"]


def _insert_new(spark: SparkSession, rows: DataFrame, path: str, lo: int, hi: int, dates,
                partition_by: list[str]) -> None:
    if sinks.path_exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path).where(
            F.col("feed_offset").between(lo, hi))
        if dates is not None:
            existing = existing.where(F.col("date").isin(list(dates)) if dates else F.lit(False))
        rows = rows.join(existing.select(*FEED_KEY), FEED_KEY, "left_anti")
    # Offsets sorted within each file keep row-group statistics narrow, so the
    # next batch's existence check skips nearly every row group.
    writer = rows.sortWithinPartitions("feed_offset").write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def start_feed_ingest(feed: DataFrame, paths: Paths, trigger: Trigger = LIVE) -> StreamingQuery:
    landed, quarantine = paths.out("landed"), paths.out("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        land_feed(batch, landed, quarantine)
    return run_batches(feed, paths.checkpoint("ingest"), trigger, "append", write)


# The stream results over a whole stored feed, restated in SQL over the classified feed.
CONGESTION_WINDOWS_SQL = """
WITH a AS (SELECT * FROM ({classified}) WHERE reason IS NULL),
w AS (SELECT a.monitor_id, a.speed,
             to_timestamp((floor(epoch(a.action_time) / 10) - k) * 10) AS window_start
      FROM a, range(0, 6) r(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, monitor_id,
       CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS car_count,
       CAST(sum(speed) // count(*) AS BIGINT) AS avg_speed
FROM w GROUP BY window_start, monitor_id
"""

CONGESTIONS_SQL = """
WITH s AS (SELECT *, lag(window_start) OVER (PARTITION BY monitor_id ORDER BY window_start) AS before
           FROM ({windows}) WHERE avg_speed < 60 AND car_count >= 2),
r AS (SELECT *, sum(CASE WHEN before + INTERVAL 10 SECOND = window_start THEN 0 ELSE 1 END)
                    OVER (PARTITION BY monitor_id ORDER BY window_start) AS run FROM s)
SELECT monitor_id, min(window_start) AS start_time, max(window_end) AS end_time, count(*) AS window_count,
       min(avg_speed) AS lowest_avg_speed, max(car_count) AS max_car_count
FROM r GROUP BY monitor_id, run
"""

PURSUITS_SQL = """
WITH s AS (SELECT DISTINCT car_num, monitor_id, action_time FROM ({alerts})),
m AS (SELECT car_num, action_time, lead(action_time) OVER (PARTITION BY car_num ORDER BY action_time) AS then_time
      FROM (SELECT DISTINCT car_num, action_time FROM s))
SELECT a.car_num, a.action_time AS from_time, a.monitor_id AS from_monitor_id, b.action_time AS to_time,
       b.monitor_id AS to_monitor_id, CAST(epoch(b.action_time) - epoch(a.action_time) AS BIGINT) AS gap_seconds
FROM s a JOIN m ON m.car_num = a.car_num AND m.action_time = a.action_time
JOIN s b ON b.car_num = a.car_num AND b.action_time = m.then_time
WHERE epoch(b.action_time) - epoch(a.action_time) <= 600
"""

MINUTE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(action_time) / 60) * 60) AS minute_start, monitor_id, count(*) AS car_count,
       count(DISTINCT car_num) AS vehicle_count
FROM ({classified}) WHERE reason IS NULL GROUP BY 1, 2
"""

REJECT_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(ingest_time) / 3600) * 3600) AS ingest_hour, reason, count(*) AS rejected
FROM ({classified}) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

FEED_DEDUP_SQL = """
SELECT value, arg_min(feed_offset, (ingest_time, feed_offset)) AS first_offset,
       min(ingest_time) AS first_ingest_time,
       arg_min(topic, (ingest_time, feed_offset)) AS first_topic,
       arg_min(kafka_partition, (ingest_time, feed_offset)) AS first_partition, count(*) AS copies
FROM passage_feed WHERE value IS NOT NULL GROUP BY value
"""

WATCHLIST_ALERTS_SQL = """
SELECT feed_offset, ingest_time, monitor_id, camera_id, car_num, action_time, speed, road_id, area_id
FROM ({classified})
WHERE reason IS NULL AND car_num IN (SELECT trim(car_num) FROM watch_plates WHERE trim(car_num) <> '')
"""
