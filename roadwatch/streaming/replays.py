"""The live jobs run over a stored feed table, to completion.

Each function takes ``(spark, tables_dir)``, replays the folder's stored
``passage_feed`` through the same streaming job that runs live (catch-up
trigger instead of the 5-second one), in a fresh folder under the session's
checkpoint folder, and returns the job's final result read back from its
sink. This is how a backfill or a reprocessing run is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators.feed import NORMALIZED_COLUMNS
from roadwatch.session import new_run_dir
from roadwatch.sources.tables import table_path
from roadwatch.streaming import live, sinks, system
from roadwatch.streaming.source import stored_feed_stream


def _paths(spark: SparkSession, label: str) -> live.Paths:
    return live.Paths(new_run_dir(spark, label))


def _aggregate(spark: SparkSession, tables_dir: str, label: str, build, keys: list[str]) -> DataFrame:
    paths = _paths(spark, label)
    result = build(stored_feed_stream(spark, tables_dir))
    live.await_end(live.start_aggregate(result, paths, label, live.CATCH_UP))
    return sinks.read_latest(spark, paths.out(label), result.schema, keys)


def stream_parse_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passages parsed from the live feed (rejects go to the quarantine)."""
    paths = _paths(spark, "parse")
    feed = stored_feed_stream(spark, tables_dir)
    live.await_end(live.start_parse(feed, paths, live.CATCH_UP))
    schema = live.accepted(live.classify_feed(feed)).select(*NORMALIZED_COLUMNS).schema
    return sinks.read_batches(spark, paths.out("passages"), schema)


def stream_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-monitor speed sum, count and average over 60 s windows sliding by 10 s."""
    paths = _paths(spark, "congestion")
    live.await_end(live.start_speed_windows(stored_feed_stream(spark, tables_dir), paths, live.CATCH_UP))
    return live.read_speed_windows(spark, paths)


def stream_monitor_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and minute: records and distinct plates."""
    return _aggregate(spark, tables_dir, "minute_counts",
                      lambda f: live.minute_counts(live.normalized_stream(f)),
                      ["minute_start", "monitor_id"])


def stream_distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitor and 10-minute window: approximate distinct plates."""
    return _aggregate(spark, tables_dir, "distinct_vehicles",
                      lambda f: live.distinct_vehicle_windows(live.normalized_stream(f)),
                      ["window_start", "monitor_id"])


def stream_frequent_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates that make up an unusually large share of an hour's records."""
    return live.frequent_plates(_aggregate(spark, tables_dir, "plate_shares", lambda f: live.plate_shares(live.normalized_stream(f)), ["hour_start"]))


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed records per arrival hour and reason."""
    return _aggregate(spark, tables_dir, "reject_counts", live.reject_counts,
                      ["ingest_hour", "reason"])


def stream_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record text: first delivery and number of copies."""
    return _aggregate(spark, tables_dir, "feed_dedup", live.feed_dedup, ["value"])


def stream_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted live passage of a watch-listed plate."""
    paths = _paths(spark, "watchlist")
    feed = stored_feed_stream(spark, tables_dir)
    live.await_end(live.start_watchlist(feed, table_path(tables_dir, "watch_plates"), paths,
                                        live.CATCH_UP))
    schema = live.accepted(live.classify_feed(feed)).select(*live.ALERT_COLUMNS).schema
    return sinks.read_batches(spark, paths.out("alerts"), schema)


def live_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch-list alert job; alerts are keyed by micro-batch."""
    return stream_watchlist(spark, tables_dir)


def live_speed_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window speeds per monitor, with rejected records quarantined alongside."""
    paths = _paths(spark, "speed_windows")
    q1 = live.start_speed_windows(stored_feed_stream(spark, tables_dir), paths, live.CATCH_UP)
    q2 = live.start_quarantine(stored_feed_stream(spark, tables_dir), paths, live.CATCH_UP)
    live.await_end(q1, q2)
    return live.read_speed_windows(spark, paths)


def live_congestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where traffic was congested, from when to when and how slow, from the live speed windows."""
    return live.congestions(live_speed_windows_job(spark, tables_dir))


def live_pursuit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-listed vehicles from checkpoint to checkpoint: successive sightings within 10 minutes."""
    paths = _paths(spark, "pursuit")
    feed = stored_feed_stream(spark, tables_dir)
    live.await_end(live.start_pursuit(feed, table_path(tables_dir, "watch_plates"), paths, live.CATCH_UP))
    return live.read_pursuits(spark, paths)


def live_roads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live system over the stored feed: records, rejects and alerts per topic and partition."""
    paths = _paths(spark, "roads")
    feed = stored_feed_stream(spark, tables_dir)
    live.await_end(*system.start_system(feed, table_path(tables_dir, "watch_plates"), paths, live.CATCH_UP))
    return system.feed_accounts(spark, paths)


def feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed, date-partitioned passage table: one row per feed key."""
    paths = _paths(spark, "ingest")
    feed = stored_feed_stream(spark, tables_dir)
    live.await_end(live.start_feed_ingest(feed, paths, live.CATCH_UP))
    schema = live.accepted(live.classify_feed(feed)).select(*live.LANDED_COLUMNS).schema
    if not sinks.path_exists(spark, paths.out("landed")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.out("landed")).select(*live.LANDED_COLUMNS)
