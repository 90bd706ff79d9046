"""How soon a vehicle can get from one checkpoint to the others, judged by the fastest drives seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.tracks import monitor_travel_times
from roadwatch.operators.vehicles import cloned_plates
from roadwatch.session import new_run_dir

REACHED = "monitor_id string, best struct<total_seconds: long, link_count: int>"


def fastest_links(passages: DataFrame, start_date, end_date) -> DataFrame:
    """The shortest time seen from each monitor to the next one; plates that two vehicles carry are left out."""
    cloned = cloned_plates(passages, start_date, end_date).select("car_num")
    return monitor_travel_times(passages.join(cloned, "car_num", "left_anti"), start_date, end_date).select("from_monitor", "to_monitor", "min_seconds")


def reachable_monitors(links: DataFrame, start: str) -> DataFrame:
    """The least total time over links from ``start`` to every monitor it can reach, and the fewest links that take it.

    Starts from the direct links and lengthens all paths by one link at a time until none gets
    faster. Each round is written to the shared work folder, so a lost executor costs one round.
    """
    spark, path = links.sparkSession, new_run_dir(links.sparkSession, "reach")
    links.write.parquet(f"{path}/links")
    links = spark.read.schema("from_monitor string, to_monitor string, min_seconds long").parquet(f"{path}/links")
    reached = spark.createDataFrame([(start, (0, 0))], REACHED)
    state, turn = None, 0
    while True:
        longer = reached.join(links, F.col("monitor_id") == F.col("from_monitor")).select(
            F.col("to_monitor").alias("monitor_id"), F.struct((F.col("best.total_seconds") + F.col("min_seconds")).alias("total_seconds"),
                                                              (F.col("best.link_count") + 1).alias("link_count")).alias("best"))
        reached.union(longer).groupBy("monitor_id").agg(F.min("best").alias("best")).write.parquet(f"{path}/{turn}")
        reached = spark.read.schema(REACHED).parquet(f"{path}/{turn}")
        now = reached.agg(F.count("monitor_id"), F.sum("best.total_seconds"), F.sum("best.link_count")).first()
        if now == state:
            return reached.where(F.col("monitor_id") != start).select("monitor_id", "best.*")
        state, turn = now, turn + 1
