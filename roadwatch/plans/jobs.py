"""Task-driven batch jobs.

A job looks up its stored task, decodes the parameters (the one row brought
to the driver), computes its outputs as Spark plans over the range-pruned
passages, and stores every output in its result table tagged with the task
id. A task with a missing parameter fails before anything is written.

Run a stored task from the command line::

    python -m roadwatch.plans.jobs --tables /data/tables --results /data/results --task-id 1017

With ``--database jdbc:...`` the tasks and areas are read from a database and the results
are stored there too.

(on a cluster, ship the package with ``spark-submit --py-files`` and call ``main``).
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch import schemas
from roadwatch.operators import areas as area_ops
from roadwatch.operators import health, quality, sampling, speed, tracks
from roadwatch.operators.tasks import TaskParams, load_task_params
from roadwatch.plans import sinks
from roadwatch.plans.sinks import DatabaseStore, ResultStore
from roadwatch.session import new_run_dir
from roadwatch.sources import Database, Tables

DEFAULT_SEED = 42
Store = ResultStore | DatabaseStore


def _schema_without_task(df: DataFrame) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != "task_id"] +
                        [T.StructField("task_id", T.LongType())])


def checkpoint_flow_job(tables: Tables, store: Store, task_id: int) -> DataFrame:
    """Monitor health, the busiest monitors with their passages, and the fastest passages.

    Writes ``monitor_state``, ``topn_monitor_car_count``,
    ``topn_monitor_detail_info`` and ``top10_speed_detail``; returns the
    stored ``monitor_state`` row. The outputs read the passages separately,
    each scan pruned to its own columns and the task's dates.
    """
    p = load_task_params(tables.tasks(), task_id).require("start_date", "end_date", "top_num")
    passages, registry = tables.passages(), tables.monitor_cameras()
    state = health.network_health(passages, registry, p.start_date, p.end_date)
    top = health.top_monitors(passages, registry, p.start_date, p.end_date, p.top_num)
    details = health.top_monitor_details(passages, registry, p.start_date, p.end_date,
                                         p.top_num, p.task_id).drop("task_id")
    fastest = speed.fastest_passages(passages, p.start_date, p.end_date, p.task_id) \
        .drop("task_id", "speed_rank")
    store.replace(sinks.MONITOR_STATE, state, p.task_id)
    store.replace(sinks.TOP_MONITOR_COUNTS, top, p.task_id)
    store.replace(sinks.TOP_MONITOR_DETAILS, details, p.task_id)
    store.replace(sinks.FASTEST_DETAILS, fastest, p.task_id)
    return store.read(sinks.MONITOR_STATE, _schema_without_task(state), p.task_id)


def vehicle_sampling_job(tables: Tables, store: Store, task_id: int,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw the hour-stratified sample, then store it, its vehicles' passages and tracks.

    The sample is written first and read back, so the detail and track
    tables are built from exactly the stored sample without recomputing it.
    """
    p = load_task_params(tables.tasks(), task_id).require("start_date", "end_date", "extract_num")
    passages = tables.passages()
    sample = sampling.stratified_vehicle_sample(passages, p.start_date, p.end_date,
                                                p.extract_num, seed)
    store.replace(sinks.SAMPLED_VEHICLES, sample, p.task_id)
    stored = store.read(sinks.SAMPLED_VEHICLES, _schema_without_task(sample), p.task_id)
    rows = sampling.sampled_passages(passages, stored, p.start_date, p.end_date)
    store.replace(sinks.SAMPLED_DETAILS, health.detail_rows(rows, p.task_id).drop("task_id"),
                  p.task_id)
    store.replace(sinks.VEHICLE_TRACKS,
                  sampling.newest_first_tracks(rows, p.task_id).drop("task_id"), p.task_id)
    return stored.select("task_id", "car_num", "hour_date", "date_hour")


def area_ranking_job(tables: Tables, store: Store, task_id: int,
                     areas: DataFrame | None = None, k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each area with grades and per-monitor breakdown.

    ``areas`` is the area dimension (for instance read from a database with
    :func:`roadwatch.sources.read_areas_jdbc`); the stored table is used when
    it is not given. The ranking is stored in ``area_top3_road`` and published
    to SQL as the view ``area_top3_road_<task_id>``.
    """
    p = load_task_params(tables.tasks(), task_id).require("start_date", "end_date")
    dim = areas if areas is not None else tables.areas()
    ranking = area_ops.area_top_roads(tables.passages(), dim, p.start_date, p.end_date, k)
    store.replace(sinks.AREA_TOP_ROADS, ranking, p.task_id)
    stored = store.read(sinks.AREA_TOP_ROADS, _schema_without_task(ranking), p.task_id)
    stored.createOrReplaceTempView(f"{sinks.AREA_TOP_ROADS}_{p.task_id}")
    return stored


def route_conversion_job(tables: Tables, store: Store, task_id: int) -> DataFrame:
    """Per-vehicle route matches and the step-by-step conversion of the task's route."""
    p = load_task_params(tables.tasks(), task_id).require("start_date", "end_date", "road_flow")
    if not [m for m in p.road_flow if m]:
        raise ValueError(f"task {task_id} has an empty route")
    matches = tracks.route_matches(tables.passages(), p.start_date, p.end_date, p.road_flow)
    store.replace(sinks.ROUTE_MATCHES, matches, p.task_id)
    stored_matches = store.read(sinks.ROUTE_MATCHES, _schema_without_task(matches), p.task_id)
    conversion = tracks.route_conversion_from_matches(stored_matches.drop("task_id"), p.road_flow)
    store.replace(sinks.ROUTE_CONVERSION, conversion, p.task_id)
    return store.read(sinks.ROUTE_CONVERSION, _schema_without_task(conversion), p.task_id)


JOBS: dict[str, Callable[..., DataFrame]] = {
    schemas.TASK_TYPE_MONITOR_FLOW: checkpoint_flow_job,
    schemas.TASK_TYPE_VEHICLE_SAMPLE: vehicle_sampling_job,
    schemas.TASK_TYPE_AREA_TOP_ROADS: area_ranking_job,
    schemas.TASK_TYPE_ROUTE_CONVERSION: route_conversion_job,
}


def run_task(tables: Tables, store: Store, task_id: int) -> DataFrame:
    """Run the job named by the stored task's type with that task's parameters."""
    p: TaskParams = load_task_params(tables.tasks(), task_id)
    job = JOBS.get(p.task_type or "")
    if job is None:
        raise ValueError(f"task {task_id} has unknown type {p.task_type!r}")
    return job(tables, store, task_id)


RUN_SCHEMA = "task_id bigint, task_type string, outcome string, result_rows bigint, error string"


def run_tasks(tables: Tables, store: Store, statuses: tuple[str, ...] = ("new",),
              task_types: Collection[str] = tuple(JOBS), side_by_side: int = 3) -> DataFrame:
    """Run every stored task with one of ``statuses`` and ``task_types``; one outcome row per task.

    Up to ``side_by_side`` tasks run at a time, so that one fills the cores another leaves idle.
    A task that fails (missing or unreadable parameters) is reported with its
    error and leaves no result rows; the other tasks still run.
    """
    spark = tables.spark
    todo = (tables.tasks().where(F.col("task_status").isin(*statuses) & F.col("task_type").isin(*task_types))
            .select("task_id", "task_type").orderBy("task_id").collect())

    def run(row) -> tuple:
        try:
            produced = run_task(tables, store, row["task_id"]).count()
            return row["task_id"], row["task_type"], "finished", produced, None
        except (ValueError, LookupError, PySparkException) as err:
            return row["task_id"], row["task_type"], "failed", None, str(err)

    with ThreadPoolExecutor(side_by_side) as pool:
        return spark.createDataFrame([*pool.map(run, todo)], RUN_SCHEMA)


DATABASE_RESULTS = {
    schemas.TASK_TYPE_MONITOR_FLOW: (sinks.MONITOR_STATE, sinks.TOP_MONITOR_COUNTS, sinks.TOP_MONITOR_DETAILS, sinks.FASTEST_DETAILS),
    schemas.TASK_TYPE_VEHICLE_SAMPLE: (sinks.SAMPLED_VEHICLES, sinks.SAMPLED_DETAILS, sinks.VEHICLE_TRACKS),
}


def rebuild_result_database(tables: Tables, store: DatabaseStore) -> DataFrame:
    """Run every finished flow and sampling task again and count what the database then holds of each.

    Returns task_id, table_name and row_count: one row for each result table of each task that
    ran, also if the task has no rows there. Tasks that fail have none.
    """
    outcomes = run_tasks(tables, store, ("finished",), DATABASE_RESULTS).where("outcome = 'finished'").collect()
    expected = tables.spark.createDataFrame(
        [(row["task_id"], name) for row in outcomes for name in DATABASE_RESULTS[row["task_type"]]], "task_id long, table_name string")
    if not outcomes:
        return expected.withColumn("row_count", F.lit(0).cast("long"))
    counts = [store.row_counts(name) for kind in {row["task_type"] for row in outcomes} for name in DATABASE_RESULTS[kind]]
    return (expected.join(reduce(DataFrame.union, counts), ["task_id", "table_name"], "left")
            .select("task_id", "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count")))


def dedupe_passages_table(passages: DataFrame, path: str) -> None:
    """Write the passages with replayed rows removed, as a new table partitioned by date.

    ``path`` must not exist yet; an existing table is never overwritten.
    """
    quality.dedupe_passages(passages).write.mode("errorifexists").partitionBy("date").parquet(path)


# --- ready-to-run forms over a tables folder ---------------------------------------------

def _standing_job(spark: SparkSession, tables_dir: str, task_type: str, label: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    store = ResultStore(spark, new_run_dir(spark, label))
    return JOBS[task_type](tables, store, schemas.STANDING_TASKS[task_type])


def run_checkpoint_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run the standing monitor-flow task into a fresh result folder."""
    return _standing_job(spark, tables_dir, schemas.TASK_TYPE_MONITOR_FLOW, "checkpoint_flow")


def run_vehicle_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run the standing vehicle-sample task into a fresh result folder."""
    return _standing_job(spark, tables_dir, schemas.TASK_TYPE_VEHICLE_SAMPLE, "vehicle_sampling")


def run_area_ranking(spark: SparkSession, tables_dir: str, areas: DataFrame | None = None) -> DataFrame:
    """Re-run the standing area task, optionally with a given area dimension."""
    tables = Tables(spark, tables_dir)
    store = ResultStore(spark, new_run_dir(spark, "area_ranking"))
    task_id = schemas.STANDING_TASKS[schemas.TASK_TYPE_AREA_TOP_ROADS]
    return area_ranking_job(tables, store, task_id, areas)


def run_route_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run the standing route task into a fresh result folder."""
    return _standing_job(spark, tables_dir, schemas.TASK_TYPE_ROUTE_CONVERSION, "route_conversion")


def run_new_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every task waiting with status ``new``; one outcome row per task."""
    return run_tasks(Tables(spark, tables_dir), ResultStore(spark, new_run_dir(spark, "tasks")))


def dedupe_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the de-duplicated passages as a date-partitioned table and read it back."""
    path = f"{new_run_dir(spark, 'dedupe')}/passages"
    dedupe_passages_table(Tables(spark, tables_dir).passages(), path)
    return spark.read.schema(schemas.PASSAGES).parquet(path).select(*schemas.PASSAGE_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a stored traffic analytics task.")
    parser.add_argument("--tables", required=True, help="folder of the stored tables")
    parser.add_argument("--results", help="folder of the result tables; default: the database")
    parser.add_argument("--database", help="JDBC URL of the database with the tables tasks and areas")
    parser.add_argument("--database-properties", help="JSON file with the driver class, user and password")
    parser.add_argument("--task-id", type=int, help="task to run; default: every new task")
    parser.add_argument("--rebuild", action="store_true",
                        help="run every finished flow and sampling task again and store the results in the database")
    args = parser.parse_args(argv)
    if not (args.results or args.database):
        parser.error("name a folder for the results, or a database")
    if args.rebuild and (args.results or args.task_id is not None):
        parser.error("--rebuild runs all finished tasks into the database")
    properties = {}
    if args.database_properties:
        with open(args.database_properties, encoding="utf-8") as file:
            properties = json.load(file)
    spark = SparkSession.builder.appName("roadwatch-task").getOrCreate()
    database = Database(args.database, properties) if args.database else None
    tables = Tables(spark, args.tables, database)
    store = ResultStore(spark, args.results) if args.results else DatabaseStore(spark, database)
    if args.rebuild:
        rebuild_result_database(tables, store).orderBy("task_id", "table_name").show(1000, truncate=False)
    elif args.task_id is None:
        run_tasks(tables, store).show(truncate=False)
    else:
        run_task(tables, store, args.task_id).show(truncate=False)


if __name__ == "__main__":
    main()
