"""Readers for the stored tables.

Each reader takes a path (a Parquet file, or a folder of Parquet files such
as a table partitioned by ``date``) and applies the fixed schema. A date
filter applied later reaches the scan: on a partitioned table it prunes
partitions, on plain files it skips row groups by their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schemas

TABLE_NAMES = ("passages", "monitor_cameras", "areas", "tasks", "watch_plates",
               "passage_feed")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_passages(spark: SparkSession, path: str) -> DataFrame:
    """The passage facts with their fixed nine-column schema."""
    return spark.read.schema(schemas.PASSAGES).parquet(path)


def read_monitor_cameras(spark: SparkSession, path: str) -> DataFrame:
    """The camera registry: the cameras each monitor should have."""
    return spark.read.schema(schemas.MONITOR_CAMERAS).parquet(path)


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """The district dimension (area id and name)."""
    return spark.read.schema(schemas.AREAS).parquet(path)


def read_areas_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The district dimension from a database table, read by position.

    The first column is the area id and the second its name, whatever the
    database calls them.
    """
    raw = spark.read.jdbc(url, table, properties=properties or {})
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(first).cast("string").alias("area_id"),
                      F.col(second).cast("string").alias("area_name"))


def read_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Stored task rows (parameter sets that drive the batch jobs)."""
    return spark.read.schema(schemas.TASKS).parquet(path)


def read_tasks_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Stored task rows from a database table; a later ``task_id`` filter is pushed to it."""
    raw = spark.read.jdbc(url, table, properties=properties or {})
    return raw.select([F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(raw.columns, schemas.TASKS.fields)])


def read_watch_plates(spark: SparkSession, path: str) -> DataFrame:
    """The watch list, one plate per row.

    A Parquet table is read as is; any other path is read as text, one plate
    per line. Reading fails when the path cannot be read.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(schemas.WATCH_PLATES).parquet(path)
    return spark.read.text(path).select(F.col("value").alias("car_num"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored raw passage feed (offset, topic, partition, arrival time, value)."""
    return spark.read.schema(schemas.PASSAGE_FEED).parquet(path)


@dataclass(frozen=True)
class Database:
    """A database reached over JDBC; ``properties`` hold the driver class, user and password."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


class Tables:
    """Lazy access to a folder of stored tables by name.

    With a ``database`` the stored tasks and the areas come from its tables ``tasks`` and
    ``areas``; the large tables are always files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, database: Database | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.database = database

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def passages(self) -> DataFrame:
        return read_passages(self.spark, self.path("passages"))

    def monitor_cameras(self) -> DataFrame:
        return read_monitor_cameras(self.spark, self.path("monitor_cameras"))

    def areas(self) -> DataFrame:
        if self.database:
            return read_areas_jdbc(self.spark, self.database.url, "areas", self.database.properties)
        return read_areas(self.spark, self.path("areas"))

    def tasks(self) -> DataFrame:
        if self.database:
            return read_tasks_jdbc(self.spark, self.database.url, "tasks", self.database.properties)
        return read_tasks(self.spark, self.path("tasks"))

    def watch_plates(self) -> DataFrame:
        return read_watch_plates(self.spark, self.path("watch_plates"))

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("passage_feed"))
