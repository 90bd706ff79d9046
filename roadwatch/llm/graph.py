"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import new_run_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node a with the smallest of itself and its neighbours b."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest one."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    return both.join(_to_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest one."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return (down.join(_to_smallest(down), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, the root being the smallest node it can reach.

    ``links`` has two columns of ids. Alternates two contractions until nothing changes,
    which takes about as many rounds as the longest path has binary digits. Each round
    is written to the shared work folder, so a lost executor costs one round at most.
    Roots themselves are listed too. Links with a null end or of a node to itself are ignored.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "components")
    links.toDF("a", "b").filter("a <> b").write.parquet(f"{path}/links")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links")
    state, turn = None, 0
    while True:
        _small_star(_large_star(links)).write.parquet(f"{path}/{turn}")
        links = spark.read.schema("a long, b long").parquet(f"{path}/{turn}")
        now = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.toDF("node", "root").union(links.select("b", "b").distinct())
        state, turn = now, turn + 1
