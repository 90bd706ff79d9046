"""Area and road flow: counts per area name and road with a per-monitor
breakdown, their grades and ranking, and the skew-tolerant variants.

Every count is a native aggregate, so Spark combines partial counts on the
map side before shuffling; the per-monitor breakdown is first counted per
(area, road, monitor) and only the small counted rows are collected into the
breakdown text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import bands, records
from roadwatch.functions.text import join_sorted_entries
from roadwatch.operators.passages import passages_in_range, with_area_names

GROUP_KEYS = ["area_name", "road_id"]


def _counts_with_breakdown(per_monitor: DataFrame, count_col: str = "n") -> DataFrame:
    """Collapse (area_name, road_id, monitor_id, n) rows into one row per area-road.

    ``monitor_infos`` lists ``monitor_id=n`` sorted by monitor id, joined by ``|``.
    """
    return (per_monitor.groupBy(*GROUP_KEYS).agg(
        F.sum(count_col).cast("bigint").alias("car_count"),
        join_sorted_entries(F.collect_list(F.struct(F.col("monitor_id").alias("k"),
                                                    F.col(count_col).alias("v"))),
                            "k", "v").alias("monitor_infos")))


def area_road_flow_from_enriched(enriched: DataFrame) -> DataFrame:
    per_monitor = enriched.groupBy(*GROUP_KEYS, "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    return _counts_with_breakdown(per_monitor)


def area_road_flow(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Passages per (area_name, road_id) in range, with a sorted per-monitor breakdown.

    Areas that share a name form one group; a null road is its own group.
    """
    kept = passages_in_range(passages, start_date, end_date) \
        .select("area_id", "road_id", "monitor_id")
    return area_road_flow_from_enriched(with_area_names(kept, areas))


AREA_ROAD_FLOW_SQL = """
WITH e AS (
  SELECT a.area_name, p.road_id, p.monitor_id
  FROM passages p JOIN areas a
    ON (CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END)
     = (CASE WHEN length(a.area_id) >= 2 THEN a.area_id ELSE lpad(a.area_id, 2, '0') END)
  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}'),
m AS (SELECT area_name, road_id, monitor_id, count(*) AS n FROM e GROUP BY ALL)
SELECT area_name, road_id, CAST(sum(n) AS BIGINT) AS car_count,
       string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos
FROM m GROUP BY area_name, road_id
"""


def with_flow_level(flow: DataFrame) -> DataFrame:
    return flow.withColumn("flow_level", bands.flow_level(F.col("car_count")))


def area_road_flow_levels(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Every area-road group of the range graded A/B/C/D by its passage count."""
    return with_flow_level(area_road_flow(passages, areas, start_date, end_date))


AREA_ROAD_FLOW_LEVELS_SQL = """
SELECT *, CASE WHEN car_count > 170 THEN 'A LEVEL'
               WHEN car_count >= 161 THEN 'B LEVEL'
               WHEN car_count >= 151 THEN 'C LEVEL'
               ELSE 'D LEVEL' END AS flow_level
FROM ({area_road_flow})
"""


def rank_top_roads(levels: DataFrame, k: int = 3) -> DataFrame:
    """Keep the groups ranked ``<= k`` by passages within their area; ties share a rank.

    The ranked table has one row per area-road group, so it is small.
    """
    w = Window.partitionBy("area_name").orderBy(F.col("car_count").desc())
    return (levels.withColumn("road_rank", F.rank().over(w))
            .where(F.col("road_rank") <= k))


def area_top_roads(passages: DataFrame, areas: DataFrame, start_date, end_date,
                   k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each area by passages in range, ties included."""
    return rank_top_roads(area_road_flow_levels(passages, areas, start_date, end_date), k)


AREA_TOP_ROADS_SQL = """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY area_name ORDER BY car_count DESC) AS INTEGER) AS road_rank
  FROM ({area_road_flow_levels}))
WHERE road_rank <= {k}
"""


def composite_key_flow(passages: DataFrame, start_date, end_date, sep: str = "_") -> DataFrame:
    """Passages per ``area_id + sep + road_id`` as stored; a null part gives a null key."""
    kept = passages_in_range(passages, start_date, end_date)
    return (kept.groupBy(F.concat(F.col("area_id"), F.lit(sep), F.col("road_id")).alias("flow_key"))
            .agg(F.count(F.lit(1)).alias("car_count")))


COMPOSITE_KEY_FLOW_SQL = """
SELECT area_id || '_' || road_id AS flow_key, count(*) AS car_count
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1
"""


def salted_flow(passages: DataFrame, areas: DataFrame, start_date, end_date,
                salts: int = 16) -> DataFrame:
    """Area-road flow that stays balanced when one key carries a large share of rows.

    Each row gets a salt in ``[0, salts)`` from a hash of its own columns (so a
    retried task salts identically); counts are taken per salted key, then the
    salt is dropped and the partial counts summed. The result equals
    :func:`area_road_flow` for every salt count.
    """
    if not 1 <= salts <= 1000:
        raise ValueError("salts must lie between 1 and 1000")
    kept = passages_in_range(passages, start_date, end_date) \
        .select("passage_id", "action_time", "area_id", "road_id", "monitor_id")
    enriched = with_area_names(kept, areas).withColumn(
        "salt", F.pmod(F.xxhash64("passage_id", "action_time"), F.lit(salts)))
    salted = enriched.groupBy(*GROUP_KEYS, "monitor_id", "salt").agg(F.count(F.lit(1)).alias("n"))
    per_monitor = salted.groupBy(*GROUP_KEYS, "monitor_id").agg(F.sum("n").alias("n"))
    return _counts_with_breakdown(per_monitor)


def daily_area_road_counts(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Per-day partial count maps: (date, area_name, road_id, monitor_infos).

    These are the increments a daily load produces; :func:`merge_value_counts`
    folds any set of them into range totals without rescanning passages.
    """
    kept = passages_in_range(passages, start_date, end_date) \
        .select("date", "area_id", "road_id", "monitor_id")
    enriched = with_area_names(kept, areas)
    per_monitor = enriched.groupBy("date", *GROUP_KEYS, "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_monitor.groupBy("date", *GROUP_KEYS).agg(
        join_sorted_entries(F.collect_list(F.struct(F.col("monitor_id").alias("k"),
                                                    F.col("n").alias("v"))),
                            "k", "v").alias("monitor_infos")))


def explode_value_counts(df: DataFrame, keys: list[str], record_col: str) -> DataFrame:
    """One row per entry of a packed count record: (keys..., monitor_id, n).

    ``id=n`` weighs n, a bare ``id`` weighs 1; empty or null entries and
    entries whose weight is not an integer are skipped.
    """
    e = F.col("entry")
    exploded = df.select(*keys, F.explode(records.entries(F.col(record_col))).alias("entry"))
    weighted = exploded.select(
        *keys,
        records.entry_key(F.trim(e)).alias("monitor_id"),
        F.when(records.entry_has_value(e), records.entry_count(e)).otherwise(F.lit(1).cast("bigint"))
        .alias("n"),
        F.trim(e).alias("entry"))
    return (weighted.where((F.col("entry") != "") & F.col("n").isNotNull()
                           & (F.col("monitor_id") != ""))
            .drop("entry"))


def merge_value_counts(partials: DataFrame, keys: list[str] | None = None,
                       record_col: str = "monitor_infos") -> DataFrame:
    """Merge partial ``id=n|id=n`` maps into one total map per key.

    Counts of the same id are summed across partial rows; the output lists
    ``id=total`` sorted by id and ``car_count`` is the sum of all weights.
    """
    keys = keys or GROUP_KEYS
    weighted = explode_value_counts(partials, keys, record_col)
    per_id = weighted.groupBy(*keys, "monitor_id").agg(F.sum("n").alias("n"))
    return per_id.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("car_count"),
        join_sorted_entries(F.collect_list(F.struct(F.col("monitor_id").alias("k"),
                                                    F.col("n").alias("v"))),
                            "k", "v").alias(record_col))


def unpack_monitor_infos(flow: DataFrame, keys: list[str] | None = None,
                         record_col: str = "monitor_infos") -> DataFrame:
    """One row per (keys..., monitor_id) of a packed count record.

    Entries are ``key=value``; when a key repeats the first well-formed entry
    wins; entries without ``=`` or with a non-integer value are skipped.
    """
    keys = keys or GROUP_KEYS
    e = F.col("entry")
    exploded = flow.select(*keys, F.posexplode(records.entries(F.col(record_col)))
                           .alias("pos", "entry"))
    pairs = exploded.select(*keys, "pos", records.entry_key(e).alias("monitor_id"),
                            records.entry_count(e).alias("car_count")) \
        .where(F.col("car_count").isNotNull())
    return pairs.groupBy(*keys, "monitor_id").agg(
        F.min_by("car_count", "pos").alias("car_count"))


UNPACK_MONITOR_INFOS_SQL = """
WITH e AS (
  SELECT a.area_name, p.road_id, p.monitor_id
  FROM passages p JOIN areas a
    ON (CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END)
     = (CASE WHEN length(a.area_id) >= 2 THEN a.area_id ELSE lpad(a.area_id, 2, '0') END)
  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT area_name, road_id, monitor_id, count(*) AS car_count FROM e GROUP BY ALL
"""


def monitor_flow_rollup(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Passage totals at four levels in one result.

    Level 3 per (area_name, road_id, monitor_id), level 2 per (area_name,
    road_id), level 1 per area_name, level 0 the grand total. The finest level
    is counted once from the passages; the coarser levels roll up that small
    result, so the rollup's row multiplication never touches the facts.
    """
    kept = passages_in_range(passages, start_date, end_date) \
        .select("area_id", "road_id", "monitor_id")
    base = with_area_names(kept, areas).groupBy("area_name", "road_id", "monitor_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    rolled = base.rollup("area_name", "road_id", "monitor_id").agg(
        F.sum("n").cast("bigint").alias("car_count"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0)).cast("int")
    return rolled.select(level.alias("level"), "area_name", "road_id", "monitor_id", "car_count")


MONITOR_FLOW_ROLLUP_SQL = """
WITH e AS (
  SELECT a.area_name, p.road_id, p.monitor_id
  FROM passages p JOIN areas a
    ON (CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END)
     = (CASE WHEN length(a.area_id) >= 2 THEN a.area_id ELSE lpad(a.area_id, 2, '0') END)
  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT 3 AS level, area_name, road_id, monitor_id, count(*) AS car_count FROM e GROUP BY ALL
UNION ALL SELECT 2, area_name, road_id, NULL, count(*) FROM e GROUP BY area_name, road_id
UNION ALL SELECT 1, area_name, NULL, NULL, count(*) FROM e GROUP BY area_name
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM e
"""


def area_daily_flow(passages: DataFrame, areas: DataFrame, start_date, end_date) -> DataFrame:
    """Per area name and filing date: passages, distinct plates and distinct monitors."""
    kept = passages_in_range(passages, start_date, end_date) \
        .select("date", "area_id", "monitor_id", "car_num")
    enriched = with_area_names(kept, areas)
    return enriched.groupBy("area_name", "date").agg(
        F.count(F.lit(1)).alias("car_count"),
        F.count_distinct("car_num").alias("vehicle_count"),
        F.count_distinct("monitor_id").alias("monitor_count"))


AREA_DAILY_FLOW_SQL = """
WITH e AS (
  SELECT a.area_name, p.date, p.monitor_id, p.car_num
  FROM passages p JOIN areas a
    ON (CASE WHEN length(p.area_id) >= 2 THEN p.area_id ELSE lpad(p.area_id, 2, '0') END)
     = (CASE WHEN length(a.area_id) >= 2 THEN a.area_id ELSE lpad(a.area_id, 2, '0') END)
  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT area_name, date, count(*) AS car_count, count(DISTINCT car_num) AS vehicle_count,
       count(DISTINCT monitor_id) AS monitor_count
FROM e GROUP BY area_name, date
"""
