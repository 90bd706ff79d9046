"""Monitor and camera health: the registry against what was observed.

Health compares camera *sets*: a registered camera is normal when it
recorded a passage, abnormal otherwise; unregistered cameras never affect a
monitor's status. Passages are first reduced to one row per (monitor,
camera) with a count, so every join below works on small aggregated tables
rather than on the facts, and a busy monitor costs no more than a quiet one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.joins import bounded_broadcast
from roadwatch.operators.passages import passages_in_range

STATUS_SILENT = "silent"
STATUS_NORMAL = "normal"
STATUS_DEGRADED = "degraded"


def registered_pairs(registry: DataFrame) -> DataFrame:
    """Distinct (monitor_id, camera_id) pairs of the registry, compared exactly."""
    return registry.select("monitor_id", "camera_id").distinct()


def seen_pairs(passages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., monitor_id, camera_id, n): passages per observed camera."""
    keys = keys or []
    return passages.groupBy(*keys, "monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("n"))


def registry_summary(registry: DataFrame) -> DataFrame:
    """Per registered monitor: its distinct registered cameras, sorted, and how many."""
    return (registered_pairs(registry).groupBy("monitor_id")
            .agg(F.sort_array(F.collect_list("camera_id")).alias("camera_ids"))
            .withColumn("camera_count", F.size("camera_ids")))


REGISTRY_SUMMARY_SQL = """
SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS camera_ids,
       CAST(count(DISTINCT camera_id) AS INTEGER) AS camera_count
FROM monitor_cameras GROUP BY monitor_id
"""


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Registry pairs listed more than once, with how many times."""
    return (registry.groupBy("monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


REGISTRY_DUPLICATES_SQL = """
SELECT monitor_id, camera_id, count(*) AS copies FROM monitor_cameras
GROUP BY ALL HAVING count(*) > 1
"""


def _observed(kept: DataFrame) -> DataFrame:
    return kept.groupBy("monitor_id").agg(
        F.sort_array(F.collect_set("camera_id")).alias("observed_camera_ids"),
        F.count(F.lit(1)).alias("car_count"))


def registry_vs_observed(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Each registered monitor beside what was observed there in range.

    Silent monitors keep a row with null observations; monitors missing
    from the registry are left out.
    """
    kept = passages_in_range(passages, start_date, end_date).select("monitor_id", "camera_id")
    expected = registry_summary(registry).select(
        "monitor_id", F.col("camera_ids").alias("expected_camera_ids"))
    return expected.join(_observed(kept), "monitor_id", "left").select(
        "monitor_id", "expected_camera_ids", "observed_camera_ids", "car_count")


REGISTRY_VS_OBSERVED_SQL = """
WITH p AS (SELECT * FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
r AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS expected_camera_ids
      FROM monitor_cameras GROUP BY monitor_id),
o AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS observed_camera_ids,
             count(*) AS car_count FROM p GROUP BY monitor_id)
SELECT r.monitor_id, r.expected_camera_ids, o.observed_camera_ids, o.car_count
FROM r LEFT JOIN o USING (monitor_id)
"""


def missing_cameras(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Registered (monitor, camera) pairs with no passage in range (an anti join)."""
    kept = passages_in_range(passages, start_date, end_date)
    seen = kept.select("monitor_id", "camera_id").distinct()
    return registered_pairs(registry).join(seen, ["monitor_id", "camera_id"], "left_anti")


MISSING_CAMERAS_SQL = """
SELECT DISTINCT r.monitor_id, r.camera_id FROM monitor_cameras r
WHERE NOT EXISTS (SELECT 1 FROM passages p
                  WHERE p.date BETWEEN DATE '{start}' AND DATE '{end}'
                    AND p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id)
"""


def camera_health(registered: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Classify every registered monitor under each key.

    ``registered``: (keys..., monitor_id, camera_id), one row per registered
    camera and key. ``seen``: (keys..., monitor_id, camera_id, n) passages per
    observed camera. Returns (keys..., monitor_id, status, normal_cameras,
    abnormal_cameras, missing_camera_ids, car_count).
    """
    cols = [*keys, "monitor_id"]
    flagged = registered.join(
        seen.select(*cols, "camera_id", F.lit(True).alias("seen")),
        [*cols, "camera_id"], "left")
    per_monitor = flagged.groupBy(*cols).agg(
        F.count_if(F.col("seen").isNotNull()).cast("int").alias("normal_cameras"),
        F.count_if(F.col("seen").isNull()).cast("int").alias("abnormal_cameras"),
        F.sort_array(F.collect_list(F.when(F.col("seen").isNull(), F.col("camera_id"))))
        .alias("missing_camera_ids"))
    cars = seen.groupBy(*cols).agg(F.sum("n").alias("car_count"))
    joined = per_monitor.join(cars, cols, "left")
    status = (F.when(F.col("car_count").isNull(), F.lit(STATUS_SILENT))
              .when(F.col("abnormal_cameras") == 0, F.lit(STATUS_NORMAL))
              .otherwise(F.lit(STATUS_DEGRADED)))
    return joined.select(*cols, status.alias("status"), "normal_cameras", "abnormal_cameras",
                         "missing_camera_ids",
                         F.coalesce(F.col("car_count"), F.lit(0)).cast("bigint").alias("car_count"))


def monitor_health(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Each registered monitor as ``silent``, ``normal`` or ``degraded`` over the range."""
    kept = passages_in_range(passages, start_date, end_date).select("monitor_id", "camera_id")
    return camera_health(registered_pairs(registry), seen_pairs(kept), [])


MONITOR_HEALTH_SQL = """
WITH p AS (SELECT monitor_id, camera_id FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
r AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras),
s AS (SELECT monitor_id, camera_id, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT monitor_id, sum(n) AS car_count FROM s GROUP BY monitor_id),
f AS (SELECT r.monitor_id, r.camera_id, s.n IS NOT NULL AS seen FROM r LEFT JOIN s USING (monitor_id, camera_id)),
m AS (SELECT monitor_id, CAST(count(*) FILTER (WHERE seen) AS INTEGER) AS normal_cameras,
             CAST(count(*) FILTER (WHERE NOT seen) AS INTEGER) AS abnormal_cameras,
             coalesce(list_sort(list(camera_id) FILTER (WHERE NOT seen)), []) AS missing_camera_ids
      FROM f GROUP BY monitor_id)
SELECT m.monitor_id,
       CASE WHEN c.car_count IS NULL THEN 'silent' WHEN m.abnormal_cameras = 0 THEN 'normal'
            ELSE 'degraded' END AS status,
       m.normal_cameras, m.abnormal_cameras, m.missing_camera_ids,
       CAST(coalesce(c.car_count, 0) AS BIGINT) AS car_count
FROM m LEFT JOIN c USING (monitor_id)
"""


def summarize_health(health: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Totals of monitor health and the fault list, per key (one row when no key).

    The fault list has one ``monitor_id:cam,cam`` entry per silent or degraded
    monitor, sorted by monitor id and joined by ``-``; empty when there is none.
    """
    keys = keys or []
    bad = F.col("status") != STATUS_NORMAL
    entry = F.when(bad, F.struct(
        F.col("monitor_id"),
        F.concat(F.col("monitor_id"), F.lit(":"),
                 F.array_join(F.col("missing_camera_ids"), ",")).alias("text")))
    aggs = [
        F.count_if(~bad).alias("normal_monitor_count"),
        F.coalesce(F.sum("normal_cameras"), F.lit(0)).cast("bigint").alias("normal_camera_count"),
        F.count_if(bad).alias("abnormal_monitor_count"),
        F.coalesce(F.sum("abnormal_cameras"), F.lit(0)).cast("bigint").alias("abnormal_camera_count"),
        F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["text"]), "-")
        .alias("abnormal_monitor_camera_infos"),
    ]
    grouped = health.groupBy(*keys) if keys else health
    return grouped.agg(*aggs)


def network_health(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """One row: normal/abnormal monitor and camera totals and the fault list."""
    return summarize_health(monitor_health(passages, registry, start_date, end_date))


NETWORK_HEALTH_SQL = """
WITH h AS ({monitor_health})
SELECT count(*) FILTER (WHERE status = 'normal') AS normal_monitor_count,
       CAST(coalesce(sum(normal_cameras), 0) AS BIGINT) AS normal_camera_count,
       count(*) FILTER (WHERE status <> 'normal') AS abnormal_monitor_count,
       CAST(coalesce(sum(abnormal_cameras), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(string_agg(monitor_id || ':' || array_to_string(missing_camera_ids, ','), '-'
                           ORDER BY monitor_id) FILTER (WHERE status <> 'normal'), '')
         AS abnormal_monitor_camera_infos
FROM h
"""


def _date_list(start_date, end_date) -> Column:
    """Every date from start to end inclusive; empty when start is after end."""
    start = F.lit(str(start_date)).cast("date")
    end = F.lit(str(end_date)).cast("date")
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def monitor_health_daily(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Health of every registered monitor on every day of the range (filing date).

    The registry is expanded over the days of the range with a generator,
    not a join; each day is judged only by its own passages.
    """
    kept = passages_in_range(passages, start_date, end_date).select("date", "monitor_id", "camera_id")
    registered = registered_pairs(registry).withColumn(
        "date", F.explode(_date_list(start_date, end_date)))
    return camera_health(registered, seen_pairs(kept, ["date"]), ["date"])


MONITOR_HEALTH_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
p AS (SELECT date, monitor_id, camera_id FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
r AS (SELECT days.date, x.monitor_id, x.camera_id FROM days, (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras) x),
s AS (SELECT date, monitor_id, camera_id, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT date, monitor_id, sum(n) AS car_count FROM s GROUP BY ALL),
f AS (SELECT r.date, r.monitor_id, r.camera_id, s.n IS NOT NULL AS seen FROM r LEFT JOIN s USING (date, monitor_id, camera_id)),
m AS (SELECT date, monitor_id,
             CAST(count(*) FILTER (WHERE NOT seen) AS INTEGER) AS abnormal_cameras,
             coalesce(list_sort(list(camera_id) FILTER (WHERE NOT seen)), []) AS missing_camera_ids
      FROM f GROUP BY ALL)
SELECT m.date, m.monitor_id,
       CASE WHEN c.car_count IS NULL THEN 'silent' WHEN m.abnormal_cameras = 0 THEN 'normal'
            ELSE 'degraded' END AS status,
       m.abnormal_cameras, m.missing_camera_ids, CAST(coalesce(c.car_count, 0) AS BIGINT) AS car_count
FROM m LEFT JOIN c USING (date, monitor_id)
"""


def camera_outages(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Stretches of days without a passage at a registered camera: one row per camera and stretch.

    ``ongoing`` tells that the camera was still silent on the last day. A camera's days with
    passages are compared with the next one each, so the range is never expanded into days.
    """
    start, end = (F.lit(str(d)).cast("date") for d in (start_date, end_date))
    registered, camera = registered_pairs(registry), ["monitor_id", "camera_id"]
    seen = passages_in_range(passages, start_date, end_date).select(*camera, "date").distinct()
    days = seen.join(registered, camera, "left_semi").union(registered.withColumn("date", F.date_sub(start, 1)))
    following = F.lead("date").over(Window.partitionBy(*camera).orderBy("date"))
    return (days.withColumn("next", F.coalesce(following, F.date_add(end, 1)))
            .withColumn("days", F.date_diff("next", "date") - 1).where(F.col("days") > 0)
            .select(*camera, F.date_add("date", 1).alias("first_date"), F.date_sub("next", 1).alias("last_date"), "days",
                    (F.col("next") > end).alias("ongoing")))


CAMERA_OUTAGES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
r AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras),
s AS (SELECT DISTINCT monitor_id, camera_id, date FROM passages),
silent AS (SELECT r.monitor_id, r.camera_id, days.date FROM r CROSS JOIN days
           LEFT JOIN s ON s.date = days.date AND s.monitor_id = r.monitor_id AND s.camera_id = r.camera_id WHERE s.date IS NULL),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY monitor_id, camera_id ORDER BY date) AS INTEGER) AS run FROM silent)
SELECT monitor_id, camera_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
       max(date) = DATE '{end}' AS ongoing
FROM runs GROUP BY monitor_id, camera_id, run
"""


def health_for_ranges(passages: DataFrame, registry: DataFrame,
                      ranges: list[tuple[int, dt.date, dt.date]]) -> DataFrame:
    """Monitor health of many (key, start, end) ranges in one pass over the passages.

    Passages are first counted per (date, monitor, camera); each range is
    expanded into its days with a generator, and the day counts are joined to
    the ranges on the date, so each fact row is read once however many
    ranges cover it. Returns ``camera_health`` rows keyed by ``task_id``.
    """
    spans = F.array(*[F.struct(F.lit(key).cast("bigint").alias("task_id"),
                               F.lit(str(s)).cast("date").alias("s"),
                               F.lit(str(e)).cast("date").alias("e"))
                      for key, s, e in ranges]) if ranges else \
        F.array().cast("array<struct<task_id:bigint,s:date,e:date>>")
    lo = min((s for _, s, _ in ranges), default=None)
    hi = max((e for _, _, e in ranges), default=None)
    registered = registered_pairs(registry).select(
        "monitor_id", "camera_id", F.explode(spans).alias("span")).select(
        F.col("span.task_id").alias("task_id"), "monitor_id", "camera_id")
    if lo is None or lo > hi:
        empty = passages.select("monitor_id", "camera_id").where(F.lit(False))
        seen = empty.select(F.lit(0).cast("bigint").alias("task_id"), "monitor_id", "camera_id",
                            F.lit(0).cast("bigint").alias("n"))
        return camera_health(registered, seen, ["task_id"])
    day_counts = seen_pairs(passages_in_range(passages, lo, hi)
                            .select("date", "monitor_id", "camera_id"), ["date"])
    task_days = (passages.sparkSession.range(1).select(F.explode(spans).alias("span"))
                 .select(F.col("span.task_id").alias("task_id"),
                         F.explode(F.when(F.col("span.s") <= F.col("span.e"),
                                          F.sequence("span.s", "span.e"))
                                   .otherwise(F.array().cast("array<date>"))).alias("date")))
    seen = (day_counts.join(bounded_broadcast(task_days), "date")
            .groupBy("task_id", "monitor_id", "camera_id").agg(F.sum("n").alias("n")))
    return camera_health(registered, seen, ["task_id"])


def top_monitors(passages: DataFrame, registry: DataFrame, start_date, end_date,
                 top_n: int = 5) -> DataFrame:
    """The ``top_n`` busiest monitors in range among those that are registered.

    Ties are broken by monitor id. The registered monitor ids are a semi-join
    filter; the final ``orderBy().limit()`` is a distributed top-n.
    """
    kept = passages_in_range(passages, start_date, end_date).select("monitor_id")
    counts = kept.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))
    monitors = registry.select("monitor_id").distinct()
    return (counts.join(monitors, "monitor_id", "left_semi")
            .orderBy(F.col("car_count").desc(), F.col("monitor_id").asc()).limit(top_n))


TOP_MONITORS_SQL = """
SELECT monitor_id, count(*) AS car_count FROM passages
WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
  AND monitor_id IN (SELECT monitor_id FROM monitor_cameras)
GROUP BY monitor_id ORDER BY car_count DESC, monitor_id LIMIT {top_n}
"""


def detail_rows(passages: DataFrame, task_id: int, extra: list[str] | None = None) -> DataFrame:
    """The result detail shape: the task id, then the passage without id and area."""
    return passages.select(F.lit(task_id).cast("bigint").alias("task_id"), "date", "monitor_id",
                           "camera_id", "car_num", "action_time", "speed", "road_id",
                           *(extra or []))


def top_monitor_details(passages: DataFrame, registry: DataFrame, start_date, end_date,
                        top_n: int, task_id: int) -> DataFrame:
    """Every passage in range at the ``top_n`` busiest registered monitors.

    The top list has at most ``top_n`` rows, so it is broadcast into a semi join.
    """
    top = top_monitors(passages, registry, start_date, end_date, top_n).select("monitor_id")
    kept = passages_in_range(passages, start_date, end_date)
    return detail_rows(kept.join(bounded_broadcast(top), "monitor_id", "left_semi"), task_id)


TOP_MONITOR_DETAILS_SQL = """
SELECT CAST({task_id} AS BIGINT) AS task_id, date, monitor_id, camera_id, car_num, action_time, speed, road_id
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
  AND monitor_id IN (SELECT monitor_id FROM ({top_monitors}))
"""


def unregistered_monitors(passages: DataFrame, registry: DataFrame, start_date, end_date) -> DataFrame:
    """Monitors that recorded passages in range but are absent from the registry."""
    kept = passages_in_range(passages, start_date, end_date)
    observed = kept.groupBy("monitor_id").agg(
        F.sort_array(F.collect_set("camera_id")).alias("camera_ids"),
        F.count(F.lit(1)).alias("car_count"),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"))
    return observed.join(registry.select("monitor_id").distinct(), "monitor_id", "left_anti")


UNREGISTERED_MONITORS_SQL = """
SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS camera_ids, count(*) AS car_count,
       min(action_time) AS first_seen, max(action_time) AS last_seen
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
  AND monitor_id NOT IN (SELECT monitor_id FROM monitor_cameras)
GROUP BY monitor_id
"""


def camera_last_seen(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """For every registered camera: its last passage time and total passages (whole table)."""
    per_camera = passages.groupBy("monitor_id", "camera_id").agg(
        F.max("action_time").alias("last_seen"), F.count(F.lit(1)).alias("passages_total"))
    return (registered_pairs(registry).join(per_camera, ["monitor_id", "camera_id"], "left")
            .select("monitor_id", "camera_id", "last_seen",
                    F.coalesce(F.col("passages_total"), F.lit(0)).cast("bigint")
                    .alias("passages_total")))


CAMERA_LAST_SEEN_SQL = """
SELECT r.monitor_id, r.camera_id, max(p.action_time) AS last_seen, count(p.monitor_id) AS passages_total
FROM (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras) r
LEFT JOIN passages p ON p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id
GROUP BY r.monitor_id, r.camera_id
"""


NETWORK_HEALTH_BY_TASK_SQL = """
WITH tk AS (SELECT task_id, start_date, end_date FROM ({task_parameters})
            WHERE task_type = 'monitor_flow' AND start_date IS NOT NULL AND end_date IS NOT NULL),
r AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras),
s AS (SELECT tk.task_id, p.monitor_id, p.camera_id, count(*) AS n
      FROM passages p JOIN tk ON p.date BETWEEN tk.start_date AND tk.end_date GROUP BY ALL),
c AS (SELECT task_id, monitor_id, sum(n) AS car_count FROM s GROUP BY ALL),
f AS (SELECT tk.task_id, r.monitor_id, r.camera_id, s.n IS NOT NULL AS seen
      FROM tk CROSS JOIN r
      LEFT JOIN s ON s.task_id = tk.task_id AND s.monitor_id = r.monitor_id AND s.camera_id = r.camera_id),
m AS (SELECT task_id, monitor_id, count(*) FILTER (WHERE seen) AS normal_cameras,
             count(*) FILTER (WHERE NOT seen) AS abnormal_cameras,
             coalesce(list_sort(list(camera_id) FILTER (WHERE NOT seen)), []) AS missing
      FROM f GROUP BY ALL),
h AS (SELECT m.*, CASE WHEN c.car_count IS NULL THEN 'silent' WHEN m.abnormal_cameras = 0 THEN 'normal'
                       ELSE 'degraded' END AS status
      FROM m LEFT JOIN c USING (task_id, monitor_id))
SELECT tk.task_id,
       count(h.monitor_id) FILTER (WHERE h.status = 'normal') AS normal_monitor_count,
       CAST(coalesce(sum(h.normal_cameras), 0) AS BIGINT) AS normal_camera_count,
       count(h.monitor_id) FILTER (WHERE h.status <> 'normal') AS abnormal_monitor_count,
       CAST(coalesce(sum(h.abnormal_cameras), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(string_agg(h.monitor_id || ':' || array_to_string(h.missing, ','), '-' ORDER BY h.monitor_id)
                  FILTER (WHERE h.status <> 'normal'), '') AS abnormal_monitor_camera_infos
FROM tk LEFT JOIN h ON h.task_id = tk.task_id
GROUP BY tk.task_id
"""
