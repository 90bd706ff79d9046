"""Vehicle tracks, gaps, trips, route matching and monitor-to-monitor flows.

Only the per-vehicle track output collects a vehicle's passages into one
array (that array is the result). Everything else — gaps, transitions,
trips, route matches, following vehicles — reads neighbours with the
bucketed windows of :mod:`roadwatch.operators.sequences`, so no vehicle's
whole history is ever held in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch import schemas
from roadwatch.functions import time
from roadwatch.functions.joins import bounded_broadcast
from roadwatch.functions.partitions import spread
from roadwatch.functions.text import pad_left
from roadwatch.operators.passages import passages_in_range
from roadwatch.operators.tasks import task_parameters
from roadwatch.operators.sequences import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    running_count,
    with_buckets,
    with_following,
    with_previous,
)

ORDER = ["action_time", "passage_id"]
TRIP_GAP_SECONDS = 1800


def plated_passages(passages: DataFrame, start_date, end_date) -> DataFrame:
    return passages_in_range(passages, start_date, end_date).where(F.col("car_num").isNotNull())


def _plate_rows(passages: DataFrame, start_date, end_date, *columns: str) -> DataFrame:
    """Some columns of the passages with a plate; stored tracks keep their buckets."""
    kept = plated_passages(passages, start_date, end_date)
    return kept.select(*columns, *(c for c in kept.columns if c == BUCKET))


def _oldest_first(kept: DataFrame, *keys: str) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("action_time", "passage_id", "monitor_id")))
    return kept.groupBy(*keys).agg(
        F.transform(ordered, lambda e: e["monitor_id"]).alias("track"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time")).select(
        *keys, "track", F.size("track").alias("passage_count"), "first_time", "last_time")


def vehicle_tracks(passages: DataFrame, start_date, end_date) -> DataFrame:
    """One oldest-first track of monitor ids per plate; repeated monitors stay."""
    return _oldest_first(plated_passages(passages, start_date, end_date), "car_num")


def vehicle_day_tracks(passages: DataFrame, start_date, end_date) -> DataFrame:
    """One oldest-first track per plate and filing date, so a track's length doesn't grow with the range."""
    return _oldest_first(plated_passages(passages, start_date, end_date), "car_num", "date")


VEHICLE_DAY_TRACKS_SQL = """
SELECT car_num, date, list(monitor_id ORDER BY action_time, passage_id) AS track,
       CAST(count(*) AS INTEGER) AS passage_count, min(action_time) AS first_time, max(action_time) AS last_time
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
GROUP BY car_num, date
"""


VEHICLE_TRACKS_SQL = """
SELECT car_num, list(monitor_id ORDER BY action_time, passage_id) AS track,
       CAST(count(*) AS INTEGER) AS passage_count, min(action_time) AS first_time, max(action_time) AS last_time
FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
GROUP BY car_num
"""


def passage_gaps(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Every passage with the time since the same plate's previous passage."""
    kept = _plate_rows(passages, start_date, end_date, "car_num", "passage_id", "action_time")
    with_prev = with_previous(kept, "car_num", ORDER, ["action_time"])
    return with_prev.select(
        "car_num", "passage_id", "action_time", F.col("prev_action_time").alias("previous_time"),
        time.seconds_between(F.col("action_time"), F.col("prev_action_time")).alias("gap_seconds"))


PASSAGE_GAPS_SQL = """
SELECT car_num, passage_id, action_time, previous_time,
       CAST(epoch(action_time) - epoch(previous_time) AS BIGINT) AS gap_seconds
FROM (SELECT car_num, passage_id, action_time,
             lag(action_time) OVER (PARTITION BY car_num ORDER BY action_time, passage_id) AS previous_time
      FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL)
"""


def _bucketed_transitions(passages: DataFrame, start_date, end_date) -> DataFrame:
    kept = with_buckets(_plate_rows(passages, start_date, end_date, "car_num", "passage_id", "action_time", "monitor_id"),
                        ["car_num"], "action_time", DEFAULT_BUCKET_SECONDS)
    with_prev = with_previous(kept, "car_num", ORDER, ["action_time", "monitor_id"])
    return with_prev.where(F.col("prev_monitor_id").isNotNull()).select(
        "car_num", F.col("prev_monitor_id").alias("from_monitor"),
        F.col("monitor_id").alias("to_monitor"),
        time.seconds_between(F.col("action_time"), F.col("prev_action_time")).alias("gap_seconds"), BUCKET)


def transitions(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Adjacent pairs of each plate's track: (car_num, from_monitor, to_monitor, gap_seconds)."""
    return _bucketed_transitions(passages, start_date, end_date).drop(BUCKET)


def monitor_transitions(passages: DataFrame, start_date, end_date) -> DataFrame:
    """Origin-destination counts between consecutive monitors of all tracks.

    A plate in one piece (bucket 0) is counted where its passages lie; only plates cut into
    several buckets are told apart across tasks.
    """
    per_plate = _bucketed_transitions(passages, start_date, end_date) \
        .groupBy("from_monitor", "to_monitor", "car_num", BUCKET).agg(F.count(F.lit(1)).alias("times"))
    whole = F.col(BUCKET) == 0
    return per_plate.groupBy("from_monitor", "to_monitor").agg(
        F.sum("times").alias("transition_count"),
        (F.count_if(whole) + F.count_distinct(F.when(~whole, F.col("car_num")))).alias("vehicle_count"))


MONITOR_TRANSITIONS_SQL = """
WITH t AS (SELECT car_num, lag(monitor_id) OVER (PARTITION BY car_num ORDER BY action_time, passage_id) AS from_monitor,
                  monitor_id AS to_monitor
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL)
SELECT from_monitor, to_monitor, count(*) AS transition_count, count(DISTINCT car_num) AS vehicle_count
FROM t WHERE from_monitor IS NOT NULL GROUP BY ALL
"""


def monitor_travel_times(passages: DataFrame, start_date, end_date,
                         max_gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Travel time statistics between different consecutive monitors passed within the gap."""
    kept = transitions(passages, start_date, end_date).where(
        (F.col("from_monitor") != F.col("to_monitor")) & (F.col("gap_seconds") <= max_gap_seconds))
    return kept.groupBy("from_monitor", "to_monitor").agg(
        F.count(F.lit(1)).alias("trips"), F.min("gap_seconds").alias("min_seconds"),
        F.max("gap_seconds").alias("max_seconds"), F.avg("gap_seconds").alias("avg_seconds"))


MONITOR_TRAVEL_TIMES_SQL = """
WITH t AS (SELECT lag(monitor_id) OVER w AS from_monitor, monitor_id AS to_monitor,
                  CAST(epoch(action_time) - epoch(lag(action_time) OVER w) AS BIGINT) AS gap
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
           WINDOW w AS (PARTITION BY car_num ORDER BY action_time, passage_id))
SELECT from_monitor, to_monitor, count(*) AS trips, min(gap) AS min_seconds, max(gap) AS max_seconds,
       avg(gap) AS avg_seconds
FROM t WHERE from_monitor IS NOT NULL AND from_monitor <> to_monitor AND gap <= 1800 GROUP BY ALL
"""


def trip_passages(passages: DataFrame, start_date, end_date, max_gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Each plate's passages with ``trip_no``: a new trip begins after a gap longer than ``max_gap_seconds``."""
    kept = with_buckets(_plate_rows(passages, start_date, end_date, "car_num", "passage_id", "action_time", "monitor_id", "area_id"),
                        ["car_num"], "action_time", DEFAULT_BUCKET_SECONDS)
    with_prev = with_previous(kept, "car_num", ORDER, ["action_time"])
    flagged = with_prev.withColumn(
        "_start", F.col("prev_action_time").isNull()
        | (time.seconds_between(F.col("action_time"), F.col("prev_action_time")) > max_gap_seconds))
    # Of equal rows the one that opens the trip comes first, whatever order they arrive in.
    return running_count(flagged.withColumn("_inside", ~F.col("_start")), "car_num",
                         [*ORDER, "_inside"], "_start", "trip_no")


def vehicle_trips(passages: DataFrame, start_date, end_date,
                  max_gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Split each plate's passages into trips at gaps longer than ``max_gap_seconds``."""
    ordered = F.sort_array(F.collect_list(F.struct("action_time", "passage_id", "monitor_id")))
    return trip_passages(passages, start_date, end_date, max_gap_seconds).groupBy("car_num", "trip_no").agg(
        F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"),
        F.transform(ordered, lambda e: e["monitor_id"]).alias("monitors")).select(
        "car_num", "trip_no", "start_time", "end_time", F.size("monitors").alias("passage_count"),
        "monitors")


VEHICLE_TRIPS_SQL = """
WITH g AS (SELECT *, lag(action_time) OVER (PARTITION BY car_num ORDER BY action_time, passage_id) AS prev
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL),
f AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL OR epoch(action_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY car_num ORDER BY action_time, passage_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no FROM g)
SELECT car_num, trip_no, min(action_time) AS start_time, max(action_time) AS end_time,
       CAST(count(*) AS INTEGER) AS passage_count, list(monitor_id ORDER BY action_time, passage_id) AS monitors
FROM f GROUP BY car_num, trip_no
"""


def area_trip_matrix(passages: DataFrame, start_date, end_date, max_gap_seconds: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips from each area to each other by UTC hour of departure, with their vehicles and mean duration.

    A trip leads from the area of its first passage to that of its last. Trips that touch only
    one monitor are left out; an unknown area (null) counts as an area of its own.
    """
    row = F.struct("action_time", "passage_id", F.col("area_id").alias("area"))
    trips = spread(trip_passages(passages, start_date, end_date, max_gap_seconds), "car_num", "trip_no").groupBy("car_num", "trip_no").agg(
        F.min(row).alias("first"), F.max(row).alias("last"),
        (F.min("monitor_id") != F.max("monitor_id")).alias("moved")).where("moved")
    micros = F.unix_micros("last.action_time") - F.unix_micros("first.action_time")
    return trips.groupBy(
        time.utc_hour(F.col("first.action_time")).alias("start_hour"), pad_left(F.col("first.area"), 2).alias("from_area"),
        pad_left(F.col("last.area"), 2).alias("to_area")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_distinct("car_num").alias("vehicle_count"),
        F.avg(micros / 1_000_000).alias("avg_seconds"))


AREA_TRIP_MATRIX_SQL = """
WITH g AS (SELECT *, lag(action_time) OVER (PARTITION BY car_num ORDER BY action_time, passage_id) AS prev
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL),
f AS (SELECT *, CASE WHEN length(area_id) < 2 THEN lpad(area_id, 2, '0') ELSE area_id END AS area,
             sum(CASE WHEN prev IS NULL OR epoch(action_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY car_num ORDER BY action_time, passage_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no FROM g),
t AS (SELECT car_num, min(action_time) AS first_time, max(action_time) AS last_time,
             list(area ORDER BY action_time, passage_id) AS areas
      FROM f GROUP BY car_num, trip_no HAVING count(DISTINCT monitor_id) > 1)
SELECT CAST(floor(epoch(first_time) / 3600) % 24 AS INTEGER) AS start_hour, areas[1] AS from_area, areas[-1] AS to_area,
       count(*) AS trip_count, count(DISTINCT car_num) AS vehicle_count,
       avg(epoch(last_time) - epoch(first_time)) AS avg_seconds
FROM t GROUP BY 1, 2, 3
"""


def route_hits(kept: DataFrame, keys: list[str], route: list[str]) -> DataFrame:
    """Per key and step i: occurrences of the route's first i monitors as consecutive passages.

    ``kept`` holds passages with ``keys`` (the sequence each passage belongs
    to), ``action_time``, ``passage_id`` and ``monitor_id``. Overlapping
    occurrences count. Each passage looks ahead at most ``len(route) - 1``
    passages of its own sequence, and only rows that start with the route's
    first monitor carry match flags into the aggregation. Steps without a
    match have no row.
    """
    steps = len(route)
    if steps == 0:
        raise ValueError("route must name at least one monitor")
    ahead = with_following(kept, keys, ORDER, "monitor_id", steps - 1)
    starts = ahead.where(F.col("monitor_id") == route[0])
    flags = []
    matched = F.lit(True)
    for i in range(1, steps + 1):
        if i > 1:
            matched = matched & F.coalesce(F.col(f"next_{i - 1}") == route[i - 1], F.lit(False))
        flags.append(F.struct(F.lit(i).alias("step"), matched.cast("int").alias("hit")))
    per_step = starts.select(*keys, F.explode(F.array(*flags)).alias("f")) \
        .groupBy(*keys, F.col("f.step").cast("int").alias("step")) \
        .agg(F.sum("f.hit").cast("bigint").alias("match_count"))
    return per_step.where(F.col("match_count") > 0)


def route_prefixes(route: list[str]):
    """Array column of the route's leading slices, joined by commas (index = step)."""
    return F.array(*[F.lit(",".join(route[:i])) for i in range(1, len(route) + 1)])


def route_matches(passages: DataFrame, start_date, end_date, route: list[str]) -> DataFrame:
    """Per plate and step i: how often the route's first i monitors occur consecutively."""
    kept = _plate_rows(passages, start_date, end_date, "car_num", "passage_id", "action_time", "monitor_id")
    hits = route_hits(kept, ["car_num"], route)
    return hits.select("car_num", "step",
                       F.element_at(route_prefixes(route), F.col("step")).alias("route_prefix"),
                       "match_count")


ROUTE_MATCHES_SQL = """
WITH s AS (SELECT car_num, monitor_id AS m0,
                  lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
                  lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
           WINDOW w AS (PARTITION BY car_num ORDER BY action_time, passage_id)),
r AS (SELECT {r0} AS r0, {r1} AS r1, {r2} AS r2, {r3} AS r3, {r4} AS r4),
h AS (SELECT car_num,
             sum(CASE WHEN m0 = r0 THEN 1 ELSE 0 END) AS c1,
             sum(CASE WHEN m0 = r0 AND m1 = r1 THEN 1 ELSE 0 END) AS c2,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 THEN 1 ELSE 0 END) AS c3,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 AND m3 = r3 THEN 1 ELSE 0 END) AS c4,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 AND m3 = r3 AND m4 = r4 THEN 1 ELSE 0 END) AS c5
      FROM s, r GROUP BY car_num),
u AS (SELECT car_num, 1 AS step, c1 AS n FROM h UNION ALL SELECT car_num, 2, c2 FROM h
      UNION ALL SELECT car_num, 3, c3 FROM h UNION ALL SELECT car_num, 4, c4 FROM h
      UNION ALL SELECT car_num, 5, c5 FROM h)
SELECT car_num, CAST(step AS INTEGER) AS step,
       [{p1}, {p2}, {p3}, {p4}, {p5}][step] AS route_prefix, CAST(n AS BIGINT) AS match_count
FROM u WHERE n > 0
"""


def route_conversion_from_matches(matches: DataFrame, route: list[str]) -> DataFrame:
    """One row per route step: total matches and the share kept from the previous step.

    Steps come from the route itself, so a step without matches still has a
    row with 0; the per-step table has ``len(route)`` rows.
    """
    steps = len(route)
    totals = matches.groupBy("step").agg(F.sum("match_count").alias("total"))
    all_steps = matches.sparkSession.range(1, steps + 1).select(
        F.col("id").cast("int").alias("step"))
    counted = all_steps.join(bounded_broadcast(totals), "step", "left").select(
        "step", F.element_at(route_prefixes(route), F.col("step")).alias("route_prefix"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("match_count"))
    prev = F.lag("match_count").over(Window.orderBy("step"))
    return counted.withColumn(
        "conversion_rate",
        F.when(prev > 0, F.col("match_count").cast("double") / prev.cast("double")))


def route_conversion(passages: DataFrame, start_date, end_date, route: list[str]) -> DataFrame:
    """Share of traffic that continues from each step of a checkpoint route to the next."""
    return route_conversion_from_matches(route_matches(passages, start_date, end_date, route), route)


def route_conversion_by_task(passages: DataFrame, tasks: DataFrame) -> DataFrame:
    """The conversion of every stored route, each over its task's own date range, in one pass.

    Each passage looks ahead as far as the longest route goes, once for each distinct date range
    it lies in, and is compared with the routes that begin at its monitor. How far a route is
    followed from there counts for all its shorter beginnings too, so nothing is searched twice.
    Tasks without dates or a route have no rows; a reversed range has counts of 0.
    """
    routes = (task_parameters(tasks).where(
        (F.col("task_type") == schemas.TASK_TYPE_ROUTE_CONVERSION) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & F.exists("road_flow", lambda m: m != "")).select("task_id", F.struct("start_date", "end_date").alias("range"), F.col("road_flow").alias("route")))
    longest = routes.agg(F.max(F.size("route"))).first()[0] or 1
    start, end = F.col("range.start_date"), F.col("range.end_date")
    dates = routes.where(start <= end).select("range", F.explode(F.sequence(start, end)).alias("date")).distinct()
    # A plate's passages meet in one task before they are repeated for each range.
    plated = with_buckets(passages.where(F.col("car_num").isNotNull()).select("date", "car_num", "passage_id", "action_time", "monitor_id"),
                          ["car_num"], "action_time", DEFAULT_BUCKET_SECONDS)
    # Stored tasks are few, and so are the dates of their ranges.
    kept = plated.join(bounded_broadcast(dates), "date").drop("date")
    ahead = with_following(kept, ["range", "car_num"], ORDER, "monitor_id", longest - 1)
    seen = F.array("monitor_id", *(f"next_{i}" for i in range(1, longest)))
    same = F.zip_with("route", F.slice(seen, 1, F.size("route")), lambda a, b: F.coalesce(a == b, F.lit(False)))
    parting = F.array_position(same, False)
    followed = F.when(parting > 0, parting - 1).otherwise(F.size("route"))
    reached = (ahead.withColumn("first", F.col("monitor_id")).join(bounded_broadcast(routes.withColumn("first", F.col("route")[0])), ["range", "first"])
               .groupBy("task_id", followed.alias("followed")).agg(F.count(F.lit(1)).alias("times")))
    steps = routes.select("task_id", "route", F.posexplode("route").alias("at", "monitor")).withColumn("step", F.col("at") + 1)
    counted = (steps.join(reached, (steps["task_id"] == reached["task_id"]) & (F.col("followed") >= F.col("step")), "left")
               .groupBy(steps["task_id"], "step", F.array_join(F.slice("route", 1, F.col("step")), ",").alias("route_prefix"))
               .agg(F.coalesce(F.sum("times"), F.lit(0)).alias("match_count")))
    before = F.lag("match_count").over(Window.partitionBy("task_id").orderBy("step"))
    return counted.withColumn("conversion_rate", F.when(before > 0, F.col("match_count") / before))


def route_conversion_daily(passages: DataFrame, start_date, end_date, route: list[str]) -> DataFrame:
    """Route conversion per filing date: tracks are cut at day boundaries (the date column).

    One row per (date, step) for every date of the range and every route
    step, with 0 matches where nothing matched; the rate compares each step
    with the previous step of the same day. Shows how the share of traffic
    following a route changes from day to day.
    """
    spark = passages.sparkSession
    kept = plated_passages(passages, start_date, end_date) \
        .select("car_num", "date", "passage_id", "action_time", "monitor_id")
    totals = route_hits(kept, ["car_num", "date"], route).groupBy("date", "step") \
        .agg(F.sum("match_count").alias("total"))
    start = F.lit(str(start_date)).cast("date")
    end = F.lit(str(end_date)).cast("date")
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    grid = (spark.range(1).select(F.explode(days).alias("date"))
            .select("date", F.explode(F.sequence(F.lit(1), F.lit(len(route)))).alias("step")))
    counted = grid.join(totals, ["date", "step"], "left").select(
        "date", "step", F.element_at(route_prefixes(route), F.col("step")).alias("route_prefix"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("match_count"))
    prev = F.lag("match_count").over(Window.partitionBy("date").orderBy("step"))
    return counted.withColumn(
        "conversion_rate",
        F.when(prev > 0, F.col("match_count").cast("double") / prev.cast("double")))


ROUTE_CONVERSION_DAILY_SQL = """
WITH s AS (SELECT date, monitor_id AS m0,
                  lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
                  lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
           FROM passages WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND car_num IS NOT NULL
           WINDOW w AS (PARTITION BY car_num, date ORDER BY action_time, passage_id)),
r AS (SELECT {r0} AS r0, {r1} AS r1, {r2} AS r2, {r3} AS r3, {r4} AS r4),
h AS (SELECT date,
             sum(CASE WHEN m0 = r0 THEN 1 ELSE 0 END) AS c1,
             sum(CASE WHEN m0 = r0 AND m1 = r1 THEN 1 ELSE 0 END) AS c2,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 THEN 1 ELSE 0 END) AS c3,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 AND m3 = r3 THEN 1 ELSE 0 END) AS c4,
             sum(CASE WHEN m0 = r0 AND m1 = r1 AND m2 = r2 AND m3 = r3 AND m4 = r4 THEN 1 ELSE 0 END) AS c5
      FROM s, r GROUP BY date),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
u AS (SELECT days.date, t.step,
             CAST(coalesce(CASE t.step WHEN 1 THEN h.c1 WHEN 2 THEN h.c2 WHEN 3 THEN h.c3
                                       WHEN 4 THEN h.c4 ELSE h.c5 END, 0) AS BIGINT) AS match_count
      FROM days CROSS JOIN (SELECT CAST(i AS INTEGER) AS step FROM range(1, 6) x(i)) t
      LEFT JOIN h ON h.date = days.date)
SELECT date, step, [{p1}, {p2}, {p3}, {p4}, {p5}][step] AS route_prefix, match_count,
       CASE WHEN lag(match_count) OVER (PARTITION BY date ORDER BY step) > 0
            THEN match_count / lag(match_count) OVER (PARTITION BY date ORDER BY step) END AS conversion_rate
FROM u
"""


ROUTE_CONVERSION_SQL = """
WITH m AS ({route_matches}),
steps AS (SELECT CAST(i AS INTEGER) AS step FROM range(1, 6) t(i)),
c AS (SELECT steps.step, [{p1}, {p2}, {p3}, {p4}, {p5}][steps.step] AS route_prefix,
             CAST(coalesce(sum(m.match_count), 0) AS BIGINT) AS match_count
      FROM steps LEFT JOIN m USING (step) GROUP BY steps.step)
SELECT step, route_prefix, match_count,
       CASE WHEN lag(match_count) OVER (ORDER BY step) > 0
            THEN match_count / lag(match_count) OVER (ORDER BY step) END AS conversion_rate
FROM c
"""


def follow_car_pairs(passages: DataFrame, start_date, end_date, max_gap_seconds: int = 60,
                     min_monitors: int = 2, min_times: int = 2) -> DataFrame:
    """Vehicles that repeatedly pass checkpoints right behind the same other vehicle.

    At each monitor, passages are ordered by time; the follower of a passage
    is the next different plate recorded there, if it passed within
    ``max_gap_seconds``. A (leader, follower) pair is reported when it occurs
    at least ``min_times`` times at ``min_monitors`` or more distinct monitors.
    Each passage contributes at most one pair, so the work is linear in the
    passages, and the per-monitor ordering is split by time buckets so a busy
    monitor stays parallel.
    """
    kept = with_buckets(plated_passages(passages, start_date, end_date)
                        .select("passage_id", "monitor_id", "car_num", "action_time"),
                        ["monitor_id"], "action_time", DEFAULT_BUCKET_SECONDS)
    # Collapse a plate read twice in a row at one monitor into its first read.
    reads = with_previous(kept, "monitor_id", ORDER, ["car_num"], prefix="before_")
    firsts = reads.where(F.col("before_car_num").isNull()
                         | (F.col("before_car_num") != F.col("car_num"))).drop("before_car_num")
    who = firsts.withColumn("_who", F.struct("car_num", "action_time"))
    ahead = with_following(who, "monitor_id", ORDER, "_who", 1, prefix="follower_")
    follower = F.col("follower_1")
    pairs = ahead.where(
        follower.isNotNull()
        & (follower["car_num"] != F.col("car_num"))
        & (time.seconds_between(follower["action_time"], F.col("action_time")) <= max_gap_seconds))
    return (pairs.groupBy(F.col("car_num").alias("leader_car"),
                          follower["car_num"].alias("follower_car"))
            .agg(F.count(F.lit(1)).alias("follow_count"),
                 F.count_distinct("monitor_id").alias("monitor_count"),
                 F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"))
            .where((F.col("follow_count") >= min_times) & (F.col("monitor_count") >= min_monitors)))
