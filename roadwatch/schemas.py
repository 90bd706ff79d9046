"""Fixed schemas of the inputs and the shared result shapes.

Inputs are read with these schemas rather than inferred, so a scan reads only
the columns a plan needs and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

PASSAGES = T.StructType([
    T.StructField("passage_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("monitor_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("car_num", T.StringType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("road_id", T.StringType()),
    T.StructField("area_id", T.StringType()),
])

MONITOR_CAMERAS = T.StructType([
    T.StructField("monitor_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
])

AREAS = T.StructType([
    T.StructField("area_id", T.StringType()),
    T.StructField("area_name", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_params", T.StringType()),
])

WATCH_PLATES = T.StructType([T.StructField("car_num", T.StringType())])

PASSAGE_FEED = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PASSAGE_COLUMNS = [f.name for f in PASSAGES.fields]

# The result detail shape: the task id, then the passage without its id and area.
DETAIL_COLUMNS = ["task_id", "date", "monitor_id", "camera_id", "car_num",
                  "action_time", "speed", "road_id"]

# Task types stored in the task table, one per batch job.
TASK_TYPE_MONITOR_FLOW = "monitor_flow"
TASK_TYPE_VEHICLE_SAMPLE = "vehicle_sample"
TASK_TYPE_AREA_TOP_ROADS = "area_top_roads"
TASK_TYPE_ROUTE_CONVERSION = "route_conversion"

# The stored task of each type that reports and re-runs use unless another is named.
STANDING_TASKS = {
    TASK_TYPE_MONITOR_FLOW: 1017,
    TASK_TYPE_VEHICLE_SAMPLE: 1018,
    TASK_TYPE_AREA_TOP_ROADS: 1019,
    TASK_TYPE_ROUTE_CONVERSION: 1020,
}
