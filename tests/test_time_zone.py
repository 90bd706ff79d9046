"""Reports give the same rows whatever the session time zone is."""

from __future__ import annotations

import pytest

from compare import spark_rows
from roadwatch.plans import reports

ZONE_SENSITIVE = ["hourly_monitor_flow", "passage_time_keys", "late_passages",
                  "hourly_vehicle_counts", "normalize_feed_records", "hourly_monitor_speed",
                  "passage_quality_report", "distinct_vehicle_hours"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_rows_in_another_session_zone(spark, sf0001, name):
    utc = spark_rows(getattr(reports, name)(spark, sf0001))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        shifted = spark_rows(getattr(reports, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
