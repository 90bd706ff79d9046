"""Vehicle samples from daily loads against the draw from all passages at once."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import spark_rows
from roadwatch.operators import sampling
from roadwatch.plans import samples
from roadwatch.sources import Tables

DAYS = [dt.date(2024, 5, d) for d in (4, 2, 5, 3)]
START, END = min(DAYS), max(DAYS)


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_daily_loads_in_any_order_give_the_full_draw(spark, tables, scratch, request):
    passages = Tables(spark, request.getfixturevalue(tables)).passages()
    # A first load of one day finds only some of its passages; the second replaces it.
    samples.load_date(passages.where("passage_id % 2 = 0"), DAYS[0], scratch, most=500)
    for day in [*DAYS[1:], DAYS[0]]:
        samples.load_date(passages, day, scratch, most=500)
    for n in (20, 500):
        want = spark_rows(sampling.stratified_vehicle_sample(passages, START, END, n))
        assert spark_rows(samples.draw(spark, scratch, START, END, n, most=500)) == want and want
    with pytest.raises(ValueError):
        samples.draw(spark, scratch, START, END, 501, most=500)


def test_hours_filed_under_several_dates_count_each_vehicle_once(spark):
    # Made up for this test: plate a is filed on time and late, b late twice, c on time.
    pairs = spark.createDataFrame(
        [("2024-05-02_08", plate, dt.date(2024, 5, day)) for plate, day in (("a", 2), ("a", 3), ("b", 3), ("b", 4), ("c", 2))],
        sampling.VEHICLE_HOURS)
    assert spark_rows(sampling.merged_hourly_counts(pairs)) == [("2024-05-02", 8, 3)]
    assert spark_rows(sampling.merged_hourly_counts(pairs.where("date > '2024-05-02'"))) == [("2024-05-02", 8, 2)]
