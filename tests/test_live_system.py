"""The live system as started from the command line, stopped and started again."""

from __future__ import annotations

from compare import spark_rows
from roadwatch.streaming import live, replays, system
from test_streaming import release, split_feed


def test_resumed_system_accounts_for_every_record_once(spark, sf0001, scratch):
    pending = split_feed(sf0001, f"{scratch}/feed", 2)
    for path in pending:
        release(path)
        system.main(["--feed", f"{scratch}/feed", "--watch-list", f"{sf0001}/watch_plates.parquet",
                     "--out", f"{scratch}/live", "--catch-up"])
    paths = live.Paths(f"{scratch}/live")
    accounts = system.feed_accounts(spark, paths)
    assert spark_rows(accounts) == spark_rows(replays.live_roads_job(spark, sf0001))
    totals = accounts.selectExpr("sum(rejected)", "sum(alerts)").first()
    assert totals[0] == spark.read.parquet(paths.out("quarantine")).count() > 0
    assert totals[1] == spark.read.parquet(paths.out("alerts")).count() > 0
    assert live.read_speed_windows(spark, paths).count() > 0
