"""Bucketed neighbour helpers against a brute-force ordering in plain Python.

Small buckets force many keys to span several buckets, including empty
buckets in between; repeated rows and equal times exercise the tie order.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.sequences import running_count, with_following, with_previous

BASE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    pid = 0
    for key in ["A", "B", "C", "hot"]:
        n = 400 if key == "hot" else rnd.randint(1, 40)
        for _ in range(n):
            pid += 1
            t = BASE + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 20000), 5000]))
            out.append((key, pid, t, f"m{rnd.randint(1, 4)}", rnd.random() < 0.3))
            if rnd.random() < 0.05:
                out.append(out[-1])
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "k string, pid long, t timestamp, m string, flag boolean")


def key(x):
    return tuple(str(v) for v in x)


def ordered(rows):
    seqs = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        seqs.setdefault(r[0], []).append(r)
    return seqs


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("bucket,hot", [(60, None), (700, None), (100000, None), (100000, 50),
                                        (3600, 1)])
def test_with_previous(df, rows, bucket, hot):
    got = with_previous(df, "k", ["t", "pid"], ["t", "m"], time_col="t", bucket_seconds=bucket,
                        hot_rows=hot)
    got_rows = sorted(((r["k"], r["pid"], r["prev_t"], r["prev_m"]) for r in got.collect()),
                      key=lambda x: (x[0], x[1], str(x[2]), str(x[3])))
    want = []
    for seq in ordered(rows).values():
        for i, r in enumerate(seq):
            prev = seq[i - 1] if i else None
            want.append((r[0], r[1], naive(prev[2]) if prev else None, prev[3] if prev else None))
    assert got_rows == sorted(want, key=lambda x: (x[0], x[1], str(x[2]), str(x[3])))


@pytest.mark.parametrize("bucket,hot", [(60, None), (700, None), (100000, None), (100000, 50),
                                        (3600, 1)])
def test_with_following(df, rows, bucket, hot):
    got = with_following(df, "k", ["t", "pid"], "m", 3, time_col="t", bucket_seconds=bucket,
                         hot_rows=hot)
    got_rows = sorted(((r["k"], r["pid"], r["next_1"], r["next_2"], r["next_3"]) for r in got.collect()),
                      key=key)
    want = []
    for seq in ordered(rows).values():
        for i, r in enumerate(seq):
            nxt = [seq[i + j][3] if i + j < len(seq) else None for j in (1, 2, 3)]
            want.append((r[0], r[1], *nxt))
    assert got_rows == sorted(want, key=key)


@pytest.mark.parametrize("bucket,hot", [(60, None), (100000, None), (100000, 50)])
def test_running_count(df, rows, bucket, hot):
    got = running_count(df, "k", ["t", "pid"], "flag", "n", time_col="t", bucket_seconds=bucket,
                        hot_rows=hot)
    got_rows = sorted((r["k"], r["pid"], r["n"]) for r in got.collect())
    want = []
    for seq in ordered(rows).values():
        total = 0
        for r in seq:
            total += int(r[4])
            want.append((r[0], r[1], total))
    assert got_rows == sorted(want)


def test_hot_keys_get_narrow_buckets(df):
    from roadwatch.operators.sequences import BUCKET, with_buckets
    got = with_buckets(df, ["k"], "t", 100000, hot_rows=50)
    per_key = {r["k"]: r["buckets"] for r in
               got.groupBy("k").agg(F.countDistinct(BUCKET).alias("buckets")).collect()}
    assert per_key["hot"] > 3
    assert all(n <= 2 for k, n in per_key.items() if k != "hot")
