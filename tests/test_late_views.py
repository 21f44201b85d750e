"""Lateness per arrival hour, checked against a brute-force count over a small
view table written here (re-sent copies, exact repeats and a view without an
event time included)."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np

from tablelab.plans import ad_views


def _views(spark, folder):
    rng = random.Random(4)
    t0 = dt.datetime(2016, 5, 1, 8)
    rows = []
    for vid in range(500):
        ts = t0 + dt.timedelta(seconds=rng.randrange(6 * 3600))
        first = ts + dt.timedelta(seconds=rng.choice([rng.randrange(60), rng.randrange(7200)]))
        rows.append((vid, ts, first))
        if vid % 7 == 0:  # a re-sent copy, later than the first arrival
            rows.append((vid, ts, first + dt.timedelta(seconds=rng.randrange(1, 9000))))
        if vid % 11 == 0:  # an exact repeat
            rows.append((vid, ts, first))
    rows.append((500, None, t0 + dt.timedelta(minutes=5)))  # no event time
    df = spark.createDataFrame(rows, "view_id long, ts timestamp_ntz, received_at timestamp_ntz")
    df.write.mode("overwrite").parquet(os.path.join(folder, "ad_views.parquet"))
    return rows


def test_late_view_hours_brute_force(spark, scratch_dir):
    rows = _views(spark, scratch_dir)
    first = {}
    for vid, ts, rec in rows:
        if vid not in first or rec < first[vid][1]:
            first[vid] = (ts, rec)
    by_hour: dict = {}
    for ts, rec in first.values():
        hour = rec.replace(minute=0, second=0, microsecond=0)
        by_hour.setdefault(hour, []).append(None if ts is None else (rec - ts).total_seconds())
    got = {r["arrival_hour"]: r for r in ad_views.late_view_hours(spark, scratch_dir).collect()}
    assert set(got) == set(by_hour)
    for hour, delays in by_hour.items():
        r = got[hour]
        known = np.array([d for d in delays if d is not None])
        assert r["views"] == len(delays)
        assert abs(r["mean_delay_s"] - known.mean()) < 1e-6
        assert r["max_delay_s"] == known.max()
        n = len(known)
        for p, name in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            v = r[name]
            assert v in set(known)
            # The returned value's rank lies within the sketch's error of p * n.
            assert (known <= v).sum() >= p * n - 0.001 * n - 1
            assert (known < v).sum() <= p * n + 0.001 * n
