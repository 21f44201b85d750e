"""Visitor time lines: history as known at a moment, sessions, retention and the monthly backtest."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tablelab.plans import visitors
from tablelab.plans.ad_views import CLICK_FEATURES, CLICK_INPUT, click_frame, distinct_views, fit_click_model
from tests.oracle import assert_same_rows

T0 = dt.datetime(2016, 3, 30, 23, 50)

CASES = [
    (visitors.view_history_features, visitors.VIEW_HISTORY_FEATURES_SQL),
    (visitors.visitor_sessions, visitors.VISITOR_SESSIONS_SQL),
    (visitors.visitor_retention, visitors.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def made_up_views(n: int, seed: int = 7) -> list[tuple]:
    """Views of which one visitor holds half, some late, at few distinct times."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(minutes=rng.randrange(400))
        late = dt.timedelta(minutes=rng.choice([0, 0, 1, 90, -1]))
        rows.append((i, rng.choice([1, 1, 1, 2, 3, 4]), ts, ts + late, rng.choice([0, 1, None])))
    return rows


VIEWS = "view_id long, visitor_id long, ts timestamp_ntz, received_at timestamp_ntz, clicked_on_ad int"


def test_history_of_a_hot_visitor_over_many_ranges(spark):
    rows = made_up_views(600)
    expected = {}
    for number, visitor, ts, _, click in rows:
        known = [(t, c) for _, v, t, r, c in rows if v == visitor and max(t, r) < ts]
        labels = [c for _, c in known if c is not None]
        expected[number] = (
            visitor, ts, click, len(known), sum(labels), sum(labels) / len(labels) if labels else None,
            max((t for t, _ in known), default=None),
        )
    found = visitors.add_view_history(spark.createDataFrame(rows, VIEWS), ranges=9).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[1:]) == expected[row["view_id"]]
    assert visitors.add_view_history(spark.createDataFrame([], VIEWS)).count() == 0


def test_views_become_events_after_their_shuffle(spark):
    history = visitors.add_view_history(spark.createDataFrame(made_up_views(50), VIEWS))
    plan = history._jdf.queryExecution().executedPlan().toString()
    # A plan lists its last step first.
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_history_of_unknown_visitors_and_times(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [(1, None, T0, T0, 1), (2, None, later, later, None), (3, 7, None, T0, 1), (4, 7, later, None, 0), (4, 7, later, None, 0)]
    for ranges in (None, 5):
        found = visitors.add_view_history(spark.createDataFrame(rows, VIEWS), ranges).collect()
        assert Counter(map(tuple, found)) == Counter([
            (1, None, T0, 1, 0, 0, None, None), (2, None, later, None, 1, 1, 1.0, T0), (3, 7, None, 1, 0, 0, None, None),
            (4, 7, later, 0, 1, 1, 1.0, None), (4, 7, later, 0, 1, 1, 1.0, None),
        ])


@pytest.mark.parametrize("minutes", [0, 1, 7])
def test_sessions_end_after_more_than_the_gap(spark, minutes):
    rows = made_up_views(300)
    expected = Counter()
    for visitor in {r[1] for r in rows}:
        session = []
        for ts, click in sorted((r[2], r[4] or 0) for r in rows if r[1] == visitor):
            if session and ts - session[-1][0] > dt.timedelta(minutes=minutes):
                expected[visitor, session[0][0], session[-1][0], len(session), sum(c for _, c in session)] += 1
                session = []
            session.append((ts, click))
        expected[visitor, session[0][0], session[-1][0], len(session), sum(c for _, c in session)] += 1
    found = visitors.sessions_of(spark.createDataFrame(rows, VIEWS), minutes * 60)
    assert Counter(map(tuple, found.collect())) == expected


def test_a_pause_of_exactly_the_gap_continues_the_session(spark):
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=60, microseconds=1)]
    views = spark.createDataFrame([(i, 1, t, t, 1) for i, t in enumerate(times)], VIEWS)
    found = visitors.sessions_of(views).orderBy("session_start").collect()
    assert [tuple(r)[1:4] for r in found] == [(times[0], times[1], 2), (times[2], times[2], 1)]


def test_backtest_learns_only_from_views_known_before_the_month(spark, mid_dir):
    found = {r["month"]: r for r in visitors.click_model_backtest(spark, mid_dir).collect()}
    views = distinct_views(spark.read.parquet(f"{mid_dir}/ad_views.parquet"), CLICK_INPUT)
    rows = click_frame(views).select(*CLICK_FEATURES, "label", "ts", "received_at").toPandas()
    months = rows["ts"].dt.to_period("M")
    assert set(found) == {m.start_time.date() for m in months.unique()}
    for month in months.unique():
        start = month.start_time
        row, test = found[start.date()], rows[months == month]
        train = rows[(rows["ts"] < start) & (rows["received_at"] < start)]
        assert (row["train_views"], row["test_views"]) == (len(train), len(test))
        assert row["clicks"] == test["label"].sum()
        assert (row["accuracy"] is None) == (train["label"].nunique() < 2)
    last = max(found)
    start = dt.datetime.combine(last, dt.time())
    train = rows[(rows["ts"] < start) & (rows["received_at"] < start)]
    fitted = fit_click_model(spark.createDataFrame(train.drop(columns=["ts", "received_at"])), tol=1e-10, maxIter=500)
    scored = fitted.transform(spark.createDataFrame(rows[rows["ts"] >= start].drop(columns=["ts", "received_at"]))).toPandas()
    assert found[last]["expected_clicks"] == pytest.approx(scored["probability"].map(lambda p: p[1]).sum(), rel=1e-4)
    assert found[last]["accuracy"] == pytest.approx((scored["prediction"] == scored["label"]).mean(), abs=2e-3)


def test_months_before_any_known_view_have_no_prediction(spark):
    # Made-up views: the second month's only earlier view arrives too late to be learned.
    late = dt.datetime(2016, 2, 3)
    rows = [(1, dt.datetime(2016, 1, 31), late, 1), (2, dt.datetime(2016, 2, 9), late, 0), (3, dt.datetime(2016, 3, 1), late, 1)]
    rows = [(i, ts, at, 60.0 + i, 30 + i, 5e4, 200.0, 1, click) for i, ts, at, click in rows]
    names = "view_id long, ts timestamp_ntz, received_at timestamp_ntz, daily_time_on_site double, age int, "
    names += "area_income double, daily_internet_usage double, male int, clicked_on_ad int"
    found = visitors.backtest_click_model(spark.createDataFrame(rows, names)).orderBy("month").collect()
    assert [r["train_views"] for r in found] == [0, 0, 2]
    assert [r["accuracy"] is None for r in found] == [True, True, False]
    assert visitors.backtest_click_model(spark.createDataFrame([], names)).count() == 0
