"""Monthly bars, market beta and the trend rule."""

from __future__ import annotations

import datetime as dt

import pytest

from tablelab.plans import returns
from tests.oracle import assert_same_rows

CASES = [
    (returns.monthly_price_bars, returns.MONTHLY_PRICE_BARS_SQL),
    (returns.market_beta, returns.MARKET_BETA_SQL),
    (returns.backtest_trend_rule, returns.BACKTEST_TREND_RULE_SQL),
]

QUOTES = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
QUOTES += "adj_close double, published_at timestamp_ntz"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-7)


def stored(spark, scratch_dir, series: dict[str, list]) -> str:
    """A made-up quote table: each ticker's closes (null: none) from 2016-01-28 on."""
    rows = []
    for ticker, closes in series.items():
        for i, close in enumerate(closes):
            day = dt.date(2016, 1, 28) + dt.timedelta(days=i)
            opened = None if close is None else close - 1
            rows.append((ticker, day, opened, 9.0, 1.0, close, None, close, dt.datetime(2017, 1, 1)))
    spark.createDataFrame(rows, QUOTES).write.parquet(f"{scratch_dir}/daily_quotes.parquet")
    return scratch_dir


def test_beta_of_a_lone_ticker_and_of_still_prices(spark, scratch_dir):
    alone = stored(spark, scratch_dir + "/a", {"ONE": [1.0, 2.0, 3.0, 7.0], "NEW": [5.0]})
    found = {r["ticker"]: r for r in returns.market_beta(spark, alone).collect()}
    assert found["ONE"]["beta"] == pytest.approx(1) and found["ONE"]["corr"] == pytest.approx(1)
    assert tuple(found["NEW"]) == ("NEW", 0, None, None)
    steady = stored(spark, scratch_dir + "/b", {"UP": [100.0, 110.0, 121.0, 133.1], "GAP": [1.0, None, 0.0, 2.0]})
    found = {r["ticker"]: tuple(r)[1:] for r in returns.market_beta(spark, steady).collect()}
    assert found == {"UP": (3, None, None), "GAP": (0, None, None)}
    mixed = stored(spark, scratch_dir + "/c", {"UP": [100.0, 110.0, 121.0], "ZIG": [1.0, 2.0, 1.0]})
    found = {r["ticker"]: r for r in returns.market_beta(spark, mixed).collect()}
    assert found["UP"]["beta"] == pytest.approx(0, abs=1e-9) and found["UP"]["corr"] is None
    assert found["ZIG"]["beta"] == pytest.approx(2)


def test_bars_skip_unknown_prices_and_missing_months(spark, scratch_dir):
    closes = [None, 3.0, 4.0, None, 5.0, None]  # four days of January, two of February
    path = stored(spark, scratch_dir, {"X": closes, "Z": [0.0] * 4 + [1.0], "N": [None]})
    found = {(r["ticker"], r["month"].month): r for r in returns.monthly_price_bars(spark, path).collect()}
    first, second = found["X", 1], found["X", 2]
    assert (first["days"], first["open"], first["close"], first["volume"], first["change"]) == (4, 2.0, 4.0, None, None)
    assert (second["days"], second["open"], second["close"], second["change"]) == (2, 4.0, 5.0, 0.25)
    assert found["Z", 2]["change"] is None and found["N", 1]["close"] is None


def test_trend_rule_decides_from_earlier_days_only(spark, scratch_dir):
    path = stored(spark, scratch_dir, {"A": [1.0, 2.0, 4.0, 8.0, 1.0, 1.0, 1.0], "B": [1.0, 2.0], "C": [None, -1.0]})
    found = {r["ticker"]: tuple(r)[1:] for r in returns.backtest_trend_rule(spark, path, short=1, long=2).collect()}
    # Held on days 3 to 5; the fall of day 5 ends it a day later.
    assert found == {"A": (5, 3, 1, 0.5, 0.5), "B": (0, 0, 0, None, None), "C": (0, 0, 0, None, None)}
