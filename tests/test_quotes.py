"""Price-series jobs against DuckDB expected-result SQL, on the small and odd tables."""

import pytest

from tablelab.plans import quotes
from tests.oracle import assert_same_rows

CASES = [
    (quotes.yearly_max_high, quotes.YEARLY_MAX_HIGH_SQL),
    (quotes.monthly_mean_close, quotes.MONTHLY_MEAN_CLOSE_SQL),
    (quotes.prices_in_pesos, quotes.PRICES_IN_PESOS_SQL),
    (quotes.hv_ratio, quotes.HV_RATIO_SQL),
    (quotes.peak_high_days, quotes.PEAK_HIGH_DAYS_SQL),
    (quotes.volume_range, quotes.VOLUME_RANGE_SQL),
    (quotes.close_below_count, quotes.CLOSE_BELOW_COUNT_SQL),
    (quotes.high_above_share, quotes.HIGH_ABOVE_SHARE_SQL),
    (quotes.high_volume_correlation, quotes.HIGH_VOLUME_CORRELATION_SQL),
    (quotes.price_report, quotes.PRICE_REPORT_SQL),
    (quotes.quote_restatements, quotes.QUOTE_RESTATEMENTS_SQL),
    (quotes.daily_return_volatility, quotes.DAILY_RETURN_VOLATILITY_SQL),
    (quotes.close_drawdown, quotes.CLOSE_DRAWDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_first_rows_in_order(spark, odd_dir):
    assert_same_rows(quotes.first_rows(spark, odd_dir), quotes.FIRST_ROWS_SQL, odd_dir, ordered=True)


def test_monthly_mean_is_december_first(spark, small_dir):
    rows = quotes.monthly_mean_close(spark, small_dir).collect()
    keys = [(r.ticker, -r.month) for r in rows]
    assert keys == sorted(keys)


def test_current_quotes_keep_latest_restatement(spark):
    import datetime as dt

    d = dt.date(2016, 1, 4)
    t0, t1 = dt.datetime(2016, 1, 4, 18), dt.datetime(2016, 1, 6, 9)
    rows = [
        ("abc ", d, 1.0, 2.0, 0.5, 1.5, 10, 1.5, t0),
        (" ABC", d, 1.0, 2.5, 0.5, 1.7, 12, 1.7, t1),
        ("ABC", d, 1.0, 2.0, 0.5, 1.5, 10, 1.5, t0),
    ]
    schema = (
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, adj_close double, published_at timestamp_ntz"
    )
    cur = quotes.current_quotes(spark.createDataFrame(rows, schema)).collect()
    assert len(cur) == 1
    assert cur[0].ticker == "ABC" and cur[0].close == 1.7 and cur[0].published_at == t1


def test_close_quantiles_within_rank_error(spark, mid_dir):
    import bisect

    got = {r.ticker: r for r in quotes.approx_close_quantiles(spark, mid_dir).collect()}
    cur = quotes.current_quotes(spark.read.parquet(f"{mid_dir}/daily_quotes.parquet"))
    closes = {}
    for r in cur.where("close IS NOT NULL").select("ticker", "close").collect():
        closes.setdefault(r.ticker, []).append(r.close)
    assert set(got) == {r.ticker for r in cur.select("ticker").distinct().collect()}
    for t, values in closes.items():
        values.sort()
        n = len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = getattr(got[t], name)
            lo = bisect.bisect_left(values, q) + 1
            hi = bisect.bisect_right(values, q)
            assert hi >= lo, "quantile must be one of the closes"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_close_drawdown_by_hand(spark, scratch_dir):
    import datetime as dt
    import os

    day = dt.date(2020, 1, 1)
    t0 = dt.datetime(2020, 1, 1, 18)
    closes = [10.0, 12.0, 12.0, 9.0, None, 11.0, 6.0, 13.0]
    rows = [
        ("abc ", day + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, 100, c, t0 + dt.timedelta(days=i))
        for i, c in enumerate(closes)
    ]
    rows.append(("ABC", day + dt.timedelta(days=6), 1.0, 1.0, 1.0, 5.0, 100, 5.0, t0 - dt.timedelta(days=1)))  # older publication
    schema = (
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, adj_close double, published_at timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, "daily_quotes.parquet"))
    got = quotes.close_drawdown(spark, scratch_dir).collect()
    assert len(got) == 1
    r = got[0]
    assert r.ticker == "ABC"
    assert r.max_drawdown == pytest.approx(6.0 / 12.0 - 1.0)
    assert r.peak_day == day + dt.timedelta(days=1)
    assert r.trough_day == day + dt.timedelta(days=6)
