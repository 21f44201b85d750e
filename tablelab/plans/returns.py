"""Price movements over time: monthly bars, returns against the market, and a trend rule.

All jobs work on current quotes, which hold at most one row per ticker and
trading day.  A ticker's series is therefore bounded by the calendar and fits
one window, however many tickers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.plans.quotes import CURRENT_QUOTES_SQL, current_quotes
from tablelab.sources.tables import read_table

# Returns that differ by less are equal: it is far below a tick, and above rounding.
SAME_RETURN = 1e-12


def change(value: Column, earlier: Column) -> Column:
    """``value / earlier - 1``; null when either is missing or the earlier one is zero."""
    return F.try_divide(value, earlier) - F.lit(1.0)


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month with a quote: open, high, low, close, volume, and the close's change on the row before.

    ``open`` is the month's first known one and ``close`` its last known one.
    Each month is one partially aggregated row, so days never need sorting.
    """
    columns = ["open", "high", "low", "close", "volume"]
    quotes = current_quotes(read_table(spark, data_dir, "daily_quotes"), columns)
    month = F.to_date(F.date_trunc("month", "trade_date")).alias("month")

    def day_with(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("trade_date"))

    bars = quotes.groupBy("ticker", month).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("open", day_with("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", day_with("close")).alias("close"),
        F.sum("volume").alias("volume"),
    )
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    return bars.withColumn("change", change(F.col("close"), before))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: its days with a return, and the beta and correlation of its returns with the market's.

    The market's return of a day is the plain mean over all tickers.  Beta and
    correlation are null for fewer than two days and for a market that stands
    still on the ticker's days; correlation also for constant returns.
    """
    quotes = current_quotes(read_table(spark, data_dir, "daily_quotes"), ["close"])
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    returns = quotes.select("ticker", "trade_date", change(F.col("close"), before).alias("own"))
    # One row for each trading day of the calendar.
    market = returns.groupBy("trade_date").agg(F.avg("own").alias("market"))
    both = returns.join(F.broadcast(market), "trade_date").withColumn("market", F.when(F.col("own").isNotNull(), F.col("market")))

    def moves(name: str) -> Column:
        return F.max(name) - F.min(name) > SAME_RETURN

    spread = F.regr_sxx("own", "market")
    shared = F.regr_sxy("own", "market")
    return both.groupBy("ticker").agg(
        F.count("own").alias("days"),
        F.when(moves("market"), F.try_divide(shared, spread)).alias("beta"),
        F.when(
            moves("market") & moves("own"), F.try_divide(shared, F.sqrt(spread) * F.sqrt(F.regr_syy("own", "market")))
        ).alias("corr"),
    )


def backtest_trend_rule(spark: SparkSession, data_dir: str, short: int = 50, long: int = 200) -> DataFrame:
    """Per ticker, the growth from holding it only in an upward trend, and from holding it throughout.

    A ticker is held on a day when the mean of its ``short`` prices before that
    day lies above the mean of its ``long`` prices before it.  Days count from
    the first with ``long`` earlier ones.  Prices are adjusted for splits; days
    without a positive one are left out.
    """
    quotes = current_quotes(read_table(spark, data_dir, "daily_quotes"), ["adj_close"])
    days = Window.partitionBy("ticker").orderBy("trade_date")
    known = F.col("adj_close") > 0
    series = quotes.where(known).select(
        "ticker",
        "trade_date",
        (F.row_number().over(days) > long).alias("counted"),
        (F.col("adj_close") / F.lag("adj_close").over(days)).alias("factor"),
        F.avg("adj_close").over(days.rowsBetween(-short, -1)).alias("short_mean"),
        F.avg("adj_close").over(days.rowsBetween(-long, -1)).alias("long_mean"),
    )
    held = F.col("counted") & (F.col("short_mean") > F.col("long_mean") * (1 + 1e-9))
    series = series.withColumn("held", F.coalesce(held, F.lit(False)))
    series = series.withColumn("bought", F.col("held") & ~F.lag("held", 1, False).over(days))
    rule = series.groupBy("ticker").agg(
        F.count_if("counted").alias("days"),
        F.count_if("held").alias("held_days"),
        F.count_if("bought").alias("buys"),
        F.product(F.when(F.col("held"), F.col("factor")).otherwise(1.0)).alias("rule_growth"),
        F.product(F.when(F.col("counted"), F.col("factor")).otherwise(1.0)).alias("hold_growth"),
    )
    rule = rule.withColumns({c: F.when(F.col("days") > 0, F.col(c)) for c in ("rule_growth", "hold_growth")})
    # Tickers without any usable price have no series, but still a row.
    tickers = quotes.select("ticker").distinct()
    return tickers.join(rule, "ticker", "left").fillna(0, ["days", "held_days", "buys"])


# DuckDB queries stating the expected results.
MONTHLY_PRICE_BARS_SQL = CURRENT_QUOTES_SQL + """,
bars AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS days,
         first(open ORDER BY trade_date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         last(close ORDER BY trade_date) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM cur GROUP BY 1, 2)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY month), 0) - 1 AS change FROM bars
"""

MARKET_BETA_SQL = CURRENT_QUOTES_SQL + """,
returns AS (
  SELECT ticker, trade_date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS own
  FROM cur),
both_returns AS (SELECT *, avg(own) OVER (PARTITION BY trade_date) AS market FROM returns)
SELECT ticker, count(own) AS days,
       CASE WHEN count(own) > 1 AND max(market) FILTER (WHERE own IS NOT NULL) > min(market) FILTER (WHERE own IS NOT NULL)
            THEN covar_samp(own, market) / var_samp(market) FILTER (WHERE own IS NOT NULL) END AS beta,
       CASE WHEN count(own) > 1 AND max(market) FILTER (WHERE own IS NOT NULL) > min(market) FILTER (WHERE own IS NOT NULL)
                 AND max(own) > min(own) THEN corr(own, market) END AS corr
FROM both_returns GROUP BY ticker
"""

BACKTEST_TREND_RULE_SQL = CURRENT_QUOTES_SQL + """,
days AS (
  SELECT ticker, trade_date, row_number() OVER w > 200 AS counted, adj_close / lag(adj_close) OVER w AS factor,
         row_number() OVER w > 200
           AND avg(adj_close) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
             > avg(adj_close) OVER (w ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) * (1 + 1e-9) AS held
  FROM cur WHERE adj_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
marked AS (SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY ticker ORDER BY trade_date) AS bought FROM days)
SELECT ticker, count(*) FILTER (WHERE counted) AS days, count(*) FILTER (WHERE held) AS held_days,
       count(*) FILTER (WHERE bought) AS buys,
       CASE WHEN count(*) FILTER (WHERE counted) > 0 THEN coalesce(product(factor) FILTER (WHERE held), 1) END AS rule_growth,
       product(factor) FILTER (WHERE counted) AS hold_growth
FROM (SELECT DISTINCT ticker FROM cur) LEFT JOIN marked USING (ticker) GROUP BY ticker
"""
