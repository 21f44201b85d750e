"""Daily price series: current quotes, threshold counts, extremes and the price report.

The price feed publishes a row per ticker and trading day and sometimes
restates it later.  Every job here first reduces the feed to *current quotes*:
ticker trimmed and upper-cased, and for each (ticker, trade_date) only the row
with the latest ``published_at``.  Tickers hold a bounded number of trading
days, so per-ticker groups stay small however many tickers the feed carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.scalar import DOLLARS_TO_PESOS, upper_key
from tablelab.operators.aggregates import monthly_mean, pearson, share_pct, yearly_max
from tablelab.operators.dedupe import latest_per_key
from tablelab.operators.windows import top_k_per_group
from tablelab.plans.frames import price_report as series_report
from tablelab.sources.text import read_csv
from tablelab.sources.tables import read_table

# Price columns the report profiles, in table order.
PRICE_MEASURES = ("open", "high", "low", "close", "volume", "adj_close")


def current_quotes(quotes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest publication per (ticker, trade_date), ticker trimmed and upper-cased.

    One aggregation on (ticker, trade_date) with map-side partial aggregation,
    so repeated copies of a quote collapse before the shuffle however many
    there are.  After it a ticker holds at most one row per trading day.
    ``columns`` limits the value columns carried (and read from the files);
    by default all are kept.
    """
    normalised = quotes.withColumn("ticker", upper_key("ticker"))
    if columns is not None:
        keep = ["ticker", "trade_date", *[c for c in columns if c not in ("ticker", "trade_date", "published_at")]]
        normalised = normalised.select(*keep, "published_at")
    return latest_per_key(normalised, ["ticker", "trade_date"], "published_at")


def _current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_quotes(read_table(spark, data_dir, "daily_quotes"), columns)


def yearly_max_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's maximum daily high per calendar year."""
    cur = _current(spark, data_dir, ["high"])
    return yearly_max(cur, "trade_date", ["high"], keys=["ticker"])


def monthly_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's mean close per calendar month pooled over years, December first."""
    cur = _current(spark, data_dir, ["close"])
    return monthly_mean(cur, "trade_date", ["close"], keys=["ticker"]).orderBy("ticker", F.desc("month"))


def prices_in_pesos(spark: SparkSession, data_dir: str, rate: float = DOLLARS_TO_PESOS) -> DataFrame:
    """Current prices converted from dollars to pesos at a fixed rate."""
    cur = _current(spark, data_dir, ["open", "high", "low", "close", "adj_close"])
    r = F.lit(float(rate))
    return cur.select(
        "ticker",
        "trade_date",
        *[(F.col(c) * r).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
    )


def hv_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """High price over traded volume per current quote; null for a null or zero volume."""
    cur = _current(spark, data_dir, ["high", "volume"])
    ratio = F.try_divide(F.col("high").cast("double"), F.col("volume").cast("double"))
    return cur.select("ticker", "trade_date", "high", "volume", ratio.alias("hv_ratio"))


def peak_high_days(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each ticker's top-k days by high, ties broken by the earlier date."""
    cur = _current(spark, data_dir, ["high"]).where(F.col("high").isNotNull())
    top = top_k_per_group(cur, ["ticker"], [F.desc("high"), F.asc("trade_date")], k)
    return top.select("ticker", F.col("rank").cast("int"), "trade_date", "high")


def volume_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest daily volume per ticker (zero counts; nulls ignored)."""
    cur = _current(spark, data_dir, ["volume"])
    return cur.groupBy("ticker").agg(F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume"))


def close_below_count(spark: SparkSession, data_dir: str, limit: float = 600.0) -> DataFrame:
    """Days per ticker, and days whose close is strictly below ``limit``."""
    cur = _current(spark, data_dir, ["close"])
    return cur.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("close") < F.lit(float(limit))).cast("long").alias("days_below"),
    )


def high_above_share(spark: SparkSession, data_dir: str, limit: float = 500.0) -> DataFrame:
    """Percentage of a ticker's days with high strictly above ``limit``, exact and
    rounded down; the denominator is the counted days."""
    cur = _current(spark, data_dir, ["high"])
    out = cur.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("high") > F.lit(float(limit))).cast("long").alias("days_above"),
    )
    out = out.withColumn("pct", share_pct(F.col("days_above"), F.col("days")))
    return out.withColumn("pct_floor", F.floor("pct").cast("int"))


def high_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of high and volume per ticker, with the number of pairs."""
    cur = _current(spark, data_dir, ["high", "volume"])
    both = F.col("high").isNotNull() & F.col("volume").isNotNull()
    return cur.groupBy("ticker").agg(
        F.count_if(both).cast("long").alias("pairs"),
        pearson("high", "volume").alias("corr"),
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored quotes in a repeatable order (no cleaning)."""
    quotes = read_table(spark, data_dir, "daily_quotes")
    order = [F.asc("trade_date"), F.asc("ticker"), F.asc("published_at"), F.asc_nulls_first("close")]
    return quotes.orderBy(*order).limit(int(n))


def approx_close_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Closing-price quartiles per ticker within ``rank_error * n`` ranks."""
    from tablelab.operators.aggregates import approx_quantiles

    cur = _current(spark, data_dir, ["close"])
    return approx_quantiles(cur, ["ticker"], "close", rank_error=rank_error)


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: trading days, days whose quote was restated (published again
    later), and the largest absolute change of the close between a day's first
    and latest publication (null when nothing was restated).

    Both levels are aggregations with fixed-width buffers (``min_by`` and
    ``max_by`` on the publication time), so they run as hash aggregations with
    partial aggregation before each shuffle.
    """
    quotes = read_table(spark, data_dir, "daily_quotes").withColumn("ticker", upper_key("ticker"))
    days = quotes.groupBy("ticker", "trade_date").agg(
        F.min("published_at").alias("first_pub"),
        F.max("published_at").alias("last_pub"),
        F.min_by("close", "published_at").alias("first_close"),
        F.max_by("close", "published_at").alias("last_close"),
    )
    restated = F.col("last_pub") > F.col("first_pub")
    change = F.when(restated, F.abs(F.col("last_close") - F.col("first_close")))
    return days.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(restated).cast("long").alias("restated_days"),
        F.max(change).alias("max_close_change"),
    )


def daily_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: trading days, daily returns, their mean and sample standard
    deviation (the volatility), and the worst one-day return.

    A day's return is its close over the previous trading day's close, minus
    one; it is missing on a ticker's first day, when either close is missing,
    or when the previous close is zero.  After :func:`current_quotes` a ticker
    holds at most one row per trading day, so the per-ticker window sorts a
    bounded number of rows in one task, and the statistics are then partially
    aggregated per ticker.
    """
    cur = _current(spark, data_dir, ["close"])
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    ret = F.try_divide(F.col("close"), prev) - F.lit(1.0)
    returns = cur.select("ticker", ret.alias("ret"))
    return returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("ret").alias("returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"),
        F.min("ret").alias("worst_return"),
    )


def close_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the largest peak-to-trough fall of the close: max_drawdown
    (the lowest close over the highest earlier-or-same-day close, minus one,
    so zero or negative), the trough day (earliest on ties) and the peak day
    (the earliest day reaching that highest close before the trough).

    One running-maximum window per ticker carries both the peak close and its
    day; one partially aggregated minimum then picks the trough.  Days without
    a close are skipped.  After :func:`current_quotes` a ticker holds at most
    one row per trading day, so each window sorts a bounded group.
    """
    cur = _current(spark, data_dir, ["close"]).where(F.col("close").isNotNull())
    running = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Highest close so far; on equal closes the earliest day (largest negated day number).
    peak = F.max(F.struct(F.col("close").alias("c"), (-F.unix_date("trade_date")).alias("neg_day"))).over(running)
    marked = cur.select("ticker", "trade_date", "close", peak.alias("peak"))
    dd = F.try_divide(F.col("close"), F.col("peak.c")) - F.lit(1.0)
    trough = F.min(
        F.when(dd.isNotNull(), F.struct(dd.alias("dd"), F.col("trade_date").alias("day"), F.col("peak.neg_day").alias("neg")))
    )
    out = marked.groupBy("ticker").agg(trough.alias("t"))
    return out.select(
        "ticker",
        F.col("t.dd").alias("max_drawdown"),
        F.date_from_unix_date(-F.col("t.neg")).alias("peak_day"),
        F.col("t.day").alias("trough_day"),
    )


def price_report_of(
    quotes: DataFrame, close_limit: float = 600.0, high_limit: float = 500.0
) -> DataFrame:
    """The price report as rows (ticker, metric, bucket, value) over current quotes.

    :func:`tablelab.plans.frames.price_report` per ticker: per-ticker
    statistics come from one aggregation, and the yearly maximum and the
    pooled monthly mean are two more aggregations over the same current
    quotes.  Each is partially aggregated before its (small) shuffle, so a
    ticker's rows never have to meet in one task.
    """
    return series_report(
        current_quotes(quotes), "trade_date", "high", "close", "volume", PRICE_MEASURES, ["ticker"],
        close_limit, high_limit,
    )


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price report over the stored quote table."""
    return price_report_of(read_table(spark, data_dir, "daily_quotes"))


def price_report_from_files(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Read comma-separated price files (header, inferred types), build the report
    and write it as a Parquet table at ``output_path``; returns the written table."""
    quotes = read_csv(spark, csv_path)
    report = price_report_of(quotes)
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# DuckDB queries stating the expected results over the stored tables, one per deterministic job.
CURRENT_QUOTES_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(ticker)) AS ticker, trade_date, open, high, low, close, volume, adj_close,
           published_at,
           row_number() OVER (PARTITION BY upper(trim(ticker)), trade_date
                              ORDER BY published_at DESC) AS rn
    FROM daily_quotes) t
  WHERE rn = 1)
"""

YEARLY_MAX_HIGH_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, max(high) AS max_high
FROM cur GROUP BY 1, 2
"""

MONTHLY_MEAN_CLOSE_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, CAST(month(trade_date) AS INTEGER) AS month, avg(close) AS mean_close
FROM cur GROUP BY 1, 2 ORDER BY 1, 2 DESC
"""

PRICES_IN_PESOS_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, trade_date, open * 18.35::DOUBLE AS open, high * 18.35::DOUBLE AS high,
       low * 18.35::DOUBLE AS low, close * 18.35::DOUBLE AS close,
       adj_close * 18.35::DOUBLE AS adj_close
FROM cur
"""

HV_RATIO_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, trade_date, high, volume, high / CAST(nullif(volume, 0) AS DOUBLE) AS hv_ratio FROM cur
"""

PEAK_HIGH_DAYS_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, trade_date, high FROM (
  SELECT ticker, trade_date, high,
         row_number() OVER (PARTITION BY ticker ORDER BY high DESC, trade_date) AS rank
  FROM cur WHERE high IS NOT NULL) t
WHERE rank <= 1
"""

VOLUME_RANGE_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, max(volume) AS max_volume, min(volume) AS min_volume FROM cur GROUP BY 1
"""

CLOSE_BELOW_COUNT_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE close < 600) AS BIGINT) AS days_below
FROM cur GROUP BY 1
"""

HIGH_ABOVE_SHARE_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker, days, days_above, pct, CAST(floor(pct) AS INTEGER) AS pct_floor FROM (
  SELECT ticker, CAST(count(*) AS BIGINT) AS days,
         CAST(count(*) FILTER (WHERE high > 500) AS BIGINT) AS days_above,
         100.0 * count(*) FILTER (WHERE high > 500) / count(*) AS pct
  FROM cur GROUP BY 1) t
"""

HIGH_VOLUME_CORRELATION_SQL = CURRENT_QUOTES_SQL + """
SELECT ticker,
       CAST(count(*) FILTER (WHERE high IS NOT NULL AND volume IS NOT NULL) AS BIGINT) AS pairs,
       regr_sxy(high, volume)
         / nullif(sqrt(regr_sxx(high, volume) * regr_syy(high, volume)), 0) AS corr
FROM cur GROUP BY 1
"""

FIRST_ROWS_SQL = """
SELECT * FROM daily_quotes
ORDER BY trade_date, ticker, published_at, close NULLS FIRST
LIMIT 5
"""

PRICE_REPORT_SQL = CURRENT_QUOTES_SQL + """,
prof AS (
  SELECT ticker, m.name AS bucket, count(m.v) AS n, avg(m.v) AS mean, stddev_samp(m.v) AS sd,
         min(m.v) AS mn, max(m.v) AS mx
  FROM (SELECT ticker, unnest([
          {'name': 'open', 'v': open}, {'name': 'high', 'v': high}, {'name': 'low', 'v': low},
          {'name': 'close', 'v': close}, {'name': 'volume', 'v': CAST(volume AS DOUBLE)},
          {'name': 'adj_close', 'v': adj_close}]) AS m FROM cur) t
  GROUP BY 1, 2),
per AS (
  SELECT ticker, count(*) AS days,
         count(*) FILTER (WHERE close < 600) AS below,
         100.0 * count(*) FILTER (WHERE high > 500) / count(*) AS pct,
         regr_sxy(high, volume)
           / nullif(sqrt(regr_sxx(high, volume) * regr_syy(high, volume)), 0) AS corr,
         arg_min(trade_date, (-high, trade_date)) AS peak_date, max(high) AS peak_high
  FROM cur GROUP BY 1)
SELECT ticker, 'count' AS metric, bucket, CAST(n AS DOUBLE) AS value FROM prof
UNION ALL SELECT ticker, 'mean', bucket, mean FROM prof
UNION ALL SELECT ticker, 'stddev', bucket, sd FROM prof
UNION ALL SELECT ticker, 'min', bucket, mn FROM prof
UNION ALL SELECT ticker, 'max', bucket, mx FROM prof
UNION ALL SELECT ticker, 'peak_high', strftime(peak_date, '%Y-%m-%d'), peak_high FROM per
UNION ALL SELECT ticker, 'close_below_600', '', CAST(below AS DOUBLE) FROM per
UNION ALL SELECT ticker, 'high_above_500_pct', '', pct FROM per
UNION ALL SELECT ticker, 'high_above_500_pct_floor', '', floor(pct) FROM per
UNION ALL SELECT ticker, 'corr_high_volume', '', corr FROM per
UNION ALL SELECT ticker, 'year_max_high', CAST(year(trade_date) AS VARCHAR), max(high)
          FROM cur GROUP BY ticker, year(trade_date)
UNION ALL SELECT ticker, 'month_mean_close', CAST(month(trade_date) AS VARCHAR), avg(close)
          FROM cur GROUP BY ticker, month(trade_date)
"""


# Keyed merge of published quotes into a stored price table.

def merge_quotes(table_path: str, quotes: DataFrame) -> None:
    """Merge published quotes into the price table at ``table_path``.

    A row replaces the stored one for its ticker and day only if it was published later.
    The table is partitioned by the month of ``trade_date``, so a merge
    rewrites only the months that it has quotes for.
    """
    from tablelab.sources.merged import merge_rows

    rows = quotes.withColumn("ticker", upper_key("ticker"))
    month = F.date_format("trade_date", "yyyy-MM")
    merge_rows(table_path, rows, QUOTE_TYPES, month, ["ticker", "trade_date"], "published_at")


def read_price_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The price table: one row per ticker and day."""
    from tablelab.sources.merged import read_merged

    return read_merged(spark, table_path, QUOTE_TYPES)


def upsert_quotes(
    spark: SparkSession, batches: DataFrame, table_path: str, batch_col: str = "batch", at_once: int = 500
) -> DataFrame:
    """Merge batches of published quotes, told apart by ``batch_col``, into the price
    table at ``table_path``, in ascending order; returns the table.

    Where several batches wait, a merge takes up to ``at_once`` of them, which
    gives the same rows as one merge for each.
    """
    waiting = [r[0] for r in batches.select(batch_col).distinct().orderBy(batch_col).collect()]
    for low in range(0, len(waiting), at_once):
        part = waiting[low : low + at_once]
        merge_quotes(table_path, batches.where(F.col(batch_col).between(part[0], part[-1])))
    return read_price_table(spark, table_path)


UPSERT_QUOTES_SQL = CURRENT_QUOTES_SQL + "SELECT * FROM cur"

DAILY_RETURN_VOLATILITY_SQL = CURRENT_QUOTES_SQL + """,
r AS (
  SELECT ticker,
         close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS ret
  FROM cur)
SELECT ticker, count(*) AS days, count(ret) AS returns, avg(ret) AS mean_return,
       stddev_samp(ret) AS volatility, min(ret) AS worst_return
FROM r GROUP BY ticker
"""

CLOSE_DRAWDOWN_SQL = CURRENT_QUOTES_SQL + """,
x AS (
  SELECT ticker, trade_date, close,
         max(close) OVER (PARTITION BY ticker ORDER BY trade_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
  FROM cur WHERE close IS NOT NULL),
d AS (
  SELECT ticker, trade_date, peak_close, close / NULLIF(peak_close, 0) - 1 AS dd FROM x),
t AS (
  SELECT * FROM (
    SELECT ticker, trade_date AS trough_day, peak_close, dd,
           row_number() OVER (PARTITION BY ticker ORDER BY dd, trade_date) AS rn
    FROM d WHERE dd IS NOT NULL) s
  WHERE rn = 1)
SELECT t.ticker, t.dd AS max_drawdown,
       (SELECT min(x.trade_date) FROM x
        WHERE x.ticker = t.ticker AND x.close = t.peak_close AND x.trade_date <= t.trough_day) AS peak_day,
       t.trough_day
FROM t
"""

QUOTE_RESTATEMENTS_SQL = """
WITH d AS (
  SELECT upper(trim(ticker)) AS ticker, trade_date, min(published_at) AS first_pub,
         max(published_at) AS last_pub, arg_min(close, published_at) AS first_close,
         arg_max(close, published_at) AS last_close
  FROM daily_quotes GROUP BY 1, 2)
SELECT ticker, count(*) AS days, count(*) FILTER (WHERE last_pub > first_pub) AS restated_days,
       max(CASE WHEN last_pub > first_pub THEN abs(last_close - first_close) END) AS max_close_change
FROM d GROUP BY ticker
"""


# Column types of the quote table, in table order.
QUOTE_TYPES = {
    "ticker": "string",
    "trade_date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "adj_close": "double",
    "published_at": "timestamp_ntz",
}


def quote_rules() -> dict:
    """Validation rules of published quotes: reason -> condition marking a bad row."""
    price_cols = ("open", "high", "low", "close", "adj_close")
    non_positive = F.lit(False)
    for c in price_cols:
        non_positive = non_positive | F.coalesce(F.col(c) <= 0, F.lit(False))
    return {
        "missing ticker": F.col("ticker").isNull() | (F.col("ticker") == ""),
        "bad trade_date": F.col("trade_date").isNull(),
        "bad published_at": F.col("published_at").isNull(),
        "high below low": F.col("high") < F.col("low"),
        "non-positive price": non_positive,
        "negative volume": F.col("volume") < 0,
    }


def ingest_quote_files(spark: SparkSession, path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Load comma-separated price files with a header into the typed quote table.

    Columns are typed by name; the ticker is trimmed and upper-cased; rows with
    no ticker, date or publication time, with high below low, a non-positive
    price or a negative volume go to quarantine with their raw line.  Exact
    repeats are kept once and restatements stay separate rows.
    """
    from tablelab.sources.ingest import load_validated

    return load_validated(
        spark,
        path,
        QUOTE_TYPES,
        quote_rules(),
        output_path,
        quarantine_path,
        transforms={"ticker": upper_key("ticker")},
    )
