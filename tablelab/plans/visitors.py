"""Ad views in the order of each visitor's time: history, sessions, retention, and a backtest of the click model.

All jobs work on distinct views.  A crawler-like visitor holds a large share
of them, so no job sorts its views in a single task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.models import checkpointed
from tablelab.operators.windows import running_aggregates
from tablelab.plans.ad_views import (
    CLICK_FEATURES,
    CLICK_INPUT,
    DISTINCT_VIEWS_SQL,
    click_frame,
    distinct_views,
    fit_click_model,
    micros_of,
)
from tablelab.sources.tables import read_table


def known_at() -> Column:
    """When a view is known: it has happened and has arrived."""
    return F.greatest("ts", "received_at")


def clicked() -> Column:
    return (F.col("clicked_on_ad") == 1).cast("long")


def view_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct view, what was known of its visitor's earlier views at that moment.

    See :func:`add_view_history`.
    """
    return add_view_history(distinct_views(read_table(spark, data_dir, "ad_views"), ["visitor_id", "ts", "clicked_on_ad"]))


def add_view_history(views: DataFrame, ranges: int | None = None) -> DataFrame:
    """``prior_views, prior_clicks, prior_rate, last_view_at`` for each of the distinct ``views``.

    A view's history holds the visitor's views that had happened and had
    arrived before it happened, so features for training hold nothing that
    was unknown when the ad was shown.  ``prior_rate`` leaves out views with an
    unknown click; it is null without others.  ``last_view_at`` is the latest
    time of a view in the history.

    Each view stands for two events on its visitor's time line: it asks for its
    history when it happens, and adds to later ones when it is known.  At equal
    times, questions come first.  ``seen`` is the time of the view that an event
    adds.  ``ranges`` is the number of parts that :func:`running_aggregates` cuts
    the events of large visitors into.
    """
    view = [F.col(c) for c in ("view_id", "clicked_on_ad")]
    asks = F.struct(F.col("ts").alias("at"), F.lit(0).cast("long").alias("adds"), F.lit(None).alias("seen"), *view)
    adds = F.struct(known_at().alias("at"), F.lit(1).cast("long").alias("adds"), F.col("ts").alias("seen"), *view)
    own = F.col("adds") == 1
    history = running_aggregates(
        views,
        ["visitor_id"],
        [F.col("at"), F.col("adds")],
        sums={
            "prior_views": F.col("adds"),
            "prior_clicks": F.when(own, F.coalesce(clicked(), F.lit(0))).otherwise(0).cast("long"),
            "labelled": F.when(own & F.col("clicked_on_ad").isNotNull(), 1).otherwise(0).cast("long"),
        },
        maxima={"last_view_at": F.col("seen")},
        ranges=ranges,
        events=F.array(asks, adds),
    )
    rate = F.try_divide(F.col("prior_clicks").cast("double"), F.col("labelled").cast("double"))
    return history.where(~own).select(
        "view_id",
        "visitor_id",
        F.col("at").alias("ts"),
        "clicked_on_ad",
        "prior_views",
        "prior_clicks",
        rate.alias("prior_rate"),
        "last_view_at",
    )


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = 1800) -> DataFrame:
    """Each visitor's distinct views in sessions; see :func:`sessions_of`."""
    views = distinct_views(read_table(spark, data_dir, "ad_views"), ["visitor_id", "ts", "clicked_on_ad"])
    return sessions_of(views, gap_seconds)


def sessions_of(views: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Group each visitor's views into sessions that are more than ``gap_seconds`` apart.

    A pause of exactly the gap continues a session; an unknown click is none.

    Views in the same slot of time, one gap long, always share a session, so
    they are first summed up per visitor and slot.  What is left to put in
    order is one row per slot: it grows with the time span, not with a
    visitor's views.
    """
    gap = round(gap_seconds * 1_000_000)
    at = micros_of(F.col("ts"))
    slots = views.groupBy("visitor_id", (at - F.pmod(at, F.lit(max(gap, 1)))).alias("slot")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"),
    )
    order = Window.partitionBy("visitor_id").orderBy("slot")
    pause = micros_of(F.col("session_start")) - micros_of(F.lag("session_end").over(order))
    begins = slots.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    numbered = begins.withColumn("session", F.sum("begins").over(order))
    sessions = numbered.groupBy("visitor_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
    )
    return sessions.drop("session")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of visitors by their first view, and how many of each come back in later weeks.

    Views are first counted per visitor and week (from Monday), so a visitor
    has one row per week at most.
    """
    views = distinct_views(read_table(spark, data_dir, "ad_views"), ["visitor_id", "ts"])
    week = F.to_date(F.date_trunc("week", "ts"))
    weeks = views.groupBy("visitor_id", week.alias("week")).agg(F.count(F.lit(1)).alias("views"))
    weeks = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("visitor_id")))
    later = (F.date_diff("week", "cohort") / 7).cast("int")
    rows = weeks.groupBy("cohort", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("returned"), F.sum("views").alias("views")
    )
    # All visitors of a cohort have a view in its first week.
    visitors = F.max(F.when(F.col("weeks_later") == 0, F.col("returned"))).over(Window.partitionBy("cohort"))
    return rows.select(
        "cohort", "weeks_later", visitors.alias("visitors"), "returned", "views", (F.col("returned") / visitors).alias("share")
    )


def click_model_backtest(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Per month, how well a click model fitted to what was known before it predicts its views.

    See :func:`backtest_click_model`.
    """
    views = distinct_views(read_table(spark, data_dir, "ad_views"), CLICK_INPUT)
    return backtest_click_model(views, parallelism)


def backtest_click_model(views: DataFrame, parallelism: int = 4) -> DataFrame:
    """Fit the click model anew for each month of the distinct ``views`` and score that month.

    A month's model learns from the usable views that had happened and had
    arrived before the month.  ``expected_clicks`` is the sum of its
    probabilities and ``accuracy`` the share of right predictions; both are null
    when those earlier views lack clicks or lack others.

    All fits read one prepared table, ``parallelism`` of them at a time, and one
    pass scores all months.  The driver holds a few numbers for each month.
    """
    spark = views.sparkSession
    month = F.to_date(F.date_trunc("month", "ts"))
    # The first month that begins after the view is known.
    learned = F.add_months(F.to_date(F.date_trunc("month", known_at())), 1)
    frame = click_frame(views).select(*CLICK_FEATURES, "label", month.alias("month"), learned.alias("learned"))
    frame = checkpointed(frame)

    months = [r[0] for r in frame.select("month").distinct().orderBy("month").collect()]
    counts = frame.groupBy("learned").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("clicks")).collect()

    def model_of(m) -> tuple:
        known = [r for r in counts if r["learned"] <= m]
        n, clicks = sum(r["n"] for r in known), sum(r["clicks"] for r in known)
        if not 0 < clicks < n:
            return m, n, None, None
        fitted = fit_click_model(frame.where(F.col("learned") <= F.lit(m)), tol=1e-10, maxIter=500).stages[-1]
        return m, n, float(fitted.intercept), [float(w) for w in fitted.coefficients.toArray()]

    with ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        rows = list(pool.map(model_of, months))
    models = spark.createDataFrame(rows, "month date, train_views long, intercept double, weights array<double>")

    margin = F.col("intercept")
    for i, name in enumerate(CLICK_FEATURES):
        margin = margin + F.col(name) * F.col("weights")[i]
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    # One row for each calendar month.
    scored = frame.join(F.broadcast(models), "month").withColumn("probability", probability)
    hit = (F.col("probability") > 0.5).cast("double") == F.col("label")
    return scored.groupBy("month").agg(
        F.first("train_views").alias("train_views"),
        F.count(F.lit(1)).alias("test_views"),
        F.sum("label").cast("long").alias("clicks"),
        F.sum("probability").alias("expected_clicks"),
        F.avg(hit.cast("double")).alias("accuracy"),
    )


# DuckDB queries stating the expected results.
VIEW_HISTORY_FEATURES_SQL = DISTINCT_VIEWS_SQL + """
SELECT v.view_id, any_value(v.visitor_id) AS visitor_id, any_value(v.ts) AS ts, any_value(v.clicked_on_ad) AS clicked_on_ad,
       count(h.view_id) AS prior_views, count(*) FILTER (WHERE h.clicked_on_ad = 1) AS prior_clicks,
       avg(h.clicked_on_ad) AS prior_rate, max(h.ts) AS last_view_at
FROM dv v LEFT JOIN dv h ON h.visitor_id = v.visitor_id AND greatest(h.ts, h.received_at) < v.ts
GROUP BY v.view_id
"""

VISITOR_SESSIONS_SQL = DISTINCT_VIEWS_SQL + """,
moments AS (
  SELECT visitor_id, ts, count(*) AS views, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks FROM dv GROUP BY visitor_id, ts),
marked AS (
  SELECT *, coalesce(CAST(ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts) > INTERVAL 30 MINUTE AS INTEGER), 1) AS begins
  FROM moments),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY visitor_id ORDER BY ts) AS session FROM marked)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks
FROM numbered GROUP BY visitor_id, session
"""

VISITOR_RETENTION_SQL = DISTINCT_VIEWS_SQL + """,
weeks AS (
  SELECT visitor_id, CAST(date_trunc('week', ts) AS DATE) AS week,
         min(CAST(date_trunc('week', ts) AS DATE)) OVER (PARTITION BY visitor_id) AS cohort FROM dv),
sizes AS (SELECT cohort, count(DISTINCT visitor_id) AS visitors FROM weeks GROUP BY cohort)
SELECT cohort, CAST((week - cohort) // 7 AS INTEGER) AS weeks_later, any_value(visitors) AS visitors,
       count(DISTINCT visitor_id) AS returned, count(*) AS views, count(DISTINCT visitor_id) / any_value(visitors) AS share
FROM weeks JOIN sizes USING (cohort) GROUP BY cohort, week
"""
