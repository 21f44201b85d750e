"""Ad-view analytics: distinct views, captions, headline lists, click rates and lateness.

The collector delivers some views twice: exact repeats and re-sent copies
that differ only in ``received_at``.  *Distinct views* keep one row per
``view_id``, the copy that arrived first.  One crawler-like visitor holds a
large share of all rows, so per-visitor work relies on partial aggregation
(or on a partial group limit before the shuffle) rather than on sorting or
buffering a visitor's rows in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.scalar import fill_template, folded_key, is_palindrome, text_slice
from tablelab.operators.dedupe import earliest_per_key
from tablelab.operators.inspection import example_record as record_pairs
from tablelab.operators.windows import top_k
from tablelab.sources.tables import read_table

# Visitor features of the click model, in model order; ``hour`` is derived from ``ts``.
CLICK_FEATURES = ("daily_time_on_site", "age", "area_income", "daily_internet_usage", "hour", "male")

# Stored columns the click model reads.
CLICK_INPUT = ("ts", "daily_time_on_site", "age", "area_income", "daily_internet_usage", "male", "clicked_on_ad")


def distinct_views(views: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per view_id: the copy with the earliest ``received_at``.

    ``columns`` limits the carried columns (besides view_id and received_at),
    so a job reads and shuffles only what it uses; by default all are kept.
    """
    if columns is not None:
        extra = [c for c in columns if c not in ("view_id", "received_at")]
        views = views.select("view_id", "received_at", *extra)
    return earliest_per_key(views, ["view_id"], "received_at")


def _distinct(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Distinct views; ``where`` may only test columns that copies share (all but
    received_at), and then runs before the de-duplication."""
    views = read_table(spark, data_dir, "ad_views")
    if where is not None:
        views = views.where(where)
    return distinct_views(views, columns)


def known_click() -> Column:
    """Views whose click outcome is known (copies share it)."""
    return F.col("clicked_on_ad").isNotNull()


def dedupe_ad_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views with every column of the kept copy."""
    return _distinct(spark, data_dir)


def view_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Visitor <id> saw: <headline>' per distinct view; a null headline prints as 'null'."""
    views = _distinct(spark, data_dir, ["visitor_id", "ad_topic_line"])
    caption = fill_template("Visitor %d saw: %s", "visitor_id", "ad_topic_line")
    return views.select("view_id", caption.alias("caption"))


def headline_slice(spark: SparkSession, data_dir: str, start: int = 5, stop: int = 9) -> DataFrame:
    """Characters [start, stop) of each distinct view's headline."""
    views = _distinct(spark, data_dir, ["ad_topic_line"])
    return views.select("view_id", text_slice("ad_topic_line", start, stop).alias("piece"))


def palindrome_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored city name, whether it reads the same backwards, and its row count."""
    views = read_table(spark, data_dir, "ad_views").where(F.col("city").isNotNull())
    counts = views.groupBy("city").agg(F.count(F.lit(1)).alias("views"))
    return counts.select("city", is_palindrome("city").alias("is_palindrome"), "views")


def _day_views(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    views = _distinct(spark, data_dir, ["visitor_id", "ts", "ad_topic_line", "clicked_on_ad"], where)
    return views.select("visitor_id", F.to_date("ts").alias("day"), "ts", "view_id", "ad_topic_line", "clicked_on_ad")


def ordered_values(entries: Column, value_field: str) -> Column:
    """Sort an array of structs by their leading fields and keep one field."""
    return F.transform(F.array_sort(entries), lambda e: e[value_field])


def visitor_day_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (visitor_id, day), the headlines of clicked views then of the others,
    each in (ts, view_id) order, as rows (visitor_id, day, position, topic).

    The row form of :func:`visitor_day_topics` for visitor-days of any size:
    positions are running counts from :func:`running_sum`, which splits an
    oversized visitor-day into ranges of its order key instead of sorting it
    in one task.  The order key packs (clicked first, ts in microseconds) into
    one bigint, valid for timestamps within about 70 years of 1970.
    """
    from tablelab.operators.windows import running_sum

    views = _day_views(spark, data_dir, known_click())
    part = F.when(F.col("clicked_on_ad") == 1, 0).otherwise(1).cast("long")
    keyed = views.withColumn("_order", part * F.lit(1 << 52) + micros_of(F.col("ts")))
    counted = running_sum(keyed, ["visitor_id", "day"], "_order", F.lit(1), tiebreak=["view_id"])
    return counted.select(
        "visitor_id", "day", F.col("_prefix").cast("int").alias("position"), F.col("ad_topic_line").alias("topic")
    )


def visitor_day_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (visitor_id, day), headlines of clicked views followed by the not-clicked
    ones, each part in (ts, view_id) order; repeats kept, null headlines kept
    as null elements, views with an unknown click left out.

    The list is gathered with ``collect_list`` (partial lists are built before
    the shuffle) and put in order by one array sort.
    """
    views = _day_views(spark, data_dir, known_click())
    entry = F.struct(
        F.when(F.col("clicked_on_ad") == 1, 0).otherwise(1).alias("part"),
        F.col("ts"),
        F.col("view_id"),
        F.col("ad_topic_line").alias("topic"),
    )
    lists = views.groupBy("visitor_id", "day").agg(F.collect_list(entry).alias("_e"))
    return lists.select("visitor_id", "day", ordered_values(F.col("_e"), "topic").alias("topics"))


def micros_of(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, as bigint."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), ts)


def day_topic_slice(spark: SparkSession, data_dir: str, start: int = 3, stop: int = 6) -> DataFrame:
    """Per (visitor_id, day), headlines at zero-based positions [start, stop) of the
    day's list ordered by (ts, view_id).

    Only the first ``stop`` headlines of a visitor-day can be in the slice, so
    the ranking keeps ranks up to ``stop``; Spark applies that limit within each
    map task before the shuffle, and a hot visitor sends at most ``stop`` rows
    per task.  Beyond Spark's partial-limit threshold (1000 ranks), positions
    come from :func:`running_sum`, which splits oversized visitor-days.
    """
    from tablelab.operators.windows import running_sum

    lo, hi = max(int(start), 0), max(int(stop), 0)
    views = _day_views(spark, data_dir)
    keep = max(hi, 1)
    if keep <= 1000:
        w = Window.partitionBy("visitor_id", "day").orderBy("ts", "view_id")
        ranked = views.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= keep)
    else:
        keyed = views.withColumn("_order", micros_of(F.col("ts")))
        counted = running_sum(keyed, ["visitor_id", "day"], "_order", F.lit(1), tiebreak=["view_id"])
        ranked = counted.withColumnRenamed("_prefix", "_pos").where(F.col("_pos") <= keep)
    wanted = (F.col("_pos") > lo) & (F.col("_pos") <= hi)
    entry = F.when(wanted, F.struct(F.col("_pos"), F.col("ad_topic_line").alias("topic")))
    lists = ranked.groupBy("visitor_id", "day").agg(F.collect_list(entry).alias("_e"))
    return lists.select("visitor_id", "day", ordered_values(F.col("_e"), "topic").alias("part"))


def _click_counts(df: DataFrame, *keys: Column) -> DataFrame:
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("clicked_on_ad") == 1).cast("long").alias("clicks"),
    )
    return out.withColumn("rate", F.try_divide(F.col("clicks").cast("double"), F.col("views").cast("double")))


def click_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, clicks and click-through rate per hour of day (wall clock)."""
    views = _distinct(spark, data_dir, ["ts", "clicked_on_ad"], known_click())
    return _click_counts(views, F.hour("ts").alias("hour"))


def click_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, clicks and click-through rate per country, matched regardless of
    case and surrounding white space (accents still distinguish)."""
    views = _distinct(spark, data_dir, ["country", "clicked_on_ad"], known_click())
    return _click_counts(views, folded_key("country").alias("country_key"))


def click_rate_by_age_band(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Views, clicks and click-through rate per age band [band_start, band_start +
    width) of distinct views with a known click; unknown ages form their own
    (null) band."""
    views = _distinct(spark, data_dir, ["age", "clicked_on_ad"], known_click())
    band = (F.floor(F.col("age") / F.lit(int(width))) * F.lit(int(width))).cast("int")
    return _click_counts(views, band.alias("band_start"))


def late_view_report(spark: SparkSession, data_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Per event day, distinct views and those received more than ``delay_seconds`` late."""
    views = _distinct(spark, data_dir, ["ts"])
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    late = lag > F.lit(int(delay_seconds) * 1_000_000)
    out = views.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(late).cast("long").alias("late_views"),
    )
    return out.withColumn("late_share", F.try_divide(F.col("late_views").cast("double"), F.col("views").cast("double")))


def late_view_hours(
    spark: SparkSession, data_dir: str, probs: Sequence[float] = (0.5, 0.9, 0.99), rank_error: float = 0.001
) -> DataFrame:
    """Per hour of arrival (``received_at`` truncated to the hour), the distinct
    views that arrived and how late they were: mean, maximum and approximate
    quantiles of ``received_at - ts`` in seconds.

    Shows when the collector falls behind.  The quantiles come from mergeable
    sketches (each value's rank lies within ``rank_error * views`` of the
    exact rank), so a busy hour is summarised by partial aggregates and never
    gathered into one task.  A view without ``ts`` counts as arrived but has
    no delay.
    """
    views = _distinct(spark, data_dir, ["ts"])
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")).cast("double") / F.lit(1e6)
    accuracy = max(int(10.0 / rank_error), 1)
    out = views.groupBy(F.date_trunc("hour", F.col("received_at")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("views"),
        F.avg(delay).alias("mean_delay_s"),
        F.percentile_approx(delay, list(probs), accuracy).alias("_q"),
        F.max(delay).alias("max_delay_s"),
    )
    names = [f"p{round(p * 100):02d}_delay_s" for p in probs]
    return out.select(
        "arrival_hour", "views", "mean_delay_s", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_delay_s"
    )


def top_visitors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most distinct views, with clicks and rate.

    Per-visitor counts are partial aggregates before the shuffle, so the hot
    visitor costs one partial row per map task.
    """
    views = _distinct(spark, data_dir, ["visitor_id", "clicked_on_ad"])
    per = views.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("clicked_on_ad") == 1).cast("long").alias("clicks"),
    )
    ranked = top_k(per, [F.desc("views"), F.asc("visitor_id")], k)
    rate = F.try_divide(F.col("clicks").cast("double"), F.col("views").cast("double"))
    return ranked.select(F.col("rank").cast("int"), "visitor_id", "views", "clicks", rate.alias("rate"))


def approx_distinct_visitors(spark: SparkSession, data_dir: str, relative_error: float = 0.1) -> DataFrame:
    """Estimated distinct visitors per country key (HyperLogLog++ sketches that
    merge across tasks); the sketch is sized for a tenth of the stated error."""
    views = read_table(spark, data_dir, "ad_views")
    rsd = max(min(relative_error / 10.0, 0.05), 0.005)
    return views.groupBy(folded_key("country").alias("country_key")).agg(
        F.approx_count_distinct("visitor_id", rsd).cast("long").alias("visitors")
    )


def example_record(spark: SparkSession, data_dir: str, skip: int = 0) -> DataFrame:
    """The first stored view (by ts, view_id, received_at) as (position, column, value) text."""
    views = read_table(spark, data_dir, "ad_views")
    return record_pairs(views, ["ts", "view_id", "received_at"], skip=skip)


# DuckDB queries stating the expected results.
DISTINCT_VIEWS_SQL = """
WITH dv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY received_at) AS rn FROM ad_views) t
  WHERE rn = 1)
"""

DEDUPE_AD_VIEWS_SQL = DISTINCT_VIEWS_SQL + "SELECT * FROM dv"

VIEW_CAPTIONS_SQL = DISTINCT_VIEWS_SQL + """
SELECT view_id, 'Visitor ' || CAST(visitor_id AS VARCHAR) || ' saw: ' || coalesce(ad_topic_line, 'null') AS caption
FROM dv
"""

HEADLINE_SLICE_SQL = DISTINCT_VIEWS_SQL + """
SELECT view_id, substring(ad_topic_line, 6, 4) AS piece FROM dv
"""

PALINDROME_CITIES_SQL = """
SELECT city, city = reverse(city) AS is_palindrome, count(*) AS views
FROM ad_views WHERE city IS NOT NULL GROUP BY city
"""

VISITOR_DAY_TOPICS_SQL = DISTINCT_VIEWS_SQL + """
SELECT visitor_id, CAST(ts AS DATE) AS day,
       list(ad_topic_line ORDER BY CASE WHEN clicked_on_ad = 1 THEN 0 ELSE 1 END, ts, view_id) AS topics
FROM dv WHERE clicked_on_ad IS NOT NULL GROUP BY 1, 2
"""

DAY_TOPIC_SLICE_SQL = DISTINCT_VIEWS_SQL + """
SELECT visitor_id, CAST(ts AS DATE) AS day,
       coalesce(list(ad_topic_line ORDER BY ts, view_id)[4:6], []) AS part
FROM dv GROUP BY 1, 2
"""

CLICK_RATE_BY_HOUR_SQL = DISTINCT_VIEWS_SQL + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS views,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS rate
FROM dv WHERE clicked_on_ad IS NOT NULL GROUP BY 1
"""

CLICK_RATE_BY_COUNTRY_SQL = DISTINCT_VIEWS_SQL + """
SELECT lower(trim(country)) AS country_key, count(*) AS views,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS rate
FROM dv WHERE clicked_on_ad IS NOT NULL GROUP BY 1
"""

LATE_VIEW_REPORT_SQL = DISTINCT_VIEWS_SQL + """
SELECT CAST(ts AS DATE) AS day, count(*) AS views,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) AS late_views,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) / count(*) AS late_share
FROM dv GROUP BY 1
"""

VISITOR_DAY_TOPIC_ROWS_SQL = DISTINCT_VIEWS_SQL + """
SELECT visitor_id, CAST(ts AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY visitor_id, CAST(ts AS DATE)
            ORDER BY CASE WHEN clicked_on_ad = 1 THEN 0 ELSE 1 END, ts, view_id) AS INTEGER) AS position,
       ad_topic_line AS topic
FROM dv WHERE clicked_on_ad IS NOT NULL
"""

CLICK_RATE_BY_AGE_BAND_SQL = DISTINCT_VIEWS_SQL + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band_start, count(*) AS views,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS rate
FROM dv WHERE clicked_on_ad IS NOT NULL GROUP BY 1
"""

TOP_VISITORS_SQL = DISTINCT_VIEWS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, visitor_id, views, clicks, clicks / views AS rate FROM (
  SELECT visitor_id, count(*) AS views, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
         row_number() OVER (ORDER BY count(*) DESC, visitor_id) AS rank
  FROM dv GROUP BY visitor_id) t
WHERE rank <= 10
"""


# Click model: logistic regression on visitor features and the hour of day.

def click_frame(views: DataFrame) -> DataFrame:
    """Distinct views with the model features (hour derived from ``ts``), the
    label as a double, and only rows where all of them are known."""
    framed = views.withColumn("hour", F.hour("ts")).withColumn("label", F.col("clicked_on_ad").cast("double"))
    ok = F.col("label").isNotNull()
    for c in CLICK_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return framed.where(ok)


def fit_click_model(train: DataFrame, **params):
    """Assembly and unregularised logistic regression on click frames."""
    from tablelab.operators.features import assembler
    from tablelab.operators.models import fit_pipeline, logistic

    return fit_pipeline(train, [assembler(CLICK_FEATURES), logistic(**params)])


def predict_ad_clicks(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Held-out confusion matrix (label, prediction, n over 0/1) of the click model
    fitted on a keyed 70/30 split of usable distinct views."""
    from tablelab.operators.evaluation import confusion_matrix
    from tablelab.operators.features import keyed_split_column

    from tablelab.operators.models import checkpointed

    frame = checkpointed(click_frame(_distinct(spark, data_dir, CLICK_INPUT)))
    parts = frame.withColumn("_part", keyed_split_column("view_id", seed))
    train = parts.where(F.col("_part") == "train")
    test = parts.where(F.col("_part") == "test")
    scored = fit_click_model(train).transform(test)
    cm = confusion_matrix(
        scored.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")),
        classes=[0, 1],
    )
    return cm


def ad_click_accuracy(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """One row: held-out views and accuracy of the click model of :func:`predict_ad_clicks`."""
    from tablelab.operators.evaluation import matrix_accuracy

    return matrix_accuracy(predict_ad_clicks(spark, data_dir, seed), "test_views")


def click_coefficients(model) -> list[tuple[str, float]]:
    """(term, coefficient) rows of a fitted click pipeline, on the raw feature scale."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (name, float(w)) for name, w in zip(CLICK_FEATURES, lr.coefficients.toArray())
    ]


def click_model_coefficients(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the click model on all usable distinct views, save it to
    ``model_path`` when given, and report its coefficients."""
    model = fit_click_model(click_frame(_distinct(spark, data_dir, CLICK_INPUT)))
    if model_path:
        model.write().overwrite().save(model_path)
    return spark.createDataFrame(click_coefficients(model), "term string, coefficient double")


def click_score_columns(intercept: float, weights, threshold: float = 0.5) -> tuple[Column, Column]:
    """Probability and 0/1 prediction of a logistic click model as native column
    arithmetic (no vector columns, no Python per row); null when a feature is null."""
    margin = F.lit(float(intercept))
    known = F.lit(True)
    for name, w in zip(CLICK_FEATURES, weights):
        x = (F.hour("ts") if name == "hour" else F.col(name)).cast("double")
        margin = margin + x * F.lit(float(w))
        known = known & x.isNotNull()
    prob = F.when(known, F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    pred = F.when(prob.isNotNull(), (prob > F.lit(float(threshold))).cast("int"))
    return prob, pred


def load_click_model(model_path: str):
    """Intercept, weights and threshold of a saved click pipeline."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    lr = model.stages[-1]
    return float(lr.intercept), [float(w) for w in lr.coefficients.toArray()], float(lr.getThreshold())


def score_views(views: DataFrame, intercept: float, weights, threshold: float = 0.5) -> DataFrame:
    """(view_id, probability, prediction) for each row of ``views``."""
    prob, pred = click_score_columns(intercept, weights, threshold)
    return views.select("view_id", prob.alias("probability"), pred.alias("prediction"))


# Columns a view needs for scoring.
SCORING_INPUT = ("view_id", "ts", "daily_time_on_site", "age", "area_income", "daily_internet_usage", "male")


def _source_version(table: DataFrame, model) -> str:
    """Names the files behind ``table``, by path, size and time of change, together with a model's numbers."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(repr((total, model)).encode()).hexdigest()[:16]


def score_ad_views_batch(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_path: str,
    chunks: int = 16,
    parallelism: int = 4,
) -> DataFrame:
    """Score every distinct view with the saved click model into ``output_path``,
    resuming after a stop without rescoring finished input.

    Finished work belongs to the input files and the model it came from: it
    lies in a folder named by both, so a run after new data or with a new
    model scores every view again and returns only its own scores.

    The distinct views are first written once to a work table split into
    ``chunks`` hash buckets of view_id (skipped when already complete).  Each
    bucket is then scored and written as its own output partition; a bucket
    whose output has committed is skipped on a rerun, so a stopped job redoes
    only unfinished buckets, and each bucket reads only its own files.
    Buckets commit independently, so up to ``parallelism`` of them are scored
    at a time (one Spark job each, submitted from driver threads) and share
    the cluster's task slots instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    from tablelab.sources.store import path_exists

    intercept, weights, threshold = load_click_model(model_path)
    source = _source_version(read_table(spark, data_dir, "ad_views"), (intercept, weights, threshold))
    work = f"{output_path.rstrip('/')}_work/source={source}"
    if not path_exists(spark, f"{work}/_SUCCESS"):
        views = _distinct(spark, data_dir, SCORING_INPUT).select(*SCORING_INPUT)
        bucket = F.pmod(F.xxhash64("view_id"), F.lit(int(chunks))).alias("chunk")
        views.select(*SCORING_INPUT, bucket).write.mode("overwrite").partitionBy("chunk").parquet(work)
    output = f"{output_path.rstrip('/')}/source={source}"

    def target(c: int) -> str:
        return f"{output}/chunk={c}"

    pending = [
        c
        for c in range(int(chunks))
        if not path_exists(spark, f"{target(c)}/_SUCCESS") and path_exists(spark, f"{work}/chunk={c}")
    ]

    def score_chunk(c: int) -> None:
        part = spark.read.parquet(f"{work}/chunk={c}")
        score_views(part, intercept, weights, threshold).write.mode("overwrite").parquet(target(c))

    if pending:
        with ThreadPoolExecutor(max_workers=max(1, min(int(parallelism), len(pending)))) as pool:
            list(pool.map(score_chunk, pending))
    schema = "view_id bigint, probability double, prediction int"
    if not path_exists(spark, output):  # no views at all
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select("view_id", "probability", "prediction")
