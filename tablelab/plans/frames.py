"""End-to-end jobs over any DataFrame, with the caller naming the columns.

The table jobs beside this module clean and de-duplicate their own stored
tables first.  The jobs here take a DataFrame as it is, for instance straight
from :func:`tablelab.sources.text.read_csv`, and the names of its columns,
which may hold spaces, hyphens or parentheses.  Each one composes the
library's operators: the price report is a few partially aggregated
aggregations, and the model jobs split, assemble, fit on a cached training
part, then score and count the held-out part on the executors.

Rows a model cannot use (a null feature or label) are left out of its fit and
its evaluation; everything else is kept.  A model job's usable rows are
computed once and checkpointed, so indexing, training and scoring read them
instead of recomputing the caller's lineage, and the training and held-out
parts come from the same materialised rows.  Splits follow Spark's sampling split
with the given seed, or a hash of (seed, ``key``) when a key column is named,
which is repeatable on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, StandardScaler, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of
from tablelab.operators.aggregates import pearson, share_pct, stat_columns
from tablelab.operators.evaluation import accuracy, clustering_cost, confusion_matrix, error_rate
from tablelab.operators.features import assembler, to_array, train_test_split
from tablelab.operators.models import (
    checkpointed,
    cluster_centres_rows,
    decision_tree,
    fit_kmeans,
    fit_kmeans_converged,
    logistic,
    perceptron,
    persisted,
    tree_rule_rows,
)

FEATURES = "_features"
LABEL = "_label"


def _num(x: float) -> str:
    """Threshold as it appears in a metric name: 600.0 -> '600', 2.5 -> '2.5'."""
    return str(int(x)) if float(x).is_integer() else str(x)


def price_report(
    df: DataFrame,
    date: str,
    high: str,
    close: str,
    volume: str,
    measures: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    close_limit: float = 600.0,
    high_limit: float = 500.0,
) -> DataFrame:
    """A price series summarised as rows (*keys, metric, bucket, value).

    Per series (one per combination of ``keys``; the whole frame when none):
    count, mean, sample stddev, min and max of each of ``measures`` (default:
    high, close and volume); the peak of ``high`` (bucket: its date, the
    earliest on ties); the days with ``close`` below ``close_limit``; the share
    of days, in percent and floored, with ``high`` above ``high_limit``; the
    correlation of ``high`` and ``volume``; the maximum ``high`` per year and
    the mean ``close`` per month number, pooled across years.

    Three aggregations, each partially aggregated before its shuffle, so a
    series' rows never have to meet in one task however long it is.
    """
    measures = list(measures) if measures is not None else [high, close, volume]
    kcols = [col_of(k) for k in keys]
    h, c, d = col_of(high), col_of(close), col_of(date)
    stats = []
    for i, m in enumerate(measures):
        stats += stat_columns(m, f"_m{i}__")
    # Highest value, earliest date on ties: the minimum of (-high, date).
    peak = F.min(F.when(h.isNotNull(), F.struct((-h.cast("double")).alias("neg_high"), d.alias("at"))))
    per_series = df.groupBy(*kcols).agg(
        *stats,
        peak.alias("_peak"),
        F.count(F.lit(1)).alias("_days"),
        F.count_if(c < F.lit(float(close_limit))).alias("_below"),
        F.count_if(h > F.lit(float(high_limit))).alias("_above"),
        pearson(h, col_of(volume)).alias("_corr"),
    )
    pct = share_pct(F.col("_above"), F.col("_days"))
    entries = []
    for i, m in enumerate(measures):
        for stat, name in (("n", "count"), ("mean", "mean"), ("stddev", "stddev"), ("min", "min"), ("max", "max")):
            entries.append((F.lit(name), F.lit(m), F.col(f"_m{i}__{stat}").cast("double")))
    entries += [
        (F.lit("peak_high"), F.col("_peak.at").cast("string"), -F.col("_peak.neg_high")),
        (F.lit(f"close_below_{_num(close_limit)}"), F.lit(""), F.col("_below").cast("double")),
        (F.lit(f"high_above_{_num(high_limit)}_pct"), F.lit(""), pct),
        (F.lit(f"high_above_{_num(high_limit)}_pct_floor"), F.lit(""), F.floor(pct).cast("double")),
        (F.lit("corr_high_volume"), F.lit(""), F.col("_corr")),
    ]
    key_names = [F.col(f"`{k}`") for k in keys]
    series_rows = per_series.select(
        *key_names,
        F.inline(F.array(*[F.struct(a.alias("metric"), b.alias("bucket"), v.alias("value")) for a, b, v in entries])),
    )
    yearly = df.groupBy(*kcols, F.year(d).alias("_y")).agg(F.max(h).alias("_v"))
    yearly_rows = yearly.select(
        *key_names,
        F.lit("year_max_high").alias("metric"),
        F.lpad(F.col("_y").cast("string"), 4, "0").alias("bucket"),
        F.col("_v").cast("double").alias("value"),
    )
    monthly = df.groupBy(*kcols, F.month(d).alias("_mo")).agg(F.avg(c).alias("_v"))
    monthly_rows = monthly.select(
        *key_names,
        F.lit("month_mean_close").alias("metric"),
        F.col("_mo").cast("string").alias("bucket"),
        F.col("_v").cast("double").alias("value"),
    )
    return series_rows.unionByName(yearly_rows).unionByName(monthly_rows)


def _known(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is present."""
    ok: Column = F.lit(True)
    for c in columns:
        ok = ok & col_of(c).isNotNull()
    return df.where(ok)


def _indexer(label: str) -> StringIndexer:
    """Labels to 0..k-1, most frequent first, ties alphabetical; a label first
    seen after fitting gets index k, which no prediction can match."""
    return StringIndexer(
        inputCol=label, outputCol=LABEL, stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def _split(df: DataFrame, seed: int | None, key: str | None, weights: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    train, test = train_test_split(df, weights, seed, key)
    return train, test


def classify_species(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (5, 5),
    seed: int = 1234,
    key: str | None = None,
    weights: Sequence[float] = (0.7, 0.3),
) -> DataFrame:
    """Multi-class network: split (``seed``), label index fitted on the training
    part, the features assembled in order, a network of layers
    [len(features), *hidden, classes]; one row (test_rows, accuracy)."""
    rows = checkpointed(_known(df, [*features, label]))
    train, test = _split(rows, seed, key, weights)
    with persisted(train) as cached:
        index = _indexer(label).fit(cached)
        layers = [len(features), *hidden, len(index.labels)]
        model = Pipeline(
            stages=[index, assembler(features, FEATURES), perceptron(layers, FEATURES, LABEL, seed=seed)]
        ).fit(cached)
    return accuracy(model.transform(test), LABEL, "prediction", "test_rows")


def predict_clicks(
    df: DataFrame,
    features: Sequence[str],
    ts: str,
    label: str,
    hour: str = "hour",
    seed: int = 12345,
    key: str | None = None,
    weights: Sequence[float] = (0.7, 0.3),
) -> DataFrame:
    """Binary logistic regression on ``features`` plus the hour of ``ts``.

    The hour (0-23) is added as column ``hour`` and used as a feature unless
    ``features`` already lists it.  Split (``seed``), assemble, fit an
    unregularised logistic regression, and count the held-out rows per
    (label, prediction) over classes 0 and 1, zero-filled.
    """
    framed = df.withColumn(hour, F.hour(col_of(ts))).withColumn(LABEL, col_of(label).cast("double"))
    cols = list(features) if hour in features else [*features, hour]
    rows = checkpointed(_known(framed, [*cols, LABEL]))
    train, test = _split(rows, seed, key, weights)
    with persisted(train) as cached:
        model = Pipeline(stages=[assembler(cols, FEATURES), logistic(FEATURES, LABEL)]).fit(cached)
    return confusion_matrix(model.transform(test), LABEL, "prediction", classes=[0.0, 1.0])


def segment_customers(
    df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1, max_iter: int | None = 20
) -> tuple[DataFrame, DataFrame]:
    """K-means on the unscaled ``features`` of every usable row.

    ``max_iter`` bounds the fit (``None`` runs the seeded fit on to
    convergence).  Returns (centres as (cluster, feature, value), numbered by
    ascending order of the centres; one row (rows, cost), the sum of squared
    distances of the rows to their nearest centre).
    """
    rows = _known(df, features)
    data = assembler(features, FEATURES).transform(rows)
    with persisted(data) as cached:
        if max_iter is None:
            model = fit_kmeans_converged(cached, k, seed, features=FEATURES)
        else:
            model = fit_kmeans(cached, k, seed, features=FEATURES, maxIter=int(max_iter))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    spark = df.sparkSession
    centre_rows = spark.createDataFrame(
        cluster_centres_rows(centres, list(features)), "cluster int, feature string, value double"
    )
    return centre_rows, clustering_cost(rows, features, centres)


def reduce_dimensions(
    df: DataFrame, features: Sequence[str], k: int = 4, keep: Sequence[str] = (), prefix: str = "pc"
) -> DataFrame:
    """Assemble ``features``, divide each by its sample standard deviation (no
    centring) and project onto the top ``k`` principal components; returns the
    ``keep`` columns and ``{prefix}1`` .. ``{prefix}k``.

    A component's sign is arbitrary, so each is oriented to make its largest
    loading (by absolute value) positive, which makes reruns comparable.  The
    scaler and the covariance are one distributed pass each; only the
    len(features) x len(features) covariance reaches the driver.
    """
    rows = _known(df, features)
    stages = [
        assembler(features, FEATURES),
        StandardScaler(inputCol=FEATURES, outputCol="_scaled", withStd=True, withMean=False),
        PCA(k=int(k), inputCol="_scaled", outputCol="_pca"),
    ]
    with persisted(rows) as cached:
        model = Pipeline(stages=stages).fit(cached)
    pc = model.stages[-1].pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        biggest = max(range(pc.shape[0]), key=lambda i: abs(pc[i, j]))
        signs.append(-1.0 if pc[biggest, j] < 0 else 1.0)
    projected = model.transform(rows).withColumn("_pc", to_array("_pca"))
    return projected.select(
        *[col_of(c) for c in keep],
        *[(F.col("_pc")[i] * F.lit(signs[i])).alias(f"{prefix}{i + 1}") for i in range(len(signs))],
    )


def _indexed_on_all(df: DataFrame, features: Sequence[str], label: str) -> tuple[DataFrame, int]:
    """Usable rows with the label indexed over all usable rows, and the number
    of distinct labels (one aggregation; only the label list reaches the driver)."""
    rows = checkpointed(_known(df, [*features, label]))
    index = _indexer(label).fit(rows)
    return index.transform(rows), len(index.labels)


def _fit_scored(train: DataFrame, test: DataFrame, stages: Sequence) -> tuple[DataFrame, object]:
    with persisted(train) as cached:
        model = Pipeline(stages=list(stages)).fit(cached)
    return model.transform(test), model


def campaign_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int = 12345,
    key: str | None = None,
    weights: Sequence[float] = (0.7, 0.3),
) -> DataFrame:
    """Binary logistic regression on a string label indexed over all rows (most
    frequent answer is 0): split, assemble, fit, and the held-out confusion
    matrix (label, prediction, n) over classes 0 and 1."""
    indexed, _ = _indexed_on_all(df, features, label)
    train, test = _split(indexed, seed, key, weights)
    scored, _ = _fit_scored(train, test, [assembler(features, FEATURES), logistic(FEATURES, LABEL)])
    return confusion_matrix(scored, LABEL, "prediction", classes=[0.0, 1.0])


def campaign_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int | None = 12345,
    key: str | None = None,
    weights: Sequence[float] = (0.7, 0.3),
) -> tuple[DataFrame, DataFrame]:
    """Classification tree (Gini, depth 5, 32 bins) on a label indexed over all
    rows.  ``seed`` seeds the split and the tree (``None`` leaves both
    unseeded, so each run may differ).  Returns
    (one row (test_rows, error); the tree's rules as (line, depth, rule) with
    the features named)."""
    indexed, _ = _indexed_on_all(df, features, label)
    train, test = _split(indexed, seed, key, weights)
    scored, model = _fit_scored(train, test, [assembler(features, FEATURES), decision_tree(FEATURES, LABEL, seed=seed)])
    rules = tree_rule_rows(model.stages[-1], list(features))
    rule_rows = df.sparkSession.createDataFrame(rules, "line int, depth int, rule string")
    return error_rate(scored, LABEL, "prediction", "test_rows"), rule_rows


def campaign_mlp(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (5, 5),
    seed: int = 1234,
    key: str | None = None,
    scale: bool = False,
    weights: Sequence[float] = (0.7, 0.3),
) -> DataFrame:
    """Network [len(features), *hidden, classes] on a label indexed over all
    rows, features unscaled unless ``scale`` (divide by the training part's
    standard deviations); one row (test_rows, accuracy)."""
    indexed, n_classes = _indexed_on_all(df, features, label)
    train, test = _split(indexed, seed, key, weights)
    stages: list = [assembler(features, FEATURES)]
    inputs = FEATURES
    if scale:
        stages.append(StandardScaler(inputCol=FEATURES, outputCol="_scaled", withStd=True, withMean=False))
        inputs = "_scaled"
    stages.append(perceptron([len(features), *hidden, max(n_classes, 2)], inputs, LABEL, seed=seed))
    scored, _ = _fit_scored(train, test, stages)
    return accuracy(scored, LABEL, "prediction", "test_rows")
