"""Model fitting, scoring and model inspection with ``pyspark.ml``.

Fitting is iterative and distributed: each iteration ships the current
weights or centres to the executors, which return per-partition sums.  The
training input is persisted (memory, spilling to disk) for the length of a
fit so that iterations do not re-read and re-clean the source, and it is
released afterwards.  Only model-sized values reach the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Rows of a matrix in k-means; its distances to some dozen centres fit a core's cache.
BLOCK_ROWS = 2048


@contextmanager
def persisted(df: DataFrame):
    """Cache ``df`` (memory and disk) for the block and yield it.

    The cached input keeps its partitions, so every iteration of a fit runs on
    all of them.  It is computed by the first iteration.  A lost executor only
    loses cached blocks, which Spark recomputes from the lineage, so the cache
    never risks the result.  Frames already cached by the caller are used as
    they are.
    """
    if df.is_cached:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the session's checkpoint folder
    (shared storage), with its lineage cut.

    A model job reads its prepared input several times: to index labels, to
    fit on the training part and to score the held-out part.  Without this
    each of those reruns the scan and the de-duplication shuffle of the
    source table; with it they read the written rows, and a lost executor
    costs a re-read of those files rather than a recomputation.  The input is
    cached while it is written, so it is computed only once.  When the session
    has no checkpoint folder, ``df`` is returned unchanged.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def fit_pipeline(train: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit feature stages and an estimator in order, on a persisted input."""
    with persisted(train) as cached:
        return Pipeline(stages=list(stages)).fit(cached)


def score(model, df: DataFrame) -> DataFrame:
    """Append the model's predictions to ``df``."""
    return model.transform(df)


def logistic(features: str = "features", label: str = "label", **params) -> LogisticRegression:
    """Binary logistic regression: no regularisation, an intercept, at most 100
    iterations, tolerance 1e-6 and threshold 0.5 unless overridden."""
    defaults = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=100, tol=1e-6, threshold=0.5)
    defaults.update(params)
    return LogisticRegression(featuresCol=features, labelCol=label, **defaults)


def decision_tree(features: str = "features", label: str = "label", seed: int | None = None, **params) -> DecisionTreeClassifier:
    """Classification tree: Gini impurity, depth at most 5, at most 32 bins."""
    defaults = dict(impurity="gini", maxDepth=5, maxBins=32)
    defaults.update(params)
    if seed is not None:
        defaults["seed"] = int(seed)
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, **defaults)


def perceptron(
    layers: Sequence[int], features: str = "features", label: str = "label", seed: int = 1234, **params
) -> MultilayerPerceptronClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output, L-BFGS,
    block size 128 and at most 100 iterations unless overridden."""
    defaults = dict(blockSize=128, maxIter=100, solver="l-bfgs")
    defaults.update(params)
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=list(layers), seed=int(seed), **defaults
    )


def kmeans(k: int = 2, seed: int = 1, features: str = "features", **params) -> KMeans:
    """K-means: Euclidean distance, k-means|| initialisation, at most 20 iterations, tolerance 1e-4."""
    defaults = dict(maxIter=20, tol=1e-4, initMode="k-means||", distanceMeasure="euclidean")
    defaults.update(params)
    return KMeans(k=int(k), seed=int(seed), featuresCol=features, **defaults)


def fit_logistic(train: DataFrame, **params):
    """Fit :func:`logistic` on a cached, size-matched copy of ``train``."""
    with persisted(train) as cached:
        return logistic(**params).fit(cached)


def fit_tree(train: DataFrame, seed: int | None = None, **params):
    """Fit :func:`decision_tree` on a cached, size-matched copy of ``train``."""
    with persisted(train) as cached:
        return decision_tree(seed=seed, **params).fit(cached)


def fit_mlp(train: DataFrame, layers: Sequence[int], seed: int = 1234, **params):
    """Fit :func:`perceptron` on a cached, size-matched copy of ``train``."""
    with persisted(train) as cached:
        return perceptron(layers, seed=seed, **params).fit(cached)


def fit_kmeans(df: DataFrame, k: int = 2, seed: int = 1, **params):
    """Fit :func:`kmeans` (at most 20 iterations) on a cached copy of ``df``."""
    with persisted(df) as cached:
        return kmeans(k, seed, **params).fit(cached)


def tree_rule_rows(tree_model, feature_names: Sequence[str] | None = None) -> list[tuple[int, int, str]]:
    """The fitted tree as (line, depth, rule) rows, without the header line
    (which carries a random model id).

    Rules are the ``If``/``Else``/``Predict`` lines of the tree's text form;
    depth is 0 for the tests at the root and grows by one per level.  Feature
    indexes are replaced by names when given.
    """
    body = [line for line in tree_model.toDebugString.splitlines()[1:] if line.strip()]
    if not body:
        return []
    indents = [len(line) - len(line.lstrip(" ")) for line in body]
    base = min(indents)
    rows = []
    for i, (line, indent) in enumerate(zip(body, indents), start=1):
        text = line.strip()
        if feature_names:
            text = re.sub(r"feature (\d+)", lambda m: feature_names[int(m.group(1))], text)
        rows.append((i, indent - base, text))
    return rows


def tree_rules(spark: SparkSession, tree_model, feature_names: Sequence[str] | None = None) -> DataFrame:
    """The tree's rules as a DataFrame (line, depth, rule)."""
    return spark.createDataFrame(tree_rule_rows(tree_model, feature_names), "line int, depth int, rule string")


def cluster_centres_rows(centres, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """Centres renumbered by ascending lexicographic order, as (cluster, feature, value)."""
    order = sorted(range(len(centres)), key=lambda i: tuple(float(v) for v in centres[i]))
    rows = []
    for rank, i in enumerate(order):
        for name, v in zip(names, centres[i]):
            rows.append((rank, name, float(v)))
    return rows


def cluster_centers(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """A fitted k-means model's centres as (cluster, feature, value), clusters
    numbered by ascending lexicographic order of the centres."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return spark.createDataFrame(cluster_centres_rows(centres, names), "cluster int, feature string, value double")


def nearest_centre(features: Sequence, centres: Sequence[Sequence[float]]):
    """Column expressions (index of the nearest centre, its squared distance);
    ties go to the lower index.  Centres are literals, so this is plain
    column arithmetic inside generated code."""
    from tablelab.operators.evaluation import squared_distance

    x = [F.col(c) if isinstance(c, str) else c for c in features]
    d = [squared_distance(x, c) for c in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    return (F.array_position(F.array(*d), best) - 1).cast("int"), best


def clusters_by_fit(rows: DataFrame, features: Sequence[str], fits: Sequence[Sequence[Sequence[float]]]) -> DataFrame:
    """For the clusters of each fit that have rows: ``fit`` and ``cluster``, the positions of the fit and of the
    centre, ``n`` rows nearest to it, the sum of their squared distances to it as ``distance``, and of each feature
    as ``sum_<feature>``.

    One scan serves all fits.  It works on matrices, since column expressions
    for dozens of centres are too long to be compiled and run many times slower.
    """
    centres_of = [np.array(centres, dtype=float) for centres in fits]
    names = ["n", "distance", *(f"sum_{c}" for c in features)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(names), len(centres))) for centres in centres_of]
        for batch in batches:
            columns = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for centres, own in zip(centres_of, sums):
                distances = ((columns - centres[:, :, None]) ** 2).sum(axis=1)
                cluster = distances.argmin(axis=0)
                values = [np.ones(len(cluster)), distances.min(axis=0), *columns]
                own += [np.bincount(cluster, value, len(centres)) for value in values]
        for fit, own in enumerate(sums):
            keys = np.full(own.shape[1], fit, "int32"), np.arange(own.shape[1], dtype="int32")
            yield pa.record_batch([pa.array(v) for v in (*keys, *own)], names=["fit", "cluster", *names])

    schema = StructType([StructField(c, IntegerType()) for c in ("fit", "cluster")] + [StructField(c, DoubleType()) for c in names])
    parts = rows.select(*[F.col(c).cast("double") for c in features]).mapInArrow(add_up, schema)
    sums = parts.where("n > 0").groupBy("fit", "cluster").agg(*[F.sum(F.col(c)).alias(c) for c in names])
    return sums.withColumn("n", F.col("n").cast("long"))


@dataclass(frozen=True)
class KMeansSummary:
    trainingCost: float
    numIter: int


@dataclass(frozen=True)
class KMeansFit:
    """Final centres, read like those of Spark's k-means model."""

    centres: np.ndarray
    summary: KMeansSummary

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centres)


def fit_kmeans_converged(df: DataFrame, k: int = 2, seed: int = 1, max_rounds: int = 1000, features: str = "features") -> KMeansFit:
    """Seeded k-means run until the centres stop moving; see :func:`fit_kmeans_for_each`."""
    return fit_kmeans_for_each(df, [k], seed, max_rounds, features)[0]


def fit_kmeans_for_each(
    df: DataFrame,
    ks: Sequence[int],
    seed: int = 1,
    max_rounds: int = 1000,
    features: str = "features",
    tol: float = 1e-4,
    parallelism: int = 4,
) -> list[KMeansFit]:
    """Seeded k-means for each number of clusters, run until no centre moves by more than
    ``tol`` (at most ``max_rounds`` iterations), so each centre is the mean of the rows nearest to it.

    Each fit starts from the centres of :func:`kmeans` with that seed and takes the
    same steps, so whenever the usual 20-iteration fit converges this returns the same
    centres; when 20 iterations are not enough it carries on to the local optimum.

    Large tables take hundreds of iterations.  The rows are therefore packed into
    matrices once, and one pass over them moves the centres of all fits that
    still change.  Only sums for each cluster reach the driver.
    """
    with persisted(df) as cached:
        with ThreadPoolExecutor(max_workers=max(1, min(int(parallelism), len(ks)))) as pool:
            # Given a selection, k-means caches the vectors in the form that it reads.
            vectors = cached.select(features)
            starts = pool.map(lambda k: kmeans(k, seed, features, maxIter=0).fit(vectors).clusterCenters(), ks)
            centres = [np.array(start, dtype=float) for start in starts]
        # Distances between rows far from zero are exact only near it.
        origin = np.concatenate(centres).mean(axis=0)
        centres = [c - origin for c in centres]
        packed = cached.select(vector_to_array(features).alias("row")).mapInArrow(_packer(origin), "block binary")
        width = origin.size + 1
        blocks = packed.rdd.map(lambda r: np.frombuffer(r[0]).reshape(-1, width))
        blocks = blocks.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            squares = blocks.map(lambda block: float((block[:, :-1] ** 2).sum())).sum()
            summaries = [KMeansSummary(math.nan, 0)] * len(centres)
            moving = list(range(len(centres)))
            for number in range(1, int(max_rounds) + 1):
                sums = blocks.mapPartitions(_cluster_sums([centres[i] for i in moving])).reduce(np.add)
                bounds = np.cumsum([len(centres[i]) for i in moving])[:-1]
                still = []
                for i, own in zip(moving, np.split(sums, bounds)):
                    # A centre without rows stays where it is.
                    means = np.where(own[:, -1:] > 0, own[:, :-1] / np.maximum(own[:, -1:], 1), centres[i])
                    if (((means - centres[i]) ** 2).sum(axis=1) > tol * tol).any():
                        still.append(i)
                    centres[i] = means
                    cost = squares + (own[:, -1] * (means**2).sum(axis=1) - 2 * (means * own[:, :-1]).sum(axis=1)).sum()
                    summaries[i] = KMeansSummary(float(cost), number)
                moving = still
                if not moving:
                    break
        finally:
            blocks.unpersist()
    return [KMeansFit(c + origin, summary) for c, summary in zip(centres, summaries)]


def _packer(origin: np.ndarray):
    """Pack rows into matrices, relative to ``origin`` and with a last column of ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch["row"].slice(at, BLOCK_ROWS).flatten().to_numpy().reshape(-1, origin.size) - origin
                yield pa.record_batch([pa.array([np.column_stack([rows, np.ones(len(rows))]).tobytes()])], names=["block"])

    return pack


def _cluster_sums(fits: Sequence[np.ndarray]):
    """Sum and number of the rows nearest to each centre, for all fits below each other; ties go to the first centre."""
    centres = np.concatenate(fits)
    # The squared distance to each centre, less that of the row to zero.
    weights = np.column_stack([-2 * centres, (centres**2).sum(axis=1)])
    ends = np.cumsum([len(fit) for fit in fits])

    def total(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        sums = np.zeros(weights.shape)
        for block in blocks:
            distances = weights @ block.T
            nearest = np.empty(distances.shape, dtype=bool)
            for fit, end in zip(fits, ends):
                own = slice(end - len(fit), end)
                np.equal(distances[own], distances[own].min(axis=0), out=nearest[own])
                if np.count_nonzero(nearest[own]) > len(block):
                    nearest[own] = np.arange(len(fit))[:, None] == distances[own].argmin(axis=0)
            sums += nearest.astype(float) @ block
        yield sums

    return total
