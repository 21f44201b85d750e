"""Generic operators on rows the tests build: aggregates, features and model helpers."""

import math

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablelab.operators import features, models


def test_label_index_scaling_and_one_hot(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 3.0), ("c", 3.0)], "s string, x double")
    indexed, model = features.index_labels(df, "s")
    assert list(model.labels) == ["c", "a", "b"]
    assert {r.s: r.label for r in indexed.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    decoded = features.decode_labels(indexed, "label", model.labels)
    assert all(r.s == r.decoded for r in decoded.collect())
    vec = features.assemble(df.withColumn("k", F.lit(4.0)), ["x", "k"])
    scaled, _ = features.standardize(vec)
    got = [list(features_row) for features_row in scaled.select(features.to_array("scaled")).toPandas().iloc[:, 0]]
    sd = np.std([1.0, 2.0, 3.0, 3.0], ddof=1)
    assert all(math.isclose(g[0], x / sd) and g[1] == 0.0 for g, x in zip(got, [1.0, 2.0, 3.0, 3.0]))
    encoded, _ = features.one_hot(indexed, "label", "onehot")
    arrays = {r.s: r.a for r in encoded.select("s", features.to_array("onehot").alias("a")).collect()}
    assert arrays == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}
    back = spark.createDataFrame([([1.0, 2.0],)], "a array<double>").select(features.to_vector("a").alias("v"))
    assert back.first().v == Vectors.dense([1.0, 2.0])


def test_pca_project_shape(spark):
    rows = [(Vectors.dense([float(i), 2.0 * i + (i % 3), float(i % 5)]),) for i in range(30)]
    df = spark.createDataFrame(rows, ["features"])
    projected, model = features.pca_project(df, k=2)
    assert projected.first().pca.size == 2
    assert model.pc.numRows == 3 and model.pc.numCols == 2


def test_model_helpers(spark):
    # Made-up two-class points for the test, separable on x.
    rows = [(float(i), float(i % 4), 1.0 if i >= 20 else 0.0) for i in range(40)]
    df = features.assemble(spark.createDataFrame(rows, "x double, z double, label double"), ["x", "z"])
    lr = models.fit_logistic(df, maxIter=50)
    assert lr.coefficients[0] > 0
    tree = models.fit_tree(df, seed=3)
    assert tree.depth <= 5
    assert all(r.prediction == r.label for r in tree.transform(df).collect())
    rules = models.tree_rule_rows(tree, ["x", "z"])
    assert rules[0][1] == 0 and "x" in rules[0][2]
    net = models.fit_mlp(df, [2, 3, 2], seed=1, maxIter=50)
    assert net.transform(df).count() == 40
    km = models.fit_kmeans(df, k=2, seed=1)
    centres = models.cluster_centers(spark, km, ["x", "z"]).collect()
    assert [r.cluster for r in centres] == [0, 0, 1, 1]
    first = [r.value for r in centres if r.cluster == 0]
    second = [r.value for r in centres if r.cluster == 1]
    assert tuple(first) < tuple(second)
    pipeline = models.fit_pipeline(df, [models.logistic(maxIter=20)])
    assert models.score(pipeline, df).columns[-1] == "prediction"


def test_kmeans_fits_share_their_passes_and_equal_single_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 2)) * 50 + rng.integers(0, 5, (1500, 1)) * 60 + 1e6
    data = features.assemble(spark.createDataFrame(x.tolist(), "x double, z double").repartition(3), ["x", "z"]).cache()
    spark.sparkContext.setJobGroup("fits", "k-means fits")
    try:
        fits = models.fit_kmeans_for_each(data, [2, 3, 5, 7])
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fits")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rounds = [fit.summary.numIter for fit in fits]
    assert max(rounds) <= len(jobs) < min(sum(rounds), max(rounds) + 10)
    for k, fit in zip([2, 3, 5, 7], fits):
        single = models.kmeans(k, 1, maxIter=1000).fit(data)
        assert np.allclose(fit.clusterCenters(), single.clusterCenters(), rtol=0, atol=1e-3)
        assert math.isclose(fit.summary.trainingCost, single.summary.trainingCost, rel_tol=1e-6)
    data.unpersist()
