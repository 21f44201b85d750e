"""Fitted models checked by independent means: held-out accuracy floors, a NumPy
maximum-likelihood solve, replayed tree rules and the k-means optimality laws."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.plans import ad_views, campaign, flowers, scans


def _cells(df, label="label", prediction="prediction"):
    return {(r[label], r[prediction]): r["n"] for r in df.collect()}


def test_predict_ad_clicks_beats_floor(spark, mid_dir):
    cells = _cells(ad_views.predict_ad_clicks(spark, mid_dir))
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    test = sum(cells.values())
    usable = ad_views.click_frame(ad_views._distinct(spark, mid_dir)).count()
    assert 0.25 * usable <= test <= 0.35 * usable
    assert test >= 1000
    assert (cells[(0, 0)] + cells[(1, 1)]) / test >= 0.80


def test_click_coefficients_match_newton_solve(spark, small_dir):
    got = {r.term: r.coefficient for r in ad_views.click_model_coefficients(spark, small_dir).collect()}
    frame = ad_views.click_frame(ad_views._distinct(spark, small_dir))
    rows = frame.select(*ad_views.CLICK_FEATURES, "label").collect()
    x = np.array([[1.0] + [float(r[c]) for c in ad_views.CLICK_FEATURES] for r in rows])
    y = np.array([r.label for r in rows])
    # Newton-Raphson on standardised columns for conditioning, then map back.
    mu = x[:, 1:].mean(axis=0)
    sd = x[:, 1:].std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x[:, 1:] - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        g = z.T @ (y - p)
        h = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(h, g)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    coef = w[1:] / sd
    intercept = w[0] - np.sum(w[1:] * mu / sd)
    expected = {"intercept": intercept, **dict(zip(ad_views.CLICK_FEATURES, coef))}
    for term, value in expected.items():
        assert math.isclose(got[term], value, rel_tol=1e-3, abs_tol=1e-6), (term, got[term], value)


def test_campaign_logistic_cells_and_accuracy(spark, mid_dir):
    cells = _cells(campaign.campaign_logistic(spark, mid_dir))
    assert set(cells) == {(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)}
    test = sum(cells.values())
    usable = campaign.usable_calls(spark.read.parquet(f"{mid_dir}/campaign_calls.parquet")).count()
    assert 0.25 * usable <= test <= 0.35 * usable
    majority = max(cells[(0.0, 0.0)] + cells[(0.0, 1.0)], cells[(1.0, 0.0)] + cells[(1.0, 1.0)]) / test
    if test >= 1000:
        assert (cells[(0.0, 0.0)] + cells[(1.0, 1.0)]) / test >= majority - 0.01


def _replay(rules, features):
    """Evaluate the If/Else/Predict rule lines of a tree on a dict of features."""
    pos = 0

    def node(depth):
        nonlocal pos
        line = rules[pos]
        assert line[1] == depth
        text = line[2]
        if text.startswith("Predict:"):
            pos += 1
            value = float(text.split(":")[1])
            return lambda f: value
        m = re.match(r"If \((\w+) (<=|>) (\S+)\)", text)
        name, op, thr = m.group(1), m.group(2), float(m.group(3))
        pos += 1
        left = node(depth + 1)
        assert rules[pos][2].startswith("Else")
        pos += 1
        right = node(depth + 1)

        def go(f):
            test = f[name] <= thr if op == "<=" else f[name] > thr
            return left(f) if test else right(f)

        return go

    tree = node(0)
    assert pos == len(rules)
    return tree(features)


def test_campaign_tree_rules_reproduce_predictions(spark, mid_dir):
    scored, model = campaign.campaign_tree_model(spark, mid_dir)
    rules = [(r.line, r.depth, r.rule) for r in campaign.tree_rules(spark, mid_dir).orderBy("line").collect()]
    assert max(d for _, d, _ in rules) <= 5
    rows = scored.select("contact_id", "label", "prediction", *campaign.CALL_FEATURES).collect()
    assert len(rows) >= 1000
    for r in rows:
        feats = {c: float(r[c]) for c in campaign.CALL_FEATURES}
        assert _replay(rules, feats) == r.prediction
    errors = sum(1 for r in rows if r.prediction != r.label) / len(rows)
    minority = min(sum(1 for r in rows if r.label == 1.0), sum(1 for r in rows if r.label == 0.0)) / len(rows)
    assert errors <= minority + 0.01
    got = campaign.campaign_tree(spark, mid_dir)
    assert got.columns == ["contact_id", "label", "prediction"]


def test_campaign_mlp_reports_share(spark, small_dir):
    row = campaign.campaign_mlp(spark, small_dir).first()
    usable = campaign.usable_calls(spark.read.parquet(f"{small_dir}/campaign_calls.parquet")).count()
    assert 0.25 * usable <= row.test_calls <= 0.35 * usable
    assert 0.0 <= row.accuracy <= 1.0


def test_classify_species_accuracy(spark, mid_dir):
    out = flowers.classify_species(spark, mid_dir)
    rows = out.collect()
    clean = flowers.clean_samples(spark.read.parquet(f"{mid_dir}/flower_samples.parquet")).count()
    assert 0.25 * clean <= len(rows) <= 0.35 * clean
    assert sum(r.species == r.predicted_species for r in rows) / len(rows) >= 0.80


def test_pca_matches_numpy(spark, mid_dir):
    scans_df = scans.clean_scans(spark.read.parquet(f"{mid_dir}/tissue_scans.parquet"))
    x = np.array([[r[m] for m in scans.MEASURES] for r in scans_df.select(*scans.MEASURES).collect()])
    s = x.std(axis=0, ddof=1)
    z = np.where(s > 0, x / np.where(s > 0, s, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    var = {r.component: r for r in scans.pca_explained_variance(spark, mid_dir).collect()}
    load = {(r.component, r.feature): r.loading for r in scans.pca_loadings(spark, mid_dir).collect()}
    for j in range(4):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert math.isclose(var[j + 1].variance, vals[j], rel_tol=1e-6)
        assert math.isclose(var[j + 1].share, vals[j] / vals.sum(), rel_tol=1e-6)
        for i, m in enumerate(scans.MEASURES):
            assert math.isclose(load[(j + 1, m)], v[i], rel_tol=1e-5, abs_tol=1e-7)
    proj = {r.scan_id: r for r in scans.reduce_scan_dimensions(spark, mid_dir).collect()}
    ids = [r.scan_id for r in scans_df.select("scan_id").collect()]
    first = proj[ids[0]]
    v1 = vecs[:, 0] if vecs[np.argmax(np.abs(vecs[:, 0])), 0] > 0 else -vecs[:, 0]
    assert math.isclose(first.pc1, float(z[0] @ v1), rel_tol=1e-6)


def test_scaled_features_have_unit_deviation(spark, small_dir):
    out = scans.scale_scan_features(spark, small_dir)
    dev = {r.feature: r.sd for r in out.groupBy("feature").agg(F.stddev_samp("scaled").alias("sd")).collect()}
    assert len(dev) == 30
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) or v == 0.0 for v in dev.values())


@pytest.mark.parametrize("seed", [12345, 1])
def test_keyed_split_is_stable_and_complete(spark, mid_dir, seed):
    a = campaign.keyed_split(spark, mid_dir, seed=seed)
    b = campaign.keyed_split(spark, mid_dir, seed=seed)
    ra = {r.contact_id: r.part for r in a.collect()}
    rb = {r.contact_id: r.part for r in b.repartition(3).collect()}
    assert ra == rb
    clean = campaign.clean_calls(spark.read.parquet(f"{mid_dir}/campaign_calls.parquet")).count()
    assert len(ra) == clean
    share = sum(1 for p in ra.values() if p == "train") / len(ra)
    assert abs(share - 0.7) < 0.03


def test_scaled_network_learns(spark, mid_dir):
    row = campaign.campaign_mlp(spark, mid_dir, scale=True).first()
    cells = _cells(campaign.campaign_logistic(spark, mid_dir))
    test = sum(cells.values())
    majority = max(cells[(0.0, 0.0)] + cells[(0.0, 1.0)], cells[(1.0, 0.0)] + cells[(1.0, 1.0)]) / test
    assert row.accuracy >= majority - 0.01


def test_batch_scores_equal_model_probabilities(spark, small_dir, scratch_dir):
    from pyspark.ml import PipelineModel

    from tablelab.operators.features import to_array

    path = os.path.join(scratch_dir, "m")
    ad_views.click_model_coefficients(spark, small_dir, path)
    frame = ad_views.click_frame(ad_views._distinct(spark, small_dir))
    expected = {
        r.view_id: r.p
        for r in PipelineModel.load(path).transform(frame).select("view_id", to_array("probability")[1].alias("p")).collect()
    }
    intercept, weights, threshold = ad_views.load_click_model(path)
    got = {r.view_id: r.probability for r in ad_views.score_views(frame, intercept, weights, threshold).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_scaled_features_match_numpy(spark, small_dir):
    clean = scans.clean_scans(spark.read.parquet(f"{small_dir}/tissue_scans.parquet"))
    rows = clean.select("scan_id", *scans.MEASURES).collect()
    x = np.array([[r[m] for m in scans.MEASURES] for r in rows])
    s = x.std(axis=0, ddof=1)
    got = {(r.scan_id, r.feature): r.scaled for r in scans.scale_scan_features(spark, small_dir).collect()}
    for i, r in enumerate(rows):
        for j, m in enumerate(scans.MEASURES):
            expected = x[i, j] / s[j] if s[j] != 0 else 0.0
            assert math.isclose(got[(r.scan_id, m)], expected, rel_tol=1e-12, abs_tol=1e-12)


def test_accuracy_rows_agree_with_matrices(spark, small_dir):
    cells = _cells(ad_views.predict_ad_clicks(spark, small_dir))
    row = ad_views.ad_click_accuracy(spark, small_dir).first()
    assert row.test_views == sum(cells.values())
    assert math.isclose(row.accuracy, (cells[(0, 0)] + cells[(1, 1)]) / row.test_views)
    cells = _cells(campaign.campaign_logistic(spark, small_dir))
    row = campaign.campaign_logistic_accuracy(spark, small_dir).first()
    assert row.test_calls == sum(cells.values())
    assert math.isclose(row.accuracy, (cells[(0.0, 0.0)] + cells[(1.0, 1.0)]) / row.test_calls)


def test_tree_importance_follows_the_rules(spark, mid_dir):
    rows = campaign.tree_feature_importance(spark, mid_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(campaign.CALL_FEATURES) + 1))
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)
    used = {f for f in campaign.CALL_FEATURES for r in campaign.tree_rules(spark, mid_dir).collect() if f"({f} " in r.rule}
    assert {r.feature for r in rows if r.importance > 0} == used


def test_checkpointed_input_keeps_rows_and_cuts_the_scan(spark, small_dir):
    from tablelab.operators.models import checkpointed
    from tablelab.sources.tables import read_table

    calls = campaign.clean_calls(read_table(spark, small_dir, "campaign_calls"))
    want = sorted(tuple(r) for r in calls.collect())
    saved = checkpointed(calls)
    plan = saved.where(F.col("age") > 30)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower()
    assert sorted(tuple(r) for r in saved.collect()) == want


def test_checkpointed_without_a_folder_returns_the_input(spark, monkeypatch):
    from pyspark import SparkContext

    from tablelab.operators.models import checkpointed

    df = spark.range(10)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    same = checkpointed(df)
    assert same is df and not df.is_cached
