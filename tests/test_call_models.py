"""Ranking of clients to call, its gains on held-out calls, and the choice of the tree's depth."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablelab.plans import call_models
from tablelab.plans.call_models import NUMBERS, PENALTY, TEXTS, SubscriptionModel, known_before_call
from tablelab.plans.campaign import usable_calls


def frame(spark, data_dir):
    return known_before_call(spark.read.parquet(f"{data_dir}/campaign_calls.parquet"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_open_clients_are_ranked_without_gaps(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = call_models.rank_clients_to_call(spark, data_dir).collect()
    calls = frame(spark, data_dir).collect()
    subscribed = {c["client_ref"] for c in calls if c["yes"]}
    assert {r["client_ref"] for r in found} == {c["client_ref"] for c in calls} - subscribed
    found.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert found == sorted(found, key=lambda r: (-r["probability"], r["client_ref"]))


def test_loss_is_at_its_minimum(spark, mid_dir):
    """At the minimum, the mean of (probability - label) x feature is the penalty's slope, for every feature."""
    calls = frame(spark, mid_dir).cache()
    model = SubscriptionModel(calls)
    scored = model.fitted.transform(model._scaled(calls)).select("features", "yes", "probability").toPandas()
    x = np.array([v.toArray() for v in scored["features"]])
    off = np.array([p[1] for p in scored["probability"]]) - scored["yes"].to_numpy()
    regression = model.fitted.stages[-1]
    slopes = x.T @ off / len(off) + 2 * PENALTY * regression.coefficients.toArray()
    assert abs(off.mean()) < 1e-5 and np.abs(slopes).max() < 1e-5
    # Numbers: nulls are the mean, then each is divided by its deviation.
    table = calls.select(*NUMBERS).toPandas()
    table = table.fillna(table.mean())
    assert x[:, : len(NUMBERS)].std(axis=0, ddof=1) == pytest.approx(np.ones(len(NUMBERS)))
    assert np.sort(x[:, 1]) == pytest.approx(np.sort(table["balance"] / table["balance"].std()))
    assert (x[:, len(NUMBERS) :].sum(axis=1) == len(TEXTS)).all()


def test_gains_add_up_over_equal_parts(spark, mid_dir):
    found = call_models.call_ranking_gains(spark, mid_dir).orderBy("tenth").collect()
    sizes = [r["calls"] for r in found]
    assert [r["tenth"] for r in found] == list(range(1, 11))
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert 0.25 < sum(sizes) / frame(spark, mid_dir).count() < 0.35
    assert found[-1]["gain"] == 1 and found[2]["gain"] > 0.4
    chances = [r["expected"] / r["calls"] for r in found]
    assert chances == sorted(chances, reverse=True)


def test_fewer_calls_than_parts_and_no_calls(spark, small_dir, scratch_dir):
    calls = spark.read.parquet(f"{small_dir}/campaign_calls.parquet")
    calls.orderBy("contact_id").limit(12).write.parquet(f"{scratch_dir}/few/campaign_calls.parquet")
    found = call_models.call_ranking_gains(spark, f"{scratch_dir}/few").collect()
    assert [r["calls"] for r in found] == [1] * len(found) and 0 < len(found) < 10
    calls.limit(0).write.parquet(f"{scratch_dir}/none/campaign_calls.parquet")
    assert call_models.call_ranking_gains(spark, f"{scratch_dir}/none").count() == 0
    assert call_models.rank_clients_to_call(spark, f"{scratch_dir}/none").count() == 0


def test_chosen_tree_is_the_most_accurate_and_is_saved(spark, mid_dir, scratch_dir):
    path = f"{scratch_dir}/tree"
    found = call_models.tune_campaign_tree(spark, mid_dir, path, depths=(1, 3, 5)).collect()
    calls = usable_calls(spark.read.parquet(f"{mid_dir}/campaign_calls.parquet"))
    total = calls.count()
    assert [(r["depth"], r["calls"]) for r in found] == [(1, total), (3, total), (5, total)]
    best = max(r["accuracy"] for r in found)
    chosen = [r for r in found if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["depth"] == min(r["depth"] for r in found if r["accuracy"] == best)
    assert best >= calls.where("label = 0").count() / total - 0.01
    saved = PipelineModel.load(path)
    assert saved.stages[-1].getMaxDepth() == chosen[0]["depth"]
    right = saved.transform(calls).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert math.isclose(right, best, abs_tol=0.1)
