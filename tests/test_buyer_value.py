"""Silhouettes of segments against all pairs, and value classes."""

from __future__ import annotations

import random

import pytest

from tablelab.plans import buyer_value
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_value_classes_match_expected_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(
        buyer_value.buyer_value_classes(spark, data_dir), buyer_value.BUYER_VALUE_CLASSES_SQL, data_dir
    )


def brute_force(points: list[tuple], centres: list[tuple]) -> float:
    def away(p, q):
        return sum((x - y) ** 2 for x, y in zip(p, q))

    members = {i: [] for i in range(len(centres))}
    for p in points:
        members[min(members, key=lambda i: away(p, centres[i]))].append(p)
    members = [m for m in members.values() if m]
    total = 0.0
    for i, own in enumerate(members):
        for p in own:
            if len(own) > 1:
                a = sum(away(p, q) for q in own) / (len(own) - 1)
                b = min(sum(away(p, q) for q in m) / len(m) for j, m in enumerate(members) if j != i)
                total += (b - a) / max(a, b) if a != b else 0
    return total / len(points)


def test_silhouettes_equal_all_pairs(spark):
    rng = random.Random(2)
    points = [(rng.gauss(c, 3), rng.gauss(-c, 2)) for c in (0, 0, 10, 30) for _ in range(25)] + [(500.0, 1.0)] * 2
    points += [(-400.0, 0.0)]
    centres = [(0.0, 0.0), (10.0, -9.0), (31.0, -30.0), (499.0, 1.0), (-400.0, 0.0), (9e5, 9e5)]
    fits = [(k, centres[-k:]) for k in (2, 3, 4, 6)] + [(1, centres[:1])]
    rows = spark.createDataFrame(points, "x double, y double")
    found = {r["k"]: r for r in buyer_value.silhouettes(rows, ["x", "y"], fits).collect()}
    for k, own in fits[:-1]:
        assert found[k]["clusters"] == k - 1  # no point lies near the last centre
        if k > 2:
            assert found[k]["silhouette"] == pytest.approx(brute_force(points, own))
    assert (found[1]["clusters"], found[1]["silhouette"]) == (1, None)
    same = spark.createDataFrame([(1.0, 1.0)] * 4, "x double, y double")
    assert buyer_value.silhouettes(same, ["x", "y"], [(2, [(1, 1), (1, 1)])]).first()["silhouette"] is None


def test_silhouettes_of_all_fits_share_their_scans(spark):
    rows = spark.createDataFrame([(float(i * i), float(i % 7)) for i in range(200)], "x double, y double")
    jobs = []
    for ks in ([2], range(2, 9)):
        spark.sparkContext.setJobGroup(f"silhouettes-{len(ks)}", "silhouettes")
        try:
            buyer_value.silhouettes(rows, ["x", "y"], [(k, [(i * 5000.0, 3.0) for i in range(k)]) for k in ks])
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"silhouettes-{len(ks)}")))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
