"""The end-to-end jobs over caller-named columns, checked by brute force on small
frames built here (column names with spaces and parentheses, as in delimited
exports), including null and repeated rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tablelab.plans import frames


def _prices(spark):
    rng = random.Random(7)
    rows = []
    day = dt.date(2019, 12, 20)
    for i in range(60):
        high = round(rng.uniform(450, 560), 2)
        rows.append((day + dt.timedelta(days=i), high, round(high - rng.uniform(0, 20), 2), rng.randint(1000, 9000)))
    rows.append((dt.date(2020, 1, 3), None, 590.0, 500))  # a day with no high
    rows.append((dt.date(2020, 1, 4), 560.0, None, None))  # ties the top high if drawn
    return spark.createDataFrame(rows, "`Date` date, `High` double, `Adj Close` double, `Volume (shares)` long")


def test_price_report_matches_brute_force(spark):
    df = _prices(spark)
    got = {
        (r["metric"], r["bucket"]): r["value"]
        for r in frames.price_report(df, "Date", "High", "Adj Close", "Volume (shares)").collect()
    }
    p = df.toPandas()
    p["High"] = p["High"].astype(float)
    p["Adj Close"] = p["Adj Close"].astype(float)
    p["Volume (shares)"] = p["Volume (shares)"].astype(float)
    for m in ("High", "Adj Close", "Volume (shares)"):
        s = p[m].dropna()
        assert got[("count", m)] == len(s)
        assert got[("mean", m)] == pytest.approx(s.mean())
        assert got[("stddev", m)] == pytest.approx(s.std(ddof=1))
        assert got[("min", m)] == s.min() and got[("max", m)] == s.max()
    top = p["High"].max()
    peak_day = min(p.loc[p["High"] == top, "Date"])
    assert got[("peak_high", str(peak_day))] == top
    assert got[("close_below_600", "")] == (p["Adj Close"] < 600).sum()
    pct = 100.0 * (p["High"] > 500).sum() / len(p)
    assert got[("high_above_500_pct", "")] == pytest.approx(pct)
    assert got[("high_above_500_pct_floor", "")] == math.floor(pct)
    both = p.dropna(subset=["High", "Volume (shares)"])
    assert got[("corr_high_volume", "")] == pytest.approx(both["High"].corr(both["Volume (shares)"]))
    years = pd.to_datetime(p["Date"]).dt.year
    for y, v in p.groupby(years)["High"].max().items():
        assert got[("year_max_high", f"{y:04d}")] == v
    months = pd.to_datetime(p["Date"]).dt.month
    for m, v in p.groupby(months)["Adj Close"].mean().items():
        assert got[("month_mean_close", str(m))] == pytest.approx(v)


def test_price_report_per_key_equals_one_series_each(spark):
    a = _prices(spark)
    b = a.selectExpr("`Date`", "`High` + 100 AS `High`", "`Adj Close`", "`Volume (shares)`")
    both = a.selectExpr("'A' AS sym", "*").unionByName(b.selectExpr("'B' AS sym", "*"))
    keyed = frames.price_report(both, "Date", "High", "Adj Close", "Volume (shares)", keys=["sym"])
    for sym, one in (("A", a), ("B", b)):
        want = sorted(tuple(r) for r in frames.price_report(one, "Date", "High", "Adj Close", "Volume (shares)").collect())
        got = sorted(tuple(r)[1:] for r in keyed.where(f"sym = '{sym}'").collect())
        assert [g[:2] for g in got] == [w[:2] for w in want]
        for g, w in zip(got, want):
            assert (g[2] is None and w[2] is None) or g[2] == pytest.approx(w[2])


def _blobs(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    centres = {"setosa": (1.0, 1.0, 0.0, 0.0), "versicolor": (5.0, 1.0, 4.0, 0.0), "virginica": (1.0, 6.0, 0.0, 5.0)}
    rows = []
    i = 0
    for name, c in centres.items():
        for _ in range(n // 3):
            x = rng.normal(c, 0.3)
            rows.append((i, *map(float, x), name))
            i += 1
    rows.append((i, None, 1.0, 1.0, 1.0, "setosa"))  # unusable: a missing measure
    rows.append((i + 1, 1.0, 1.0, 1.0, 1.0, None))  # unusable: no label
    return spark.createDataFrame(
        rows, "id long, `sepal-length` double, `sepal width` double, `petal (len)` double, `petal w` double, kind string"
    )


FLOWER = ["sepal-length", "sepal width", "petal (len)", "petal w"]


def test_classify_species_separable_blobs(spark):
    df = _blobs(spark)
    got = frames.classify_species(df, FLOWER, "kind", key="id").collect()[0]
    usable = df.dropna(subset=[*FLOWER, "kind"])
    from tablelab.operators.features import keyed_split

    _, test = keyed_split(usable, "id", 1234, (0.7, 0.3))
    assert got["test_rows"] == test.count()
    assert got["accuracy"] >= 0.95


def test_campaign_mlp_and_logistic_on_two_classes(spark):
    df = _blobs(spark).where("kind != 'virginica'")
    acc = frames.campaign_mlp(df, FLOWER, "kind", key="id").collect()[0]
    assert acc["accuracy"] >= 0.95
    scaled = frames.campaign_mlp(df, FLOWER, "kind", key="id", scale=True).collect()[0]
    assert scaled["test_rows"] == acc["test_rows"]
    cells = {(r["label"], r["prediction"]): r["n"] for r in frames.campaign_logistic(df, FLOWER, "kind", seed=1234, key="id").collect()}
    assert set(cells) == {(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)}
    assert sum(cells.values()) == acc["test_rows"]
    assert cells[(0.0, 1.0)] + cells[(1.0, 0.0)] <= 2


def test_campaign_tree_rules_name_the_features(spark):
    df = _blobs(spark)
    err, rules = frames.campaign_tree(df, FLOWER, "kind", seed=5)
    e = err.collect()[0]
    assert 0.0 <= e["error"] <= 0.05
    text = [r["rule"] for r in rules.orderBy("line").collect()]
    assert any(r.startswith("If (") for r in text)
    assert any(name in r for r in text for name in FLOWER)
    assert not any("feature " in r for r in text)


def test_predict_clicks_derives_the_hour(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        hour = rng.randrange(24)
        minutes = rng.uniform(20, 90)
        clicked = 1 if minutes < 55 else 0
        ts = dt.datetime(2016, 3, 1 + i % 28, hour, rng.randrange(60))
        rows.append((i, minutes, rng.randint(18, 60), ts, clicked))
    rows.append((400, None, 30, dt.datetime(2016, 3, 1), 1))  # unusable: missing time on site
    df = spark.createDataFrame(rows, "id long, `Daily Time Spent on Site` double, Age int, `Timestamp` timestamp, `Clicked on Ad` int")
    cm = frames.predict_clicks(df, ["Daily Time Spent on Site", "Age"], "Timestamp", "Clicked on Ad", key="id")
    cells = {(r["label"], r["prediction"]): r["n"] for r in cm.collect()}
    from tablelab.operators.features import keyed_split

    _, test = keyed_split(df.dropna(), "id", 12345, (0.7, 0.3))
    assert sum(cells.values()) == test.count()
    assert (cells[(0.0, 0.0)] + cells[(1.0, 1.0)]) / sum(cells.values()) >= 0.9


def test_segment_customers_cost_is_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal((0, 0, 0), 0.5, (50, 3)), rng.normal((10, 10, 10), 0.5, (50, 3))])
    rows = [(float(a), float(b), float(c)) for a, b, c in pts] + [(None, 1.0, 1.0)]  # one unusable row
    rows += rows[:3]  # repeated rows count as rows
    df = spark.createDataFrame(rows, "`Fresh (kg)` double, `Milk` double, `Grocery store` double")
    names = ["Fresh (kg)", "Milk", "Grocery store"]
    centres, cost = frames.segment_customers(df, names, k=2, seed=1)
    c = centres.toPandas().pivot(index="cluster", columns="feature", values="value")[names].to_numpy()
    x = np.vstack([pts, pts[:3]])
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    got = cost.collect()[0]
    assert got["rows"] == len(x)
    assert got["cost"] == pytest.approx(d.min(axis=1).sum())
    low = np.vstack([pts[:50], pts[:3]])
    assert np.allclose(sorted(c[:, 0]), [low[:, 0].mean(), pts[50:, 0].mean()], atol=1e-6)


def test_reduce_dimensions_matches_numpy(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(80, 2))
    x = np.column_stack([base[:, 0], 2 * base[:, 0] + 0.1 * base[:, 1], base[:, 1], rng.normal(size=80), np.ones(80)])
    names = ["mean radius", "mean (area)", "worst-texture", "noise", "constant"]
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"`{n}` double" for n in names))
    got = frames.reduce_dimensions(df, names, k=2, keep=["id"]).orderBy("id").toPandas()
    sd = x.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    cov = np.cov(scaled, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        v = top[:, j] if top[np.argmax(np.abs(top[:, j])), j] > 0 else -top[:, j]
        assert np.allclose(got[f"pc{j + 1}"].to_numpy(), scaled @ v, atol=1e-6)


def test_file_runner_on_delimited_files(spark, scratch_dir):
    from tablelab import run_files

    prices = _prices(spark)
    src = f"{scratch_dir}/prices"
    prices.write.option("header", True).option("sep", ";").csv(src)
    out = f"{scratch_dir}/report"
    run_files.main([
        "price_report", src, out, "--sep", ";", "--param", "date=Date", "--param", "high=High",
        "--param", "close=Adj Close", "--param", "volume=Volume (shares)", "--param", "close_limit=550",
    ])
    got = {(r["metric"], r["bucket"]): r["value"] for r in spark.read.parquet(out).collect()}
    p = prices.toPandas()
    assert got[("close_below_550", "")] == (p["Adj Close"] < 550).sum()
    assert got[("count", "High")] == p["High"].notna().sum()

    blobs = f"{scratch_dir}/blobs"
    _blobs(spark).write.option("header", True).csv(blobs)
    run_files.main([
        "campaign_tree", blobs, f"{scratch_dir}/tree", "--list", "features=" + ",".join(FLOWER),
        "--param", "label=kind", "--param", "key=id",
    ])
    # A keyed split does not depend on how the files were partitioned.
    err, rules = frames.campaign_tree(_blobs(spark), FLOWER, "kind", key="id")
    assert spark.read.parquet(f"{scratch_dir}/tree/error").collect() == err.collect()
    assert spark.read.parquet(f"{scratch_dir}/tree/rules").count() == rules.count() > 1


def test_keyed_split_is_the_same_for_int_and_bigint_keys(spark):
    from tablelab.operators.features import keyed_split

    wide = spark.range(2000).withColumnRenamed("id", "k")
    narrow = wide.selectExpr("CAST(k AS INT) AS k")
    for a, b in zip(keyed_split(wide, "k", 7), keyed_split(narrow, "k", 7)):
        assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
