"""Column functions and small operators on literal rows, including edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from tablelab.functions import (
    DOLLARS_TO_PESOS,
    FEET_TO_METRES,
    MILES_TO_KM,
    convert_units,
    fill_template,
    folded_key,
    is_palindrome,
    list_concat,
    list_slice,
    list_unique,
    map_key_list,
    map_of,
    map_put,
    parity,
    radius,
    struct_field,
    text_slice,
)
from tablelab.operators.evaluation import accuracy, confusion_matrix, error_rate
from tablelab.operators.inspection import example_record
from tablelab.operators.windows import balanced_groups


def one(spark, expr, schema="x int", rows=((1,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).first().v


def test_unit_conversions(spark):
    df = spark.createDataFrame([(10.0, 5.0, 50.0)], "ft double, usd double, mi double")
    r = df.select(
        convert_units("ft", FEET_TO_METRES).alias("m"),
        convert_units("usd", DOLLARS_TO_PESOS).alias("mxn"),
        convert_units("mi", MILES_TO_KM).alias("km"),
    ).first()
    assert abs(r.m - 3.048) < 1e-12 and abs(r.mxn - 91.75) < 1e-12 and abs(r.km - 80.467) < 1e-12


def test_radius_with_rounded_pi(spark):
    v = one(spark, radius(F.lit(20.0)))
    assert abs(v - 3.183091) < 1e-6


def test_template_and_null(spark):
    df = spark.createDataFrame([("water",), (None,)], "w string")
    got = [r.v for r in df.select(fill_template("The tank holds %s", "w").alias("v")).collect()]
    assert got == ["The tank holds water", "The tank holds null"]


def test_text_slice_bounds(spark):
    df = spark.createDataFrame([("Moss grows on old stones",), (None,), ("ñandú",)], "s string")
    assert [r.v for r in df.select(text_slice("s", 5, 9).alias("v")).collect()] == ["grow", None, ""]
    assert df.select(text_slice("s", 2, 100).alias("v")).collect()[2].v == "ndú"
    assert df.select(text_slice("s", 6, 3).alias("v")).first().v == ""
    assert df.select(text_slice("s", -4, 2).alias("v")).first().v == "Mo"


def test_struct_field_by_position(spark):
    df = spark.createDataFrame([("a-17", 0.25, True)], "code string, share double, open boolean")
    packed = df.select(F.struct(*df.columns).alias("t"))
    assert packed.select(struct_field(packed, "t", 1).alias("v")).first().v == "a-17"
    assert packed.select(struct_field(packed, "t", 2).alias("v")).first().v == 0.25


def test_lists(spark):
    df = spark.createDataFrame([(["oak", None], ["fir", "oak", "yew"])], "a array<string>, b array<string>")
    merged = df.select(list_concat("a", "b").alias("v"))
    assert merged.first().v == ["oak", None, "fir", "oak", "yew"]
    for start, stop, part in [(1, 3, [None, "fir"]), (4, 100, ["yew"]), (3, 1, []), (50, 60, [])]:
        assert merged.select(list_slice("v", start, stop).alias("s")).first().s == part
    assert merged.select(list_unique("v").alias("u")).first().u == ["fir", "oak", "yew", None]


def test_maps(spark):
    pairs = [("s", 310), ("m", 5), ("s", 0), ("xl", 42)]
    entries = F.array(
        *[F.struct(F.lit(k).alias("key"), F.lit(v).cast("bigint").alias("value")) for k, v in pairs]
    )
    df = spark.range(1).select(map_of(entries).alias("m"))
    assert df.first().m == dict(pairs)
    assert df.select(map_key_list("m").alias("k")).first().k == ["m", "s", "xl"]
    for key, value in [("xs", 8), ("m", 6)]:
        put = df.select(map_put("m", key, value).alias("m")).first().m
        assert put == {**dict(pairs), key: value}


def test_parity(spark):
    df = spark.createDataFrame([(x,) for x in [4, 3, 22, 55, 7, 8, -3, 0, None]], "x int")
    got = [r.v for r in df.select(parity("x").alias("v")).collect()]
    assert got == ["even", "odd", "even", "odd", "odd", "even", "odd", "even", None]


def test_palindrome(spark):
    df = spark.createDataFrame([("ana",), ("Ana",), ("",), ("a b a",), ("ab",)], "s string")
    assert [r.v for r in df.select(is_palindrome("s").alias("v")).collect()] == [True, False, True, True, False]


def test_balanced_groups(spark):
    lists = {"a": [3, 2, 1], "b": [2, 3, 3, 2], "c": [10, 30, 90], "d": [0], "e": [1, -1], "f": [5]}
    rows = [(k, i, v) for k, vals in lists.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    got = {r.k: r.balanced for r in balanced_groups(df, ["k"], "i", "v").collect()}
    assert got == {"a": True, "b": True, "c": False, "d": True, "e": True, "f": False}
    assert balanced_groups(df.where("false"), ["k"], "i", "v").count() == 0


def test_balanced_groups_with_nulls_repeats_and_other_columns(spark):
    rows = [(None, 1, 4), (None, 2, 4), ("a", None, 5), ("a", 1, None), ("b", 1, None), ("c", 1, 2), ("c", 1, 2), ("c", 2, 3)]
    df = spark.createDataFrame([(*r, "text", i) for i, r in enumerate(rows)], "k string, i int, v int, note string, `n o` int")
    got = {tuple(r) for r in balanced_groups(df, ["k"], "i", "v").collect()}
    assert got == {(None, 2, True), ("a", 1, False), ("c", 3, False)}
    assert {tuple(r) for r in balanced_groups(df, ["k"], "i", "i").collect()} == {(None, 2, False), ("a", 1, False), ("b", 1, False), ("c", 3, True)}


def test_running_sum_splits_hot_groups(spark):
    import random

    rng = random.Random(7)
    # A hot group of 3000 values, a null-key group and small groups, cut into
    # enough ranges to split the hot group.
    rows = [("hot", i, rng.randint(-50, 50)) for i in rng.sample(range(100000), 3000)]
    rows += [(None, i, rng.randint(-5, 5)) for i in range(40)]
    rows += [(f"s{j}", i, rng.randint(-5, 5)) for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    from tablelab.operators.windows import running_sum

    got = running_sum(df, ["k"], "o", F.col("v"), ranges=6).collect()
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    expected = {}
    for k, pairs in by_key.items():
        pairs.sort()
        total, run = sum(v for _, v in pairs), 0
        for o, v in pairs:
            run += v
            expected[(k, o)] = (run, total)
    assert len(got) == len(rows)
    for r in got:
        assert (r._prefix, r._total) == expected[(r.k, r.o)]
    hot_balanced = balanced_groups(df, ["k"], "o", "v", ranges=6).collect()
    assert len(hot_balanced) == len(by_key)


def test_running_aggregates_over_rows_that_stand_for_events(spark):
    from tablelab.operators.windows import running_aggregates

    stays = spark.createDataFrame([("a", 1, 5), ("a", 2, 3), ("b", 4, 9)], "room string, arrives int, leaves int")
    events = F.array(F.struct(F.col("arrives").alias("at"), F.lit(1).alias("step")), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("step")))
    for ranges in (None, 4):
        found = running_aggregates(stays, ["room"], [F.col("at")], {"guests": F.col("step")}, ranges=ranges, events=events)
        assert found.columns == ["room", "at", "step", "guests"]
        assert {(r.room, r["at"], r.guests) for r in found.collect()} == {
            ("a", 1, 1), ("a", 2, 2), ("a", 3, 1), ("a", 5, 0), ("b", 4, 1), ("b", 9, 0)
        }
    found = running_aggregates(stays, [], [F.col("at"), F.col("step")], {"guests": F.col("step")}, events=events).collect()
    assert {(r["at"], r.guests) for r in found} == {(1, 1), (2, 2), (3, 1), (4, 2), (5, 1), (9, 0)}


def test_evaluation(spark):
    df = spark.createDataFrame([("yes", "yes"), ("no", "yes"), ("no", "maybe"), ("no", "no")], "label string, prediction string")
    assert accuracy(df).first().accuracy == 0.5
    assert error_rate(df).first().error == 0.5
    cells = {(r.label, r.prediction): r.n for r in confusion_matrix(df).collect()}
    assert len(cells) == 9 and sum(cells.values()) == 4 and cells[("no", "maybe")] == 1
    assert cells[("maybe", "maybe")] == 0
    assert error_rate(df.where("false")).first().error is None


def test_example_record_text(spark):
    # Made-up view row for the test.
    ts = dt.datetime(2016, 3, 27, 0, 53, 11)
    rows = [(7, ts, 61250.75, 33.0, None, dt.datetime(2016, 3, 27, 0, 53, 11, 500000))]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, inc double, t double, city string, r timestamp_ntz")
    got = [(r.position, r.column_name, r.value) for r in example_record(df, ["ts", "id"]).collect()]
    assert got == [
        (1, "id", "7"), (2, "ts", "2016-03-27 00:53:11"), (3, "inc", "61250.75"),
        (4, "t", "33.0"), (5, "city", None), (6, "r", "2016-03-27 00:53:11.5"),
    ]
    skipped = example_record(df, ["ts"], skip=1).collect()
    assert [r.position for r in skipped] == [2, 3, 4, 5, 6]


def test_projections_and_filters(spark):
    from tablelab.operators.projections import (
        label_and_features, prediction_pairs, project, rows_above, rows_below, sort_desc, top_rows, with_ratio,
    )

    # Made-up price rows for the test, with awkward column names.
    df = spark.createDataFrame(
        [(1, 600.0, 10, 0), (2, 599.0, 0, 1), (3, None, 5, 1), (4, 700.0, None, 0)],
        "`id (x)` int, `Close Px` double, `Vol-ume` int, hit int",
    )
    assert project(df, ["Close Px", "id (x)"]).columns == ["Close Px", "id (x)"]
    assert label_and_features(df, "hit", ["Vol-ume"]).columns == ["label", "Vol-ume"]
    ratios = [r.r for r in with_ratio(df, "r", "Close Px", "Vol-ume").orderBy("`id (x)`").collect()]
    assert ratios == [60.0, None, None, None]
    assert [r[0] for r in rows_below(df, "Close Px", 600).collect()] == [2]
    assert sorted(r[0] for r in rows_above(df, "Close Px", 600).collect()) == [4]
    assert prediction_pairs(df, "hit", "hit").schema.simpleString() == "struct<prediction:double,label:double>"
    assert [r[0] for r in top_rows(df, "Close Px", 2, ["id (x)"]).collect()] == [4, 1]
    assert [r[0] for r in sort_desc(df, "Close Px").collect()] == [4, 1, 2, 3]


def test_train_test_split_keyed(spark):
    from tablelab.operators.features import train_test_split

    df = spark.range(20000).withColumnRenamed("id", "k")
    a, b = train_test_split(df, (0.7, 0.3), seed=5, key="k")
    a2, _ = train_test_split(df.repartition(7), (0.7, 0.3), seed=5, key="k")
    ids_a = {r.k for r in a.collect()}
    assert ids_a == {r.k for r in a2.collect()}
    assert ids_a.isdisjoint({r.k for r in b.collect()})
    assert len(ids_a) + b.count() == 20000
    assert abs(len(ids_a) / 20000 - 0.7) < 0.01


def test_plain_decimal_text(spark):
    from tablelab.functions.scalar import value_text

    values = [1e7, 12345678.9, 1.5e16, -2.5e-4, 1e-4, 61250.75, 33.0, 0.001, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.select(value_text("x", floating=True).alias("v")).collect()]
    assert got == [
        "10000000.0", "12345678.9", "15000000000000000.0", "-0.00025", "0.0001",
        "61250.75", "33.0", "0.001", None,
    ]
    assert all(g is None or float(g) == v for g, v in zip(got, values))


def test_keys_lose_every_kind_of_outer_white_space(spark):
    df = spark.createDataFrame([("\u00a0Per\u00fa\u2003",), (" \tPer\u00fa\n",), ("Per\u00fa",)], "s string")
    assert {r.k for r in df.select(folded_key("s").alias("k")).collect()} == {"per\u00fa"}
