"""Results stay whole and exact when one key or one group of copies holds a third of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from tablelab.operators.dedupe import earliest_per_key, latest_per_key
from tablelab.operators.windows import balanced_groups, split_by_group_size, top_k_per_group
from tablelab.plans import quotes


def test_hot_group_of_copies_collapses_to_one_quote(spark):
    day = dt.date(2016, 3, 1)
    t0 = dt.datetime(2016, 3, 1, 18)
    schema = (
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume bigint, adj_close double, published_at timestamp_ntz"
    )
    # Made-up feed for the test: one quote sent 3000 times, 6000 other quotes.
    hot = spark.range(3000).select(
        F.lit("hot ").alias("ticker"), F.lit(day).alias("trade_date"), F.lit(1.0).alias("open"),
        F.lit(2.0).alias("high"), F.lit(0.5).alias("low"), F.lit(1.5).alias("close"),
        F.lit(10).cast("bigint").alias("volume"), F.lit(1.5).alias("adj_close"), F.lit(t0).alias("published_at"),
    )
    other = spark.range(6000).select(
        F.concat(F.lit("T"), (F.col("id") % 40).cast("string")).alias("ticker"),
        F.date_add(F.lit(day), (F.col("id") / 40).cast("int")).alias("trade_date"),
        F.lit(1.0).alias("open"), (F.col("id") % 7 + 1.0).alias("high"), F.lit(0.5).alias("low"),
        F.lit(1.0).alias("close"), F.col("id").alias("volume"), F.lit(1.0).alias("adj_close"),
        F.lit(t0).alias("published_at"),
    )
    feed = spark.createDataFrame(hot.unionByName(other).rdd, schema).repartition(6)
    cur = quotes.current_quotes(feed)
    assert cur.count() == 6001
    assert cur.where("ticker = 'HOT'").count() == 1
    peaks = top_k_per_group(cur, ["ticker"], [F.desc("high"), F.asc("trade_date")], 2).collect()
    assert len(peaks) == 41 * 2 - 1


def test_hot_key_in_running_sums_and_first_copies(spark):
    # Made-up rows for the test: key 0 holds a third of all rows.
    rows = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("o"),
        ((F.col("id") % 5) - 2).alias("v"),
        F.col("id").cast("timestamp").alias("ts"),
    )
    got = {r.k: r.balanced for r in balanced_groups(rows, ["k"], "o", "v", ranges=12).collect()}
    hot_values = [(i % 5) - 2 for i in range(0, 9000, 3)]
    total, run, expected = sum(hot_values), 0, False
    for v in hot_values:
        run += v
        expected = expected or 2 * run == total
    assert got[0] == expected and len(got) == 6001
    firsts = earliest_per_key(rows, ["k"], "o").where("k = 0").collect()
    assert [r.o for r in firsts] == [0]
    lasts = latest_per_key(rows, ["k"], "o").where("k = 0").collect()
    assert [r.o for r in lasts] == [8997]


def test_only_large_groups_are_set_apart(spark):
    # Made-up rows for the test: key 0 holds a third of all rows, null a few.
    rows = spark.range(9000).selectExpr("CASE WHEN id % 3 = 0 THEN 0 WHEN id < 20 THEN NULL ELSE id END AS k", "id AS o")
    small, large = split_by_group_size(rows, ["k"], ranges=12)
    assert large.where("k = 0").count() == 3000 and small.where("k = 0").count() == 0
    assert large.count() < 3200
    assert sorted(r.o for r in small.union(large).collect()) == list(range(9000))
    assert split_by_group_size(rows, ["k"])[1] is None
    assert split_by_group_size(rows.where("false"), ["k"], ranges=12)[1] is None


def test_partitions_of_small_groups_follow_the_rows(spark):
    rows = spark.range(45000).selectExpr("id % 9000 AS k", "id AS o")
    assert split_by_group_size(rows, ["k"])[0].rdd.getNumPartitions() == 5
    assert split_by_group_size(rows, ["k"], ranges=3)[0].rdd.getNumPartitions() == 3
    assert split_by_group_size(rows.where("false"), ["k"])[0].count() == 0
