"""Physical plans stay on the JVM and read only what they use."""

import re

import pytest
from pyspark.sql import functions as F

from tablelab.operators import windows
from tablelab.plans import ad_views, campaign, quotes


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_used_columns(spark, small_dir):
    plan = plan_text(ad_views.click_rate_by_hour(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("ad_topic_line" not in s and "city" not in s for s in schemas)
    plan = plan_text(campaign.campaign_yes_rate_by_month(spark, small_dir))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,1), LessThanOrEqual(day,31)" in plan


def test_balanced_clients_reads_and_orders_only_used_columns(spark, small_dir, monkeypatch):
    ordered = []

    def noted(df, *args, **kwargs):
        ordered.append((set(df.columns), plan_text(df)))
        return running_sum(df, *args, **kwargs)

    running_sum = windows.running_sum
    monkeypatch.setattr(windows, "running_sum", noted)
    campaign.balanced_clients(spark, small_dir)
    used = {"contact_id", "client_ref", "balance"}
    ((columns, plan),) = ordered
    assert columns == used
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert {field.split(":")[0] for field in schema.split(",")} == used


def test_running_sums_of_small_groups_take_one_shuffle(spark):
    rows = spark.range(600).selectExpr("nullif(id % 60, 7) AS k", "id AS o", "id % 5 AS v")
    summed = windows.running_sum(rows, ["k"], "o", F.col("v"))
    assert plan_text(summed).count("Exchange") == 1
    assert summed.where("k IS NULL").agg(F.max("_prefix"), F.min("_total"), F.count("*")).first() == (20, 20, 10)
    found = windows.running_aggregates(rows, ["k"], [F.desc("o")], sums={"n": F.lit(1)}, maxima={"most": F.col("o")})
    assert plan_text(found).count("Exchange") == 1
    assert found.where("k IS NULL").agg(F.max("n"), F.min("most"), F.count("*")).first() == (10, 547, 10)


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(quotes.peak_high_days(spark, small_dir, k=3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_schema_report_shows_required_columns(spark, scratch_dir):
    from tablelab.operators.inspection import schema_table

    path = f"{scratch_dir}/t"
    spark.range(3).selectExpr("id", "nullif(id, 1) AS other").write.parquet(path)
    rows = schema_table(spark, {"t": spark.read.parquet(path)}).collect()
    assert [tuple(r) for r in rows] == [("t", 1, "id", "bigint", False), ("t", 2, "other", "bigint", True)]


def test_runner_writes_a_job_result(spark, small_dir, scratch_dir):
    from tablelab import run

    out = f"{scratch_dir}/peaks"
    run.main(["peak_high_days", small_dir, out, "--param", "k=2"])
    got = spark.read.parquet(out)
    assert got.columns == ["ticker", "rank", "trade_date", "high"]
    assert sorted(r["rank"] for r in got.collect()) == sorted(
        r["rank"] for r in quotes.peak_high_days(spark, small_dir, k=2).collect()
    )
    assert run.parse_value("3") == 3 and run.parse_value("0.5") == 0.5 and run.parse_value("yes") == "yes"
