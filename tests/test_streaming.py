"""Streaming jobs: results equal the batch answer whatever the batch sizes, and a
restart or a rerun neither loses nor repeats rows."""

import os

from pyspark.sql import functions as F

from tablelab.plans import ad_views, campaign, quotes
from tablelab.streaming import campaign_ingest, quote_upsert, score_views


def split_into_files(df, folder, n, order_col):
    """Write ``df`` as ``n`` Parquet files in ``order_col`` order."""
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col).write.parquet(folder)


def test_quote_stream_matches_current_quotes(spark, scratch_dir, small_dir):
    table_df = spark.read.parquet(f"{small_dir}/daily_quotes.parquet")
    src = os.path.join(scratch_dir, "src")
    split_into_files(table_df, src, 6, "published_at")
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    got = quote_upsert.stream_quote_upsert(spark, src, table_df.schema, table, ckpt, max_files_per_trigger=2)
    expected = sorted(quotes.current_quotes(table_df).collect())
    assert sorted(got.collect()) == expected
    again = quote_upsert.stream_quote_upsert(spark, src, table_df.schema, table, ckpt)
    assert sorted(again.collect()) == expected


def test_campaign_stream_equals_batch_ingest(spark, scratch_dir, small_dir):
    calls = spark.read.parquet(f"{small_dir}/campaign_calls.parquet")
    src = os.path.join(scratch_dir, "src")
    opts = dict(sep=";", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    even = F.col("contact_id") % 2 == 0
    calls.where(even).repartition(3).write.options(**opts).csv(src)
    calls.where(~even).select(*reversed(calls.columns)).repartition(2).write.mode("append").options(**opts).csv(src)
    batch = campaign.ingest_campaign_files(spark, src, os.path.join(scratch_dir, "bo"), os.path.join(scratch_dir, "bq"))
    table, quarantine, ckpt = (os.path.join(scratch_dir, x) for x in ("t", "q", "c"))
    got = campaign_ingest.stream_campaign_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=2)
    assert sorted(got.collect(), key=str) == sorted(batch.collect(), key=str)
    assert {(r.contact_id, r.client_ref) for r in got.collect()} <= {(r.contact_id, r.client_ref) for r in calls.collect()}
    rerun = campaign_ingest.stream_campaign_ingest(spark, src, table, quarantine, ckpt)
    assert rerun.count() == batch.count()


def test_stream_scores_equal_batch_scores(spark, scratch_dir, small_dir):
    views = spark.read.parquet(f"{small_dir}/ad_views.parquet")
    model_path = os.path.join(scratch_dir, "model")
    ad_views.click_model_coefficients(spark, small_dir, model_path)
    src = os.path.join(scratch_dir, "src")
    split_into_files(views, src, 5, "received_at")
    out, ckpt = os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c")
    got = score_views.stream_score_views(spark, src, views.schema, model_path, out, ckpt, max_files_per_trigger=2)
    batch = ad_views.score_ad_views_batch(spark, small_dir, model_path, os.path.join(scratch_dir, "b"), chunks=2)
    g = {r.view_id: (r.probability, r.prediction) for r in got.collect()}
    b = {r.view_id: (r.probability, r.prediction) for r in batch.collect()}
    assert got.count() == len(g) == len(b)
    for k, (p, y) in b.items():
        gp, gy = g[k]
        assert (gp is None and p is None) or abs(gp - p) <= 1e-9 * max(1.0, abs(p))
        assert gy == y
    rerun = score_views.stream_score_views(spark, src, views.schema, model_path, out, ckpt)
    assert rerun.count() == len(b)
