"""Validated ingestion, keyed merges and resumable jobs on small files the tests write."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelab.plans import ad_views, campaign, flowers, quotes
from tablelab.sources.merged import read_merged


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


QUOTE_HEADER = "ticker,trade_date,open,high,low,close,volume,adj_close,published_at"


def test_ingest_quote_files_quarantines_bad_rows(spark, scratch_dir):
    # Made-up price rows for the test, including bad ones.
    good = [
        " abc,2016-01-04,1.5,2.0,1.0,1.75,100,1.75,2016-01-04 18:00:00.000001",
        " abc,2016-01-04,1.5,2.0,1.0,1.75,100,1.75,2016-01-04 18:00:00.000001",
        "ABC,2016-01-04,1.5,2.5,1.0,1.80,120,1.80,2016-01-06 09:00:00",
        "xyz,2016-01-05,,3.0,2.0,,,,2016-01-05 18:00:00",
    ]
    bad = [
        ",2016-01-04,1,2,1,1,1,1,2016-01-04 18:00:00",
        "ABC,not-a-date,1,2,1,1,1,1,2016-01-04 18:00:00",
        "ABC,2016-01-07,1,1,2,1,1,1,2016-01-07 18:00:00",
        "ABC,2016-01-08,-1,2,1,1,1,1,2016-01-08 18:00:00",
        "ABC,2016-01-09,1,2,1,1,-5,1,2016-01-09 18:00:00",
        'ABC,2016-01-10,1,2,1,1,1,1,',
    ]
    src = os.path.join(scratch_dir, "in")
    write_lines(src, "a.csv", [QUOTE_HEADER] + good[:2] + bad[:3])
    write_lines(src, "b.csv", [QUOTE_HEADER] + good[2:] + bad[3:])
    out = quotes.ingest_quote_files(spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "bad"))
    rows = sorted(out.collect(), key=lambda r: (r.ticker, r.published_at))
    assert out.columns == list(quotes.QUOTE_TYPES)
    assert [(r.ticker, r.close) for r in rows] == [("ABC", 1.75), ("ABC", 1.80), ("XYZ", None)]
    assert rows[0].published_at == dt.datetime(2016, 1, 4, 18, 0, 0, 1)
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "bad")).collect()
    assert len(quarantine) == len(bad)
    assert sorted(r.raw_line for r in quarantine) == sorted(bad)
    one_file = os.path.join(scratch_dir, "in1")
    write_lines(one_file, "all.csv", [QUOTE_HEADER] + good + bad)
    again = quotes.ingest_quote_files(spark, one_file, os.path.join(scratch_dir, "o2"), os.path.join(scratch_dir, "b2"))
    assert sorted(again.collect()) == sorted(out.collect())


CALL_HEADER = (
    "contact_id;client_ref;age;job;marital;education;credit_default;balance;housing;loan;contact;"
    "day;month;duration;campaign;pdays;previous;poutcome;y"
)


def test_ingest_flower_files_binds_by_position(spark, scratch_dir):
    # Made-up flower rows for the test: a stray header line and an unusable row.
    lines = [
        "1,5.1,3.5,1.4,0.2, Aurelia",
        "sample_id,sepal_length,sepal_width,petal_length,petal_width,species",
        "2,4.9,3.0,1.4,0.2,CAESIA ",
        "3,4.7,,1.3,0.2,caesia",
        "1,5.1,3.5,1.4,0.2, Aurelia",
    ]
    src = os.path.join(scratch_dir, "in")
    write_lines(src, "f.csv", lines)
    out = flowers.ingest_flower_files(spark, src, os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "q"))
    assert sorted((r.sample_id, r.species) for r in out.collect()) == [(1, "aurelia"), (2, "caesia")]
    bad = {(r.reason, r.raw_line) for r in spark.read.parquet(os.path.join(scratch_dir, "q")).collect()}
    assert bad == {("no sample id", lines[1]), ("missing measure", lines[3])}


def _quote_rows():
    d1, d2 = dt.date(2016, 1, 4), dt.date(2016, 1, 5)
    p = [dt.datetime(2016, 1, 4, 18), dt.datetime(2016, 1, 5, 18), dt.datetime(2016, 1, 7, 9)]
    return [
        ("abc", d1, 1.0, 2.0, 1.0, 1.5, 10, 1.5, p[0], 0),
        ("ABC ", d2, 1.0, 2.0, 1.0, 1.6, 10, 1.6, p[1], 1),
        ("ABC", d1, 1.0, 2.2, 1.0, 1.7, 12, 1.7, p[2], 2),
        ("xyz", d2, 3.0, 4.0, 2.0, 3.5, None, 3.5, p[1], 1),
    ]


QUOTE_SCHEMA = (
    "ticker string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, adj_close double, published_at timestamp_ntz, batch int"
)


def test_upsert_is_order_free_and_idempotent(spark, scratch_dir):
    batches = spark.createDataFrame(_quote_rows(), QUOTE_SCHEMA)
    expected = [("ABC", 4, 1.7), ("ABC", 5, 1.6), ("XYZ", 5, 3.5)]

    def current(path):
        return sorted((r.ticker, r.trade_date.day, r.close) for r in quotes.read_price_table(spark, path).collect())

    together, apart = os.path.join(scratch_dir, "t1"), os.path.join(scratch_dir, "t2")
    assert current(together) == []
    quotes.upsert_quotes(spark, batches, together)
    assert current(together) == expected
    quotes.upsert_quotes(spark, batches, apart, at_once=1)
    assert current(apart) == expected
    for batch in (2, 0, 1, 0):
        quotes.upsert_quotes(spark, batches.where(F.col("batch") == batch), apart)
        assert current(apart) == expected


def test_merges_rewrite_touched_months_and_publish_in_one_step(spark, scratch_dir):
    # Made-up quotes for the test, two of them without a trading day.
    sent = dt.datetime(2016, 1, 4, 18)
    january, february = dt.date(2016, 1, 4), dt.date(2016, 2, 1)
    first = [("A", january, 1.0, sent), ("B", None, 2.0, sent), ("F", february, 6.0, sent)]
    second = [("A", january, 9.0, sent + dt.timedelta(1)), ("D", None, 4.0, sent), ("B", None, 0.0, sent - dt.timedelta(1))]
    schema = "ticker string, trade_date date, close double, published_at timestamp_ntz"
    table = os.path.join(scratch_dir, "t")

    def closes():
        return {r.ticker: r.close for r in quotes.read_price_table(spark, table).collect()}

    def files(day):
        return sorted(quotes.read_price_table(spark, table).where(F.col("trade_date") == day).inputFiles())

    quotes.merge_quotes(table, spark.createDataFrame(first, schema))
    kept = [f for f in files(february) if "2016-02" in f]
    failing = spark.createDataFrame(second, schema).withColumn(
        "close", F.when(F.col("ticker") == "D", F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("close"))
    )
    with pytest.raises(Exception, match="stopped"):
        quotes.merge_quotes(table, failing)
    assert closes() == {"A": 1.0, "B": 2.0, "F": 6.0}
    quotes.merge_quotes(table, spark.createDataFrame(second, schema))
    assert closes() == {"A": 9.0, "B": 2.0, "D": 4.0, "F": 6.0}
    assert [f for f in files(february) if "2016-02" in f] == kept
    assert quotes.read_price_table(spark, table).count() == 4


def test_a_stop_before_publishing_changes_nothing(spark, scratch_dir, monkeypatch):
    from tablelab.sources import merged

    table = os.path.join(scratch_dir, "t")
    batches = spark.createDataFrame(_quote_rows(), QUOTE_SCHEMA)
    quotes.merge_quotes(table, batches.where("batch = 0"))
    before = read_merged(spark, table, quotes.QUOTE_TYPES).collect()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merged, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            quotes.merge_quotes(table, batches)
    assert read_merged(spark, table, quotes.QUOTE_TYPES).collect() == before
    quotes.merge_quotes(table, batches.limit(0))
    assert read_merged(spark, table, quotes.QUOTE_TYPES).collect() == before
    quotes.merge_quotes(table, batches)
    assert read_merged(spark, table, quotes.QUOTE_TYPES).count() == 3


def test_upsert_equals_current_quotes(spark, scratch_dir, small_dir):
    table = spark.read.parquet(f"{small_dir}/daily_quotes.parquet")
    batches = table.withColumn("batch", F.year("published_at"))
    merged = quotes.upsert_quotes(spark, batches, os.path.join(scratch_dir, "t"))
    assert sorted(merged.collect()) == sorted(quotes.current_quotes(table).collect())


def test_batch_scoring_resumes(spark, scratch_dir, small_dir):
    model_path = os.path.join(scratch_dir, "model")
    ad_views.click_model_coefficients(spark, small_dir, model_path)
    out = os.path.join(scratch_dir, "scores")
    first = ad_views.score_ad_views_batch(spark, small_dir, model_path, out, chunks=4)
    rows = {r.view_id: r for r in first.collect()}
    assert len(rows) == ad_views._distinct(spark, small_dir).count()
    (source,) = os.listdir(out)
    done = [c for c in range(4) if os.path.exists(os.path.join(out, source, f"chunk={c}", "_SUCCESS"))]
    assert done == [0, 1, 2, 3]
    stamp = os.path.getmtime(os.path.join(out, source, "chunk=0", "_SUCCESS"))
    again = ad_views.score_ad_views_batch(spark, small_dir, model_path, out, chunks=4)
    assert os.path.getmtime(os.path.join(out, source, "chunk=0", "_SUCCESS")) == stamp
    assert {r.view_id: r for r in again.collect()} == rows
    for r in rows.values():
        if r.probability is None:
            assert r.prediction is None
        else:
            assert r.prediction == int(r.probability > 0.5)


def test_batch_scoring_follows_new_views(spark, scratch_dir, small_dir):
    model_path, tables = os.path.join(scratch_dir, "model"), os.path.join(scratch_dir, "tables")
    ad_views.click_model_coefficients(spark, small_dir, model_path)
    views = spark.read.parquet(f"{small_dir}/ad_views.parquet")
    counts = []
    for part in ("view_id % 2 = 0", "true"):
        views.where(part).write.mode("overwrite").parquet(f"{tables}/ad_views.parquet")
        scored = ad_views.score_ad_views_batch(spark, tables, model_path, os.path.join(scratch_dir, "scores"), chunks=2)
        counts.append((scored.count(), views.where(part).select("view_id").distinct().count()))
    assert counts[0][0] == counts[0][1] < counts[1][0] == counts[1][1]
