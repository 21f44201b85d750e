"""Catalog jobs, feature encodings and approximate summaries."""

import bisect
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelab.plans import ad_views, campaign, catalog, flowers
from tablelab.sources.tables import DOMAIN_TABLES
from tests.oracle import assert_same_rows

ARROW_TO_SQL = {
    "int64": "bigint", "int32": "int", "double": "double", "string": "string",
    "date32[day]": "date", "timestamp[us]": "timestamp_ntz", "large_string": "string",
}


def test_schema_report_matches_file_schemas(spark, small_dir):
    rows = catalog.schema_report(spark, small_dir).collect()
    names = catalog.column_names(spark, small_dir).collect()
    for t in DOMAIN_TABLES:
        schema = pq.read_schema(os.path.join(small_dir, f"{t}.parquet"))
        mine = sorted((r for r in rows if r.table_name == t), key=lambda r: r.position)
        assert [r.column_name for r in mine] == schema.names
        assert [r.data_type for r in mine] == [ARROW_TO_SQL[str(f.type)] for f in schema]
        assert [r.nullable for r in mine] == [f.nullable for f in schema]
        assert [r.columns for r in names if r.table_name == t] == [schema.names]


@pytest.mark.parametrize(
    "job,sql",
    [(flowers.label_index, flowers.LABEL_INDEX_SQL), (flowers.decode_labels, flowers.DECODE_LABELS_SQL)],
)
def test_label_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_decoded_equals_clean_species(spark, mid_dir):
    bad = flowers.decode_labels(spark, mid_dir).join(
        flowers.clean_samples(spark.read.parquet(f"{mid_dir}/flower_samples.parquet")), "sample_id"
    ).where(F.col("decoded") != F.col("species"))
    assert bad.count() == 0


def test_one_hot_month(spark, small_dir):
    rows = campaign.one_hot_month(spark, small_dir).collect()
    months = {}
    for r in rows:
        months.setdefault(r.month, r.month_index)
    m = len(months)
    order = sorted(months, key=lambda k: months[k])
    counts = {k: sum(1 for r in rows if r.month == k) for k in months}
    assert order == sorted(months, key=lambda k: (-counts[k], k))
    for r in rows:
        assert len(r.month_vector) == m - 1
        i = int(r.month_index)
        assert r.month_vector == [1.0 if j == i else 0.0 for j in range(m - 1)]


def test_libsvm_round_trip(spark, scratch_dir):
    # Made-up labelled vectors for the test, with zeros left out of the lines.
    rows = [(0.0, 5.1, 3.5, 0.0, 0.2), (1.0, 0.0, 0.0, 0.0, 0.0), (2.0, 6.3, 2.5, 4.9, 1.5)]
    path = os.path.join(scratch_dir, "v")
    os.makedirs(path)
    with open(os.path.join(path, "part"), "w") as fh:
        for r in rows:
            pairs = [f"{i + 1}:{v}" for i, v in enumerate(r[1:]) if v != 0.0]
            fh.write(" ".join([str(r[0])] + pairs) + "\n")
    got = sorted(tuple(x) for x in flowers.read_libsvm_vectors(spark, path).collect())
    assert got == sorted(rows)


def _rank_ok(values, q, p, n):
    lo = bisect.bisect_left(values, q) + 1
    hi = bisect.bisect_right(values, q)
    return hi >= lo and lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_visitors_within_ten_percent(spark, mid_dir):
    got = {r.country_key: r.visitors for r in ad_views.approx_distinct_visitors(spark, mid_dir).collect()}
    views = spark.read.parquet(f"{mid_dir}/ad_views.parquet")
    exact = views.groupBy(F.lower(F.trim("country")).alias("k")).agg(F.countDistinct("visitor_id").alias("n"))
    for r in exact.collect():
        assert abs(got[r.k] - r.n) <= 0.1 * r.n


def test_first_copy_wins_for_views(spark):
    import datetime as dt

    t = dt.datetime(2016, 1, 1, 10)
    # Made-up views for the test: a re-sent copy arriving later.
    rows = [(1, 5, t, dt.datetime(2016, 1, 2)), (1, 5, t, dt.datetime(2016, 1, 1, 11)), (2, 5, t, t)]
    df = spark.createDataFrame(rows, "view_id bigint, visitor_id bigint, ts timestamp_ntz, received_at timestamp_ntz")
    got = {r.view_id: r.received_at for r in ad_views.distinct_views(df).collect()}
    assert got == {1: dt.datetime(2016, 1, 1, 11), 2: t}
