"""Property checks against plain-Python versions, many generated cases per Spark job."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelab.functions import is_palindrome, list_slice, list_unique, parity, text_slice

TEXT = st.text(alphabet=st.sampled_from(list("abcAB ñé")), max_size=12)
BOUND = st.integers(min_value=-3, max_value=15)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, BOUND, BOUND), min_size=1, max_size=40))
def test_text_slice_matches_python(spark, cases):
    df = spark.createDataFrame([(i, s, a, b) for i, (s, a, b) in enumerate(cases)], "i int, s string, a int, b int")
    got = {}
    for a, b in {(a, b) for _, a, b in cases}:
        for r in df.where((F.col("a") == a) & (F.col("b") == b)).select("i", text_slice("s", a, b).alias("v")).collect():
            got[r.i] = r.v
    for i, (s, a, b) in enumerate(cases):
        assert got[i] == s[max(a, 0):max(b, 0)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=10), min_size=1, max_size=30), BOUND, BOUND)
def test_list_slice_and_unique_match_python(spark, lists, a, b):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<int>")
    rows = {r.i: r for r in df.select("i", list_slice("v", a, b).alias("s"), list_unique("v").alias("u")).collect()}
    for i, v in enumerate(lists):
        assert rows[i].s == v[max(a, 0):max(b, 0)]
        assert rows[i].u == sorted(set(v))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), min_size=1, max_size=50))
def test_parity_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = {r.i: r.p for r in df.select("i", parity("v").alias("p")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else ("even" if v % 2 == 0 else "odd"))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_palindrome_matches_python(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = {r.i: r.p for r in df.select("i", is_palindrome("w").alias("p")).collect()}
    for i, w in enumerate(words):
        assert got[i] == (w == w[::-1])


def _balanced(values):
    total = sum(values)
    run = 0
    for v in values:
        run += v
        if 2 * run == total:
            return True
    return False
