"""Ranked search, compared with scores of all documents on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from tablelab.llm import lexical_search
from tablelab.llm.lexical_search import benchmark_matches, ranked_search


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in found]


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    held = [(number, Counter(terms(text))) for number, text in docs if terms(text)]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    expected: Counter = Counter()
    for item, text in items:
        scores = []
        for number, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, number))
        expected.update((item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:k], 1))
    return expected


def made_up_documents() -> list[tuple]:
    """Common and rare words, equal texts, and odd rows."""
    rng = random.Random(9)
    words = ["the", "The", "É", "é", "x1", "ß", *[f"w{i}" for i in range(300)]]
    weights = [300, 40, 9, 9, 30, 5, *[200 / (i + 1) for i in range(300)]]
    texts = [rng.choice([" ", "-", "\n", "\0"]).join(rng.choices(words, weights, k=rng.choice([1, 5, 60]))) for _ in range(400)]
    texts += [texts[1]] * 30 + [None, "", " .;", "w7 " * 20_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("small", [False, True])
def test_best_documents_equal_scores_of_all(spark, monkeypatch, small):
    docs = made_up_documents()
    rng = random.Random(10)
    items = [(i, " ".join(rng.choice(docs)[1] or "" for _ in range(2))) for i in range(12)]
    items += [(50, None), (51, "unseen"), (52, "the"), (53, docs[1][1]), (53, " ".join(f"w{i}" for i in range(90)))]
    if small:  # many blocks of queries, documents and masks
        for name, size in (("BLOCK_TERMS", 30), ("HELD_COUNTS", 100), ("MASK_BYTES", 64)):
            monkeypatch.setattr(lexical_search, name, size)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item string")
    asked = spark.createDataFrame([(*i, 3) for i in items], "item_id int, text string, doc_id int")
    found = ranked_search(table.repartition(3), asked, k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute_force(docs, items, 5)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a c"), (1, "a c"), (2, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "b c")], "item_id string, text string")
    found = ranked_search(docs, items).orderBy("rank").collect()
    assert [(r["item_id"], r["doc_id"]) for r in found] == [(None, None), (None, 1), (None, 1)]
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs.where("doc_id = 5"), items).columns == ["item_id", "rank", "doc_id", "score"]


def test_stored_benchmark(spark, small_dir):
    docs, items = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = brute_force(
        [tuple(r) for r in docs.select("doc_id", "text").collect()],
        [tuple(r) for r in items.select("item_id", "text").collect()],
        20,
    )
    assert Counter(map(tuple, benchmark_matches(spark, small_dir).collect())) == expected
