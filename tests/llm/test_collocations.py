"""Collocations, compared with counts of all phrases on made-up texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelab.llm import collocations as module
from tablelab.llm.collocations import collocations, document_collocations


def brute_force(docs: list[tuple], least: int, first: int) -> Counter:
    counts: dict = defaultdict(Counter)
    sizes: Counter = Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    expected: Counter = Counter()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {
            part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]
        }
        rows = []
        for p, a in candidates.items():
            if p not in dropped:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1):
            expected[lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score] += 1
    return expected


def made_up_documents() -> list[tuple]:
    """Few words in four languages, with set phrases, marks and odd rows."""
    rng = random.Random(12)
    words = ["of", "The", "É", "é", "ß", "«a»", "\0", "x y", "New York City", "salt and pepper", *[f"w{i}" for i in range(40)]]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ; "]
    docs = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([1, 4, 80])))
        docs.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    return docs + [docs[5]] * 3 + [("en", None), ("en", ""), ("xx", "a b"), (None, "very long " * 30_000), ("", "so so so " * 20)]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_brute_force(spark, monkeypatch, small):
    docs = made_up_documents()
    if small:  # many tiles, dense and sparse, and many words without a rank
        for name, size in (("RANKED", 16), ("TILE", 4), ("HELD_OCCURRENCES", 500), ("SLOT_BITS", 5)):
            monkeypatch.setattr(module, name, size)
    table = spark.createDataFrame([(*d, 1, "z") for d in docs], "lang string, text string, rank int, word string")
    for least, first in ((10, 2000), (3, 7)):
        found = collocations(table.repartition(3), least, first)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert Counter(map(tuple, found.collect())) == brute_force(docs, least, first)


def test_counts_of_one_block_take_little_memory():
    left, right = np.random.default_rng(1).integers(0, 1 << 63, (2, module.HELD_OCCURRENCES), dtype=np.uint64)
    ranks = module.Ranks(left[:100])
    held = list(zip(np.split(left, 64), np.split(right, 64)))
    tracemalloc.start()
    try:
        sizes = [batch.num_rows for batch in module._tile_counts(held, ranks, ranks, module.TILE)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == left.size and max(sizes) < left.size / 8
    assert peak < 80 * 2**20


def test_empty_table_and_texts_without_phrases(spark):
    nothing = spark.createDataFrame([], "lang string, text string")
    assert collocations(nothing).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")).count() == 0


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("lang", "text").collect()
    found = document_collocations(spark, small_dir)
    assert dict(found.dtypes) == {c: "bigint" for c in "alrn"} | {"lang": "string", "rank": "int", "phrase": "string", "score": "bigint"}
    assert Counter(map(tuple, found.collect())) == brute_force([tuple(d) for d in docs], 10, 2000)
