"""The corpus pipeline from its tables to packed token ids, on small made-up documents."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablelab.llm.encoding import tokenizer_description

# The last columns have names that the stages use themselves.
COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "key string, row string, score string, lang_pred string, spans string, clean string"
)


def passage(seed: int, words: int, letters: str = "abdeilmnorst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words))


def write_tables(spark, folder: str, texts: list[tuple[int | None, str | None, str | None]], items: list[str | None]) -> None:
    rows = [(i, text, lang, "s", None if text is None else len(text), *"abcdef") for i, text, lang in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )


def packed_ids(pieces: list) -> dict[int | None, list[int]]:
    """The token ids of each document, put together from its pieces."""
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(found[piece.doc_id]) == piece.start and len(ids) == piece.length
        found[piece.doc_id] += ids
    return dict(found)


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    near = passage(1, 200)
    leaked = passage(2, 30)
    # This credential is not real; it is made up for the test.
    secret = passage(3, 50) + " password = abcdefgh12 " + passage(4, 50)
    long = passage(5, 30_000)
    write_tables(
        spark,
        scratch_dir,
        [
            (7, near + " last", "en"),
            (3, near, "en"),
            (9, near, None),
            (10, passage(6, 80) + " " + leaked.upper() + " " + passage(7, 80), "en"),
            (11, secret, "en"),
            (12, long, None),
            (13, None, "en"),
            (14, "", "en"),
            (15, "12 + 34 = 46", "en"),
            (16, passage(8, 100, "cfghjkpquvwxyz"), "xx"),
            (16, passage(8, 100, "cfghjkpquvwxyz"), "xx"),
            (None, passage(9, 60), "en"),
            (17, "word", "en"),
        ],
        [leaked, None, ""],
    )
    expected = {
        3: near,
        11: secret.replace("password = abcdefgh12", "[SECRET]"),
        12: long,
        16: passage(8, 100, "cfghjkpquvwxyz"),
        None: passage(9, 60),
        17: "word",
    }
    tokenizer = Tokenizer.from_str(tokenizer_description(None, "word_bpe_49k.json"))
    found = packed_ids(corpus_pipeline.run(spark, scratch_dir).collect())
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in expected.items()}


@pytest.mark.parametrize("texts", [[], [(1, None, None), (2, " ", "en")]])
def test_pipeline_without_usable_documents(spark, scratch_dir, texts):
    write_tables(spark, scratch_dir, texts, [])
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() == 0
