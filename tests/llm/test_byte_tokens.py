"""Byte-level token ids, compared with tiktoken on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tablelab.llm import byte_tokens
from tablelab.llm.byte_tokens import byte_ranks, decode_ids, encode_texts, encoded_documents

# Signs that the split rule and the merges treat in different ways.
SIGNS = [*"aabest  '''mlvred.\n\t\r 12٣é漢字か\xa0\x1c\x85ñ😀_-ǅ½²ⅷ\0", "<|endoftext|>", "'s", "'ll", "'re", "    ", "é"]


@pytest.fixture(scope="module")
def ranks():
    return byte_ranks(None, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer(ranks):
    table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "expected", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
    )


def ids_of(tokenizer, text: str | None) -> bytes:
    return np.array(tokenizer.encode_ordinary(text or ""), dtype="<u4").tobytes()


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks, tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choices(SIGNS, k=rng.choice([1, 2, 3, 20, 200]))) for _ in range(600)]
    texts += [None, None, "", " ", "a" * 5001, " " * 5000 + "x", "=" * 777 + "'re", "漢字仮名" * 900, texts[3]]
    rows = [(i if i % 50 else None, text, "own", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int")
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    expected = Counter((number, ids_of(tokenizer, text), (text or "").encode()) for number, text, *_ in rows)
    assert Counter((r["id"], bytes(r["ids"]), bytes(r["decoded"])) for r in found) == expected


def test_long_texts_and_blocks_of_any_size_give_the_same_ids(monkeypatch, ranks, tokenizer):
    rng = random.Random(4)
    texts = ["".join(rng.choices(SIGNS, k=k)) for k in (30_000, 5, 0, 40, 10_000, 300)]
    for name, size in (("BLOCK_BYTES", 50), ("BLOCK_IDS", 7), ("MERGED_BYTES", 3), ("KEPT_WORDS", 20)):
        monkeypatch.setattr(byte_tokens, name, size)
    table = byte_tokens.WordTable(ranks)
    short = pa.array(texts[1:4] + [texts[5]])
    found = [ids for _, part in table.encode(short) for ids in part.to_pylist()]
    assert found == [ids_of(tokenizer, text) for text in short.to_pylist()]
    assert byte_tokens.TokenLetters(ranks).decode(pa.array([*found, None])) == [text.encode() for text in short.to_pylist()] + [None]
    monkeypatch.undo()
    found = [ids for _, part in table.encode(pa.array(texts)) for ids in part.to_pylist()]
    assert found == [ids_of(tokenizer, text) for text in texts]


def test_empty_table_and_table_without_texts(spark, ranks):
    nothing = spark.createDataFrame([], "doc_id string, text string")
    assert decode_ids(encode_texts(nothing, ranks), ranks).columns == ["id", "ids", "decoded"]
    assert encode_texts(nothing, ranks).count() == 0
    lone = spark.createDataFrame([("x", None)], "doc_id string, text string")
    assert encode_texts(lone, ranks).first().asDict() == {"id": "x", "ids": bytearray()}
    unknown = spark.createDataFrame([(1, None)], "id int, ids binary")
    assert decode_ids(unknown, ranks).first()["decoded"] is None


def test_digests_of_stored_documents(spark, small_dir, tokenizer):
    found = {r["doc_id"]: r for r in encoded_documents(spark, small_dir).collect()}
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for number, text in docs:
        ids = ids_of(tokenizer, text)
        assert found[number]["n_tokens"] == len(ids) // 4
        assert found[number]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert found[number]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
