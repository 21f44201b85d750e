"""Token ids of texts by a byte-level BPE, and back, with DuckDB inside each task.

A text is split into words by a fixed rule.  The tokens of a block of new words
are rows of (word, place, token), which a recursive query joins with the table
of merges.  Each step contracts every word's pair of lowest rank, from the left,
until no word has a pair left.  The ids of a word are kept, so a task merges
each of its words once.  Decoding joins ids with the tokens' bytes and puts
them together again in order.
"""

from __future__ import annotations

import base64
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tablelab.sources.tables import read_table

# The rule that splits a text into words.  ``_split`` applies it to many texts at once.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT_FORMS = ("s", "t", "re", "ve", "m", "ll", "d")

BLOCK_BYTES = 1 << 21
BLOCK_IDS = 1 << 18
MERGED_BYTES = 1 << 17
KEPT_WORDS = 1 << 20
MEMORY = "120MB"
SPACE, APOSTROPHE = ord(" "), ord("'")

MERGES = """
CREATE TABLE merges AS
SELECT l.id << 32 | r.id AS pair, t.id
FROM (SELECT id, token, unnest(range(1, octet_length(token))) AS cut FROM tokens) t
JOIN tokens l ON l.token = t.token[:cut] JOIN tokens r ON r.token = t.token[cut + 1:]
"""

# ``id`` is the token that a part makes with the next part of its word, which begins at ``after``.
# Of equal pairs in a row, as in "aaaa", the first, third and so on are merged.
MERGE_WORDS = """
INSERT INTO kept
WITH RECURSIVE parts(word, place, after, token, id, step) AS (
  SELECT f.word, f.place, f.after, f.token, m.id, 0
  FROM (
    SELECT word, place, token, lead(place) OVER w AS after, lead(token) OVER w AS other, lead(word) OVER w AS follows
    FROM first_parts WINDOW w AS (ORDER BY place)) f
  LEFT JOIN merges m ON f.word = f.follows AND m.pair = (f.token << 32 | f.other)
  UNION ALL (
  WITH lowest AS (SELECT word, min(id) AS id FROM parts GROUP BY word HAVING min(id) IS NOT NULL),
  pairs AS (
    SELECT place, id, row_number() OVER w AS n,
      CASE WHEN lag(after) OVER w = place THEN NULL ELSE row_number() OVER w END AS begins
    FROM parts JOIN lowest USING (word, id) WINDOW w AS (ORDER BY place)),
  merged AS (
    SELECT place, id FROM (SELECT *, max(begins) OVER (ORDER BY place) AS begun FROM pairs) WHERE (n - begun) % 2 = 0),
  made AS (
    SELECT p.word, p.place, p.step, coalesce(m.id, p.token) AS token, m.id IS NOT NULL AS pair
    FROM parts p SEMI JOIN lowest USING (word) LEFT JOIN merged m USING (place)),
  linked AS (
    SELECT word, place, token, step, lag(pair) OVER w AS gone,
      CASE WHEN pair THEN lead(place, 2) OVER w ELSE lead(place) OVER w END AS after,
      CASE WHEN pair THEN lead(token, 2) OVER w ELSE lead(token) OVER w END AS other,
      CASE WHEN pair THEN lead(word, 2) OVER w ELSE lead(word) OVER w END AS follows
    FROM made WINDOW w AS (ORDER BY place))
  SELECT l.word, l.place, l.after, l.token, m.id, l.step + 1
  FROM linked l LEFT JOIN merges m ON l.word = l.follows AND m.pair = (l.token << 32 | l.other)
  WHERE l.gone IS NOT TRUE)),
ends AS (SELECT word, max(step) AS step FROM parts GROUP BY word)
SELECT any_value(n.piece), list(p.token ORDER BY p.place)
FROM parts p JOIN ends USING (word, step) JOIN new_words n USING (word) GROUP BY word
"""

# Bytes stand as the characters of the same numbers, since only strings can be joined in order.
DECODE = """
SELECT row, string_agg(letters, '' ORDER BY place) AS text FROM ids JOIN spelled USING (id) GROUP BY row ORDER BY row
"""


def byte_ranks(tokenizer_dir: str | None, name: str) -> bytes:
    """The content of a rank file on the driver; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.

    Each line holds a token in base 64 and its rank, which is also its id.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids``: for each row, the ids of its whole text as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file, in which a token ranks after the
    two that make it.  Special tokens have no meaning in a text.  A null or
    empty text has no ids.  Rows with null or repeated ids are encoded like any
    other; other columns play no part.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_table(content.value)
        for batch in batches:
            for first, ids in words.encode(batch["text"]):
                yield pa.record_batch([batch["id"].slice(first, len(ids)), ids], names=["id", "ids"])

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """The rows of ``encoded`` with the bytes that ``ids_col`` stands for, in a binary column ``name``.

    A null has null bytes, and no ids have empty ones.
    """
    content = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([*encoded.schema, StructField(name, BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_letters(content.value)
        for batch in batches:
            texts = pa.array(tokens.decode(batch[ids_col]), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, name])

    return encoded.mapInArrow(decode, schema)


@cache
def word_table(ranks: bytes) -> WordTable:
    """The process's table for a rank file, made once so that its words last over tasks."""
    return WordTable(ranks)


@cache
def token_letters(ranks: bytes) -> TokenLetters:
    """The process's table of token bytes for a rank file."""
    return TokenLetters(ranks)


def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines()) if t}


class Database:
    """A DuckDB database in memory, whose queries can name Arrow tables for a while."""

    def __init__(self, **tables: pa.Table):
        spill = os.path.join(tempfile.gettempdir(), f"byte-tokens-{uuid.uuid4().hex}")
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY, "temp_directory": spill})
        with self.using(**{f"{name}_given": table for name, table in tables.items()}):
            for name in tables:
                self.db.execute(f"CREATE TABLE {name} AS FROM {name}_given")

    @contextmanager
    def using(self, **tables: pa.Table) -> Iterator[None]:
        for name, table in tables.items():
            self.db.register(name, table)
        try:
            yield
        finally:
            for name in tables:
                self.db.unregister(name)


class WordTable(Database):
    """The merges of a rank file and the ids of words met so far."""

    def __init__(self, ranks: bytes):
        tokens = _tokens(ranks)
        self.first_ids = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int64)
        ids, names = pa.array(tokens.values(), pa.int64()), pa.array(tokens, pa.binary())
        super().__init__(tokens=pa.table({"id": ids, "token": names}))
        self.db.execute(MERGES)
        self.db.execute("DROP TABLE tokens")
        self._forget()

    def _forget(self) -> None:
        self.db.execute("CREATE OR REPLACE TABLE kept (piece VARCHAR, ids INTEGER[])")
        self.count = 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """``first, ids`` for some rows at a time: the binary ids of the rows from ``first``."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
            own = offsets[low : high + 1] - offsets[low]
            starts = _split(data[offsets[low] : offsets[high]], own)
            ids, ends = self._ids(data[offsets[low] : offsets[high]], starts)
            bounds = ends[np.searchsorted(starts, own)].astype(np.int32) * 4
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]
            yield low, pa.Array.from_buffers(pa.binary(), high - low, buffers)
            low = high

    def _ids(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts``, one after the other, and where each word's begin."""
        if not starts.size:
            return np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        edges = np.append(starts, data.size).astype(np.int32)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        words = pa.Array.from_buffers(pa.string(), starts.size, buffers).dictionary_encode()
        own = self._word_ids(words.dictionary)
        lists = np.frombuffer(own.buffers()[1], dtype=np.int32)[own.offset : own.offset + len(own) + 1]
        which = words.indices.to_numpy()
        lengths = np.diff(lists)[which]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        places = np.repeat(lists[which] - ends[:-1], lengths) + np.arange(ends[-1])
        return own.values.to_numpy()[places], ends

    def _word_ids(self, pieces: pa.Array) -> pa.Array:
        if self.count > KEPT_WORDS:
            self._forget()
        asked = pa.table({"number": np.arange(len(pieces)), "piece": pieces})
        with self.using(asked=asked):
            new = self.db.sql("SELECT piece FROM asked ANTI JOIN kept USING (piece)").to_arrow_table()["piece"]
            self._merge(new.combine_chunks())
            found = self.db.sql("SELECT ids FROM asked JOIN kept USING (piece) ORDER BY number").to_arrow_table()["ids"]
        return pa.concat_arrays(found.chunks)

    def _merge(self, new: pa.Array) -> None:
        """Find and keep the ids of new words, about ``MERGED_BYTES`` of them at a time."""
        self.count += len(new)
        ends = np.cumsum(pc.binary_length(new).to_numpy(), dtype=np.int64)
        low = 0
        while low < len(new):
            high = max(low + 1, int(np.searchsorted(ends, MERGED_BYTES + (ends[low - 1] if low else 0), "right")))
            part = new.slice(low, high - low)
            word = np.repeat(np.arange(len(part)), pc.binary_length(part).to_numpy())
            letters = np.frombuffer("".join(part.to_pylist()).encode(), dtype=np.uint8)
            first = pa.table({"word": word, "place": np.arange(word.size), "token": self.first_ids[letters]})
            with self.using(first_parts=first, new_words=pa.table({"word": np.arange(len(part)), "piece": part})):
                self.db.execute(MERGE_WORDS)
            low = high


class TokenLetters(Database):
    """The bytes of every token of a rank file."""

    def __init__(self, ranks: bytes):
        tokens = _tokens(ranks)
        letters = [t.decode("latin-1") for t in tokens]
        super().__init__(spelled=pa.table({"id": pa.array(tokens.values(), pa.int64()), "letters": letters}))

    def decode(self, encoded: pa.Array) -> list[bytes | None]:
        """The bytes behind each row's ids, about ``BLOCK_IDS`` ids at a time."""
        whole = [None if ids is None else [] for ids in encoded.to_pylist()]
        lengths = pc.fill_null(pc.binary_length(encoded), 0).to_numpy() // 4
        ids = np.frombuffer(b"".join(x for x in encoded.to_pylist() if x), dtype="<u4").astype(np.int64)
        rows = np.repeat(np.arange(len(encoded)), lengths)
        for low in range(0, ids.size, BLOCK_IDS):
            part = ids[low : low + BLOCK_IDS]
            table = pa.table({"row": rows[low : low + BLOCK_IDS], "place": np.arange(part.size), "id": part})
            with self.using(ids=table):
                for row, text in self.db.sql(DECODE).fetchall():
                    whole[row].append(text.encode("latin-1"))
        return [None if parts is None else b"".join(parts) for parts in whole]


@cache
def _kinds() -> np.ndarray:
    """For every character: 1 for letters, 2 for numbers, 3 for white space, 0 for all others."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    # Surrogates are no characters of a text.
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), start=1):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return kinds


def _split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of ``SPLIT_PATTERN`` begin in the UTF-8 texts that ``offsets`` part.

    The words of a text leave nothing out, so each ends where the next begins.
    """
    places = np.flatnonzero((data & 0xC0) != 0x80)
    n = places.size
    if not n:
        return places
    signs = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    kinds = _kinds()[signs]
    edge = np.zeros(n + 1, dtype=bool)
    edge[np.searchsorted(places, offsets)] = True
    begins = np.append(kinds[1:] != kinds[:-1], True)
    begins = np.concatenate([[True], begins]) | edge

    # White space before another word gives it its last blank, or stands apart from its last sign.
    last = np.flatnonzero((kinds == 3) & begins[1:] & ~edge[1:])
    begins[last] = True
    begins[last + 1] = signs[last] != SPACE

    # An apostrophe that begins a word takes the letters of a short form with it.
    marks = np.flatnonzero((signs == APOSTROPHE) & begins[:-1])
    marks = marks[~edge[marks + 1]]
    for letters in SHORT_FORMS:
        size = len(letters)
        own = marks[marks + size < n]
        for i, letter in enumerate(letters, start=1):
            own = own[(signs[own + i] == ord(letter)) & ((i == 1) | ~edge[own + i])]
        begins[own + 1] = False
        begins[own + 1 + size] = True
    return places[begins[:-1]]


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents`` and decode the ids again, with a digest of either."""
    ranks = byte_ranks(tokenizer_dir, "byte_bpe_50k.tiktoken")
    docs = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return docs.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
