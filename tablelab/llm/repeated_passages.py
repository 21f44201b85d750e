"""Remove passages that stand in an earlier document already.

A window is a run of ``window`` consecutive words.  A window that also starts
in a document with a smaller id is a repeat, and every word that a repeat
covers is removed.  Windows are judged on the texts as given, so removals
never depend on each other.

Most windows of a corpus occur once.  A count-min sketch finds them without
grouping them: every partition counts the windows it holds, the partition
sketches are added up, and only windows whose estimated count is two or more
are shuffled and grouped exactly.  An estimate is never below the true count,
so no repeat is lost; a window that is estimated too high is grouped and found
to be single.

The sketch counts one key for each window, the smallest hash among the
``anchor``-word runs inside it.  Equal windows have equal keys, and neighbours
mostly share theirs, so the sketch holds about one key for every 13 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.staging import written
from tablelab.llm.words import Chunk, chunks
from tablelab.sources.tables import read_table

# Odd multipliers, one for each row of the sketch.
ROWS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
BLOCK_BITS = 16
FLUSH_KEYS = 4_000_000


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    anchor: int = 25,
    max_sketch_bytes: int = 128 << 20,
) -> DataFrame:
    """``id, n_words, n_removed, text`` of each row, ``text`` being the kept words joined by one space.

    Words are runs of anything but ASCII white space and stay unchanged.  The
    sketch has about eight cells for each key, up to ``max_sketch_bytes`` of
    bits; beyond that more windows are grouped exactly, with the same result.

    A null or empty text gives no words.  Rows with equal ids count as one
    document, and each is cleaned.  A row with a null id is kept as it is.
    Other columns of ``docs`` play no part.  Windows are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = int(np.clip(np.ceil(np.log2(max(1, size) / 10)), BLOCK_BITS, np.log2(max_sketch_bytes * 8 / ROWS.size)))
    repeated = spark.sparkContext.broadcast(_repeated_cells(docs, width, window, anchor))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"]):
                hashes, keys, rows = _windows(chunk, window, anchor)
                first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                seen = _estimated_repeated(repeated.value, keys[first], width)
                keep = np.repeat(seen, np.diff(first, append=keys.size))
                yield pa.record_batch({"id": ids[chunk.first + rows[keep]], "hash": hashes[keep].view(np.int64)})

    known = docs.where(F.col("id").isNotNull())
    found = written(known.mapInArrow(suspects, "id long, hash long"), "windows")
    # Written first, so that the join has a stage of its own, in which Spark can split a very common window.
    spans = found.groupBy("hash").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    earliest = written(spans.where("earliest < latest").select("hash", "earliest"), "repeated-windows")
    repeats = (
        found.join(earliest, "hash")
        .where("id > earliest")
        .groupBy("id")
        .agg(F.collect_set("hash").alias("repeats"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sets = batch["text"], batch["repeats"]
            for chunk in chunks(texts):
                hashes, single = chunk.runs(window)
                kept, totals, gone = [], np.diff(chunk.bounds), []
                for i, total in enumerate(totals.tolist()):
                    row = chunk.first + i
                    parts = texts[row].as_buffer().to_pybytes().split() if total else []
                    removed = 0
                    if sets[row].is_valid and total >= window:
                        low = chunk.bounds[i]
                        own = hashes[low : low + total - window + 1].view(np.int64)
                        hit = np.isin(own, sets[row].values.to_numpy())
                        edges = np.zeros(total + 1, dtype=np.int32)
                        edges[: hit.size] += hit
                        edges[window : window + hit.size] -= hit
                        stays = np.cumsum(edges[:-1]) == 0
                        removed = total - int(stays.sum())
                        parts = [parts[j] for j in np.flatnonzero(stays).tolist()]
                    kept.append(b" ".join(parts))
                    gone.append(removed)
                rows = slice(chunk.first, chunk.first + totals.size)
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "n_words": pa.array(totals, pa.int64()),
                        "n_removed": pa.array(gone, pa.int64()),
                        "text": pa.array(kept, pa.binary()).cast(pa.string()),
                    }
                )

    return docs.join(repeats, "id", "left").mapInArrow(clean, "id long, n_words long, n_removed long, text string")


def _windows(chunk: Chunk, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, sketch key and row of every window in a chunk."""
    hashes, whole = chunk.runs(window)
    keys, _ = chunk.runs(anchor)
    span, size = window - anchor + 1, 1
    while 2 * size <= span:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    if size < span:
        keys = np.minimum(keys[: size - span], keys[span - size :])
    return hashes[whole], keys[: hashes.size][whole], chunk.rows[: hashes.size][whole]


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (keys * ROWS[row]) >> np.uint64(64 - width)


def _estimated_repeated(bits: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Whether each key's smallest count over the sketch's rows is two or more."""
    result = np.ones(keys.size, dtype=bool)
    for row in range(ROWS.size):
        cells = _cells(keys, row, width)
        result &= (bits[row, cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return result


def _repeated_cells(docs: DataFrame, width: int, window: int, anchor: int) -> np.ndarray:
    """The merged sketch, as one bit for each cell: did it count two keys or more?

    Counts stop at two, since more makes no difference.  Partition sketches
    travel as the lists of their non-empty cells, cut into blocks, and each
    block is added up by one task.
    """
    blocks = 1 << (width - BLOCK_BITS)

    def sketch(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        joined = np.concatenate(keys)
        for row in range(ROWS.size):
            cells, counts = np.unique(_cells(joined, row, width), return_counts=True)
            at = np.searchsorted(cells, np.arange(blocks + 1, dtype=np.uint64) << np.uint64(BLOCK_BITS))
            short = cells.astype("<u2")
            filled = np.flatnonzero(np.diff(at)).tolist()
            yield pa.record_batch(
                {
                    "block": pa.array([row * blocks + b for b in filled], pa.int64()),
                    "cells": pa.array([short[at[b] : at[b + 1]].tobytes() for b in filled], pa.binary()),
                    "more": pa.array([np.packbits(counts[at[b] : at[b + 1]] > 1).tobytes() for b in filled], pa.binary()),
                }
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for batch in batches:
            for chunk in chunks(batch["text"]):
                _, own, rows = _windows(chunk, window, anchor)
                first = np.flatnonzero(np.diff(own, prepend=~own[:1]) | np.diff(rows, prepend=-1).astype(np.uint64))
                own, rows = own[first], rows[first]
                order = np.lexsort((own, rows))
                own, rows = own[order], rows[order]
                # A key that one document holds more than once counts once.
                keys.append(own[np.flatnonzero(np.diff(own, prepend=~own[:1]) | np.diff(rows, prepend=-1).astype(np.uint64))])
                held += keys[-1].size
            if held > FLUSH_KEYS:
                yield from sketch(keys)
                keys, held = [], 0
        if held:
            yield from sketch(keys)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, more in zip(*(batch[c].to_pylist() for c in ("block", "cells", "more")), strict=True):
                cells = np.frombuffer(cells, "<u2")
                counts = totals.setdefault(block, np.zeros(1 << BLOCK_BITS, dtype=np.uint8))
                twice = np.unpackbits(np.frombuffer(more, np.uint8), count=cells.size)
                counts[cells] = np.minimum(2, counts[cells] + 1 + twice)
        bits = [np.packbits(c > 1, bitorder="little").tobytes() for c in totals.values()]
        yield pa.record_batch({"block": pa.array(list(totals), pa.int64()), "bits": pa.array(bits, pa.binary())})

    partial = docs.select("text").mapInArrow(count, "block long, cells binary, more binary")
    merged = partial.repartition("block").mapInArrow(add_up, "block long, bits binary")
    bits = np.zeros((ROWS.size * blocks, (1 << BLOCK_BITS) // 8), dtype=np.uint8)
    for block, packed in merged.toLocalIterator():
        bits[block] = np.frombuffer(packed, np.uint8)
    return bits.reshape(ROWS.size, -1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages from ``documents`` that an earlier document holds; digest of what is kept."""
    clean = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return clean.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
