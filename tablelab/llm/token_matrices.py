"""Write tokenized documents as binary id matrices for training.

Documents are packed best-fit-decreasing: the longest first, each into the
sequence with the least room that still holds it.  The sequences are kept by
their free room, and a segment tree over the possible rooms finds the best
one in a number of steps that grows with the logarithm of the capacity.

Packing works on blocks of documents of bounded size, so a task never holds
more than one block; with hundreds of sequences in a block the padding is
close to that of packing everything at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.encoding import encoder, tokenizer_description
from tablelab.sources.tables import read_table

BLOCK_SEQUENCES = 512


def token_matrices(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """One row for each packed sequence.

    - ``sequence_id``: its number.
    - ``ids``: ``capacity`` token ids, padded with ``pad_id``: one row of the matrix.
    - ``positions``: the place of each id in its segment, starting again at 0 with
      each segment; 0 in the padding.
    - ``segment_ends``: cumulative lengths of the segments, from 0.
    - ``doc_ids``, ``doc_starts``: the document of each segment, and how many of its
      ids come before it.

    ``ids`` and ``positions`` are little-endian unsigned 16-bit integers, or 32-bit
    where an id or the capacity needs them.  A document is the ids of its text and then
    ``end_id``; one that is longer than ``capacity`` is split, and no id is lost.

    A null or empty text is the end id alone.  Rows with null or repeated ids are
    packed like any other; other columns play no part.
    """
    description = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(description.value)
        largest = max(words.tokenizer.get_vocab_size(), end_id + 1, pad_id + 1, capacity)
        kind = np.dtype("<u2" if largest <= 1 << 16 else "<u4")
        number = TaskContext.get().partitionId() << 40
        segments, held = [], 0
        for batch in batches:
            names = batch["id"].to_pylist()
            for first, ids, bounds in words.encode(batch["text"]):
                for i, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
                    own = np.append(ids[low:high], np.uint32(end_id)).astype(kind)
                    held += own.size
                    for start in range(0, own.size, capacity):
                        segments.append((names[first + i], start, own[start : start + capacity]))
                if held >= BLOCK_SEQUENCES * capacity:
                    block = _matrix(segments, capacity, pad_id, kind, number)
                    yield block
                    number += block.num_rows
                    segments, held = [], 0
        if segments:
            yield _matrix(segments, capacity, pad_id, kind, number)

    return docs.mapInArrow(
        pack,
        "sequence_id long, ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, doc_starts array<long>",
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Numbers of the lengths that share a bin, for each bin; every length is between 1 and ``capacity``."""
    leaves = 1 << capacity.bit_length()
    # Leaf ``r`` counts the bins with room ``r``; an inner node adds up its two children.
    tree = [0] * (2 * leaves)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []

    def count(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        # The first filled leaf from ``length`` on: climb until a right neighbour holds bins, then descend.
        node = length + leaves
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                break
            node += 1
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            own = with_room[room].pop()
            count(room, -1)
        else:
            own, room = len(bins), capacity
            bins.append([])
        bins[own].append(item)
        if room > length:
            with_room[room - length].append(own)
            count(room - length, 1)
    return bins


def _matrix(segments: list[tuple], capacity: int, pad_id: int, kind: np.dtype, number: int) -> pa.RecordBatch:
    bins = best_fit_decreasing([ids.size for _, _, ids in segments], capacity)
    ids = np.full((len(bins), capacity), pad_id, dtype=kind)
    positions = np.zeros((len(bins), capacity), dtype=kind)
    count = np.arange(capacity, dtype=kind)
    ends, names, starts = [], [], []
    for row, own in enumerate(bins):
        at, stops = 0, [0]
        for _, _, part in (segments[i] for i in own):
            ids[row, at : at + part.size] = part
            positions[row, at : at + part.size] = count[: part.size]
            at += part.size
            stops.append(at)
        ends.append(stops)
        names.append([segments[i][0] for i in own])
        starts.append([segments[i][1] for i in own])
    return pa.record_batch(
        {
            "sequence_id": pa.array(range(number, number + len(bins)), pa.int64()),
            "ids": pa.array([r.tobytes() for r in ids], pa.binary()),
            "positions": pa.array([r.tobytes() for r in positions], pa.binary()),
            "segment_ends": pa.array(ends, pa.list_(pa.int32())),
            "doc_ids": pa.array(names, pa.list_(pa.int64())),
            "doc_starts": pa.array(starts, pa.list_(pa.int64())),
        }
    )


def document_matrices(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` as packed rows of 2048 token ids with segment lengths and positions."""
    return token_matrices(
        read_table(spark, data_dir, "documents"), tokenizer_description(tokenizer_dir, "word_bpe_49k.json")
    )
