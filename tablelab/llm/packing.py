"""Pack documents into training sequences by length class.

Harmonic packing sorts lengths into reciprocal classes: class ``j`` holds
lengths up to ``capacity / j``, and ``j`` of them always fit one sequence.  A
task therefore fills the sequences of each class on its own, in one pass over
its documents, and needs no lengths from elsewhere.

Documents may be cut anywhere, which removes most padding: a length far below
its class's limit gives up a piece of exactly the next class's limit, and the
rest goes to a class of its own.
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

CLASSES = 32
SLACK = 1 / 32
PIECES = (
    "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, sequence_length long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is the ids of its text by ``tokenizer`` (a JSON description) and
    then ``end_id``.  ``ids`` are the piece's ids as little-endian unsigned
    32-bit integers, ``start`` the number of the document's ids before it,
    ``sequence_id`` its sequence and ``offset`` its first place there.  Pieces
    of a sequence leave no gaps.  ``sequence_length`` is ``capacity``, unless the
    ids in the sequence are a power of two, which needs no padding.

    A null or empty text is the end id alone.  Rows with null or repeated ids
    are packed like any other; other columns play no part.
    """
    description = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Sequences(capacity, TaskContext.get().partitionId() << 40)
        encode = encoder(description.value).encode
        for batch in batches:
            names = batch["id"].to_pylist()
            for first, ids, bounds in encode(batch["text"]):
                for i, (low, high) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
                    bins.add(names[first + i], np.append(ids[low:high], np.uint32(end_id)).astype("<u4"))
                yield bins.filled()
        bins.close()
        yield bins.filled()

    return docs.mapInArrow(pack, PIECES)


class _Sequences:
    """The open sequence of each length class, and the rows of the finished ones."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: list[list[tuple]] = [[] for _ in range(CLASSES + 1)]
        self.small = 0
        self.rows: list[tuple] = []

    def add(self, name, ids: np.ndarray) -> None:
        start, total = 0, ids.size
        while start < total:
            left = total - start
            kind = self.capacity // left if left <= self.capacity else 1
            if kind >= CLASSES:
                self._add_small(name, ids, start)
                return
            limit = self.capacity // kind
            # Far below the limit: a piece of the next class's limit fills its share exactly.
            if left < limit * (1 - SLACK):
                kind += 1
                limit = self.capacity // kind
            size = min(left, limit)
            self.open[kind].append((name, start, ids[start : start + size], total))
            if len(self.open[kind]) == kind:
                self._finish(self.open[kind])
                self.open[kind] = []
            start += size

    def _add_small(self, name, ids: np.ndarray, start: int) -> None:
        """Short ends fill one sequence after the other to the last place."""
        while start < ids.size:
            size = min(ids.size - start, self.capacity - self.small)
            self.open[0].append((name, start, ids[start : start + size], ids.size))
            self.small += size
            start += size
            if self.small == self.capacity:
                self._finish(self.open[0])
                self.open[0], self.small = [], 0

    def _finish(self, pieces: list[tuple]) -> None:
        used = sum(ids.size for _, _, ids, _ in pieces)
        length = used if used & (used - 1) == 0 else self.capacity
        offset = 0
        for name, start, ids, total in pieces:
            self.rows.append((name, start, ids.size, ids.tobytes(), total, self.next_id, length, offset))
            offset += ids.size
        self.next_id += 1

    def close(self) -> None:
        """Put what is left of all classes into full sequences, and the last of it into ones of a power of two."""
        pieces = [piece for own in self.open for piece in own]
        left = sum(ids.size for _, _, ids, _ in pieces)
        room = 0
        current: list[tuple] = []
        for name, start, ids, total in pieces:
            at = 0
            while at < ids.size:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                size = min(room, ids.size - at)
                current.append((name, start + at, ids[at : at + size], total))
                at, room, left = at + size, room - size, left - size
                if not room:
                    self._finish(current)
                    current = []

    def filled(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 8
        self.rows = []
        fields = [tuple(f.split()) for f in PIECES.split(", ")]
        types = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
        return pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[name for name, _ in fields]
        )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens; each piece with a checksum of its ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_description(tokenizer_dir, "word_bpe_49k.json")
    )
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
    )
