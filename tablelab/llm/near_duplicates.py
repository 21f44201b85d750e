"""Group documents whose word shingles overlap: an n-gram Jaccard join.

Texts with the same set of shingles form one copy class at once, whatever
their number.  Between classes, MinHash bands propose candidates: two sets of
similarity 0.8 miss each other in every band with a probability of about
5e-5.  Classes that share bands directly or through others form a family, and
all links lie inside families.

Each family is compared in blocks of bounded size, so a large family spreads
over many tasks and no list of pairs is written.  Inside a block, pairs are
judged by Bayesian pruning: their MinHash values are compared a few at a
time, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below the tolerance.  The rest are
verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.components import connected_components
from tablelab.llm.staging import keyed, written
from tablelab.llm.streams import key_groups
from tablelab.llm.words import chunks, mixed
from tablelab.sources.tables import read_table

BANDS, BAND_ROWS = 25, 5
ROUNDS, ROUND_HASHES = 8, 16
BLOCK_CLASSES = 192


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """``id, class_id, links`` of each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle``-word runs is at least ``threshold``.  ``links`` counts a
    document's linked documents, copies included; documents that are linked
    directly or through others share ``class_id``, the smallest id among them, or
    null if none has an id.

    Words are runs of anything but ASCII white space.  A text of fewer words is
    one shingle.  A null text or one without words has no links and a class of
    its own.  Repeated rows are copies of each other.  A row with a null id is
    compared like any other.  Other columns play no part.
    """
    rows = keyed(docs.select(id_col, text_col), "texts")
    return _classified(rows, id_col, text_col, shingle, threshold, tolerance).select("id", "class_id", "links")


def first_of_each_class(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """One row of ``docs`` for each class of ``near_duplicates``: the one with the smallest id.

    A row without an id stands for its class only if no other row there has one.
    Different texts that share an id, or have none, are classes of their own.
    """
    rows = keyed(docs, "documents")
    classified = _classified(rows, id_col, text_col, shingle, threshold, tolerance)
    return rows.join(classified.where("key = first_key").select("key"), "key", "left_semi").select("row.*")


def _classified(
    rows: DataFrame, id_col: str, text_col: str, shingle: int, threshold: float, tolerance: float
) -> DataFrame:
    """``key, id, class_id, first_key, links`` of keyed rows; ``first_key`` is that of the row that stands for the class."""
    docs = rows.select(
        "key", F.col("row")[id_col].cast("long").alias("id"), F.col("row")[text_col].cast("string").alias("text")
    )
    sets = written(docs.mapInArrow(_signed(shingle), "key long, id long, node long, bands array<long>"), "shingle-sets")

    # The smallest id, nulls last.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    classes = written(
        sets.where("node is not null").groupBy("node").agg(
            first.alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
        ),
        "copy-classes",
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    proposed = banded.join(lowest.where("lowest < highest"), "band").select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    families = written(connected_components(proposed), "families")

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    members = (
        families.join(sizes, "component")
        .join(classes.select("node", "first.key", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    texts = members.join(docs.select("key", "text"), "key")
    elements = texts.mapInArrow(
        _elements(shingle), "component long, node long, copies long, block int, blocks int, elements binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = elements.select("*", other.alias("other")).select(
        "component",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        "node",
        "copies",
        "block",
        "elements",
    )
    unit = ["component", "low_block", "high_block"]
    linked = written(
        units.repartition(*unit)
        .sortWithinPartitions(*unit)
        .mapInArrow(_compare(threshold, tolerance), "a long, b long, links long"),
        "linked",
    )

    groups = connected_components(linked)
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    placed = classes.join(groups, "node", "left").join(counts, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("lowest"))
    placed = placed.join(firsts, "component").select(
        "node",
        F.col("lowest.id").alias("class_id"),
        F.col("lowest.key").alias("first_key"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return sets.join(placed, "node", "left").select(
        "key",
        "id",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("first_key", "key").alias("first_key"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


@cache
def _multipliers(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(1 << 31, size=count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(
        1 << 32, size=count, dtype=np.uint32
    )


def _minhashes(elements: np.ndarray, begins: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` MinHash values for each non-empty set; one row for each set."""
    short = mixed(elements + np.uint64(seed)).astype(np.uint32)
    times, plus = _multipliers(count, seed)
    result = np.empty((count, begins.size), dtype=np.uint32)
    for i in range(count):
        np.minimum.reduceat(short * times[i] + plus[i], begins, out=result[i])
    return result.T


def _set_hash(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each non-empty set, in whatever order its elements come."""
    sizes = np.diff(begins, append=elements.size).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(elements.copy()), begins) + sizes)


def _signed(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                elements, begins = chunk.shingle_sets(shingle)
                filled = np.flatnonzero(np.diff(begins))
                rows = begins.size - 1
                nodes, bands = np.zeros(rows, dtype=np.int64), np.zeros((0, BANDS), dtype=np.uint64)
                if filled.size:
                    nodes[filled] = _set_hash(elements, begins[filled]).view(np.int64)
                    values = _minhashes(elements, begins[filled], BANDS * BAND_ROWS, 1).reshape(-1, BANDS, BAND_ROWS)
                    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (filled.size, 1))
                    for i in range(BAND_ROWS):
                        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
                empty = np.diff(begins) == 0
                offsets = np.concatenate([[0], np.cumsum(~empty) * BANDS]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk.first : chunk.first + rows],
                        "id": batch["id"][chunk.first : chunk.first + rows],
                        "node": pa.array(nodes, mask=empty),
                        "bands": pa.ListArray.from_arrays(offsets, bands.reshape(-1).view(np.int64)),
                    }
                )

    return sign


def _elements(shingle: int):
    """The shingle set of each row, as 64-bit integers."""
    names = ["component", "node", "copies", "block", "blocks"]

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                values, begins = chunk.shingle_sets(shingle)
                part = batch.select(names).slice(chunk.first, begins.size - 1)
                packed = [values[low:high].tobytes() for low, high in zip(begins, begins[1:], strict=False)]
                yield part.append_column("elements", pa.array(packed, pa.binary()))

    return elements


@cache
def _least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each round, the fewest equal MinHash values that keep a pair.

    With a uniform prior, ``m`` of ``n`` equal values leave the similarity a
    Beta(m + 1, n - m + 1) distribution; it exceeds the threshold with the
    probability that a binomial of n + 1 trials is at most m.
    """
    least = []
    for n in range(ROUND_HASHES, ROUNDS * ROUND_HASHES + 1, ROUND_HASHES):
        total, m = (1 - threshold) ** (n + 1), 0
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def _similar_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``left[i], right[i]`` of set numbers whose similarity reaches the threshold."""
    sizes = np.array([s.size for s in sets])
    joined = np.concatenate(sets)
    begins = np.cumsum(sizes) - sizes
    hashes = _minhashes(joined, begins, ROUNDS * ROUND_HASHES, 2)
    equal = np.zeros(left.size, dtype=np.int32)
    for number, least in enumerate(_least_matches(threshold, tolerance)):
        part = hashes[:, number * ROUND_HASHES : (number + 1) * ROUND_HASHES]
        equal += (part[left] == part[right]).sum(axis=1)
        keep = equal >= least
        left, right, equal = left[keep], right[keep], equal[keep]
    # Exact sizes of the intersections: mark one set's elements, count the marks in its partners.
    vocabulary, codes = np.unique(joined, return_inverse=True)
    marks, marked = np.zeros(vocabulary.size, dtype=bool), -1
    common = np.zeros(left.size, dtype=np.int64)
    for pair, (one, other) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        if one != marked:
            marks[:] = False
            marks[codes[begins[one] : begins[one] + sizes[one]]] = True
            marked = one
        common[pair] = np.count_nonzero(marks[codes[begins[other] : begins[other] + sizes[other]]])
    keep = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[keep], right[keep]


def _compare(threshold: float, tolerance: float):
    """For each class with links in a unit: the smallest class it reaches there, and its linked documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["component", "low_block", "high_block"]):
            nodes, rows = np.unique(group["node"].to_numpy(), return_index=True)
            sets = [np.frombuffer(group["elements"][r].as_buffer(), np.uint64) for r in rows.tolist()]
            copies, blocks = group["copies"].to_numpy()[rows], group["block"].to_numpy()[rows]
            left, right = np.triu_indices(nodes.size, 1)
            if group["low_block"][0] != group["high_block"][0]:
                apart = blocks[left] != blocks[right]
                left, right = left[apart], right[apart]
            left, right = _similar_pairs(sets, left, right, threshold, tolerance)
            links = np.bincount(left, copies[right], nodes.size) + np.bincount(right, copies[left], nodes.size)
            lowest, before = np.arange(nodes.size), None
            while before is None or (lowest != before).any():
                before = lowest.copy()
                np.minimum.at(lowest, right, lowest[left])
                np.minimum.at(lowest, left, lowest[right])
            some = links > 0
            yield pa.record_batch(
                {"a": nodes[some], "b": nodes[lowest[some]], "links": links[some].astype(np.int64)}
            )

    return compare


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
