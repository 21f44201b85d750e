"""Documents that match the words of each query best.

One pass over the documents counts those of their terms that some query holds.
From these counts, each task groups its documents by the query's terms that
they hold: every term sets its bit in the masks of its documents.  A mask
bounds the score of its whole group, so groups are scored from the highest
bound down until no other can reach the best ones found.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only the
letters A to Z are folded.  They are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.staging import written
from tablelab.llm.words import MARKS, chunks
from tablelab.operators.windows import top_k_per_group
from tablelab.sources.tables import read_table

# Queries are searched in blocks with about this many terms.
BLOCK_TERMS = 1 << 20
# Counts of terms that a task searches at once, and bytes of masks.
HELD_COUNTS = 1 << 22
MASK_BYTES = 1 << 24
FOUND = "item int, doc_id long, score long"


@dataclass
class Query:
    """The terms of a query as numbers in ascending order, and how often it holds each."""

    name: object
    terms: np.ndarray
    repeats: np.ndarray


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each row of ``items``, best first.

    With ``N`` documents that hold any term and ``L`` terms in them, a term
    that ``df`` of them hold weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``.
    A document of ``n`` terms has the length ``m = 75 + 25nN div L``, and
    scores ``w * (10^9 tf div (1000 tf + 12m))`` for each term of the item, repeats
    included, that it holds ``tf`` times.  All but ``w`` is whole.  Only scores above 0
    count, and equal ones go by ascending ``doc_id``.

    A null or empty text holds no terms: as a document it is left out of ``N``,
    as an item it finds nothing.  Rows with equal ids are searched, or searched
    for, each on its own.  Other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    name = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    blocks = []
    for hashes, queries in _query_blocks(items.toLocalIterator()):
        named = spark.createDataFrame([(i, query.name) for i, query in enumerate(queries)], f"item int, {name}")
        best = top_k_per_group(_search(docs, hashes, queries, k), ["item"], [F.desc("score"), F.asc("doc_id")], k)
        blocks.append(best.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))
    if not blocks:
        return spark.createDataFrame([], name + ", rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, blocks)


def _query_blocks(items: Iterator) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """The hashes of the terms of some queries in ascending order, and the queries."""
    held: list[tuple[object, Counter]] = []
    size = 0
    for row in items:
        terms: Counter = Counter()
        for chunk in _terms(pa.array([row["text"]], pa.string())):
            terms.update(chunk.words.tolist())
        held.append((row["item_id"], terms))
        size += len(terms)
        if size >= BLOCK_TERMS:
            yield _numbered(held)
            held, size = [], 0
    if held:
        yield _numbered(held)


def _numbered(held: list[tuple[object, Counter]]) -> tuple[np.ndarray, list[Query]]:
    hashes = np.array(sorted({h for _, terms in held for h in terms}), dtype=np.uint64)
    queries = []
    for name, terms in held:
        own = sorted(terms)
        numbers = np.searchsorted(hashes, np.array(own, dtype=np.uint64))
        queries.append(Query(name, numbers, np.array([terms[h] for h in own], dtype=np.int64)))
    return hashes, queries


def _terms(texts: pa.Array):
    return chunks(pc.ascii_lower(texts), MARKS)


def _search(docs: DataFrame, hashes: np.ndarray, queries: list[Query], k: int) -> DataFrame:
    """``item, doc_id, score``: among others, the ``k`` best documents of each query."""
    sc = docs.sparkSession.sparkContext
    asked = sc.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _terms(batch["text"]):
                yield _counts(chunk, batch["doc_id"], asked.value)

    counts = written(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    total, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(hashes.size, dtype=np.int64)
    for term, df in holders.toLocalIterator():  # at most one row for each term of the queries
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    search = sc.broadcast((queries, weights))
    most, mask_bytes = HELD_COUNTS, MASK_BYTES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(*search.value, k, mask_bytes)
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= most:
                best.add(pa.Table.from_batches(held), total, length)
                held, size = [], 0
        if held:
            best.add(pa.Table.from_batches(held), total, length)
        yield best.found()

    return counts.where(F.size("terms") > 0).mapInArrow(find, FOUND)


def _counts(chunk, names: pa.Array, asked: np.ndarray) -> pa.RecordBatch:
    """The rows of a chunk that hold terms, with the number of each asked term and how often they hold it."""
    lengths = np.diff(chunk.bounds)
    rows = np.flatnonzero(lengths)
    numbers = np.searchsorted(asked, chunk.words)
    known = np.flatnonzero(asked[np.minimum(numbers, asked.size - 1)] == chunk.words) if asked.size else []
    pairs, times = np.unique(chunk.rows[known] * max(1, asked.size) + numbers[known], return_counts=True)
    bounds = np.append(np.searchsorted(pairs, rows * asked.size), pairs.size).astype(np.int32)
    lists = [pa.ListArray.from_arrays(bounds, v.astype(np.int32)) for v in (pairs % max(1, asked.size), times)]
    own = names.slice(chunk.first, lengths.size).take(pa.array(rows))
    return pa.record_batch([own, lengths[rows], *lists], names=["doc_id", "n", "terms", "times"])


class BestDocuments:
    """The ``k`` best documents of each query among all that were added."""

    def __init__(self, queries: list[Query], weights: np.ndarray, k: int, mask_bytes: int = MASK_BYTES):
        self.k, self.mask_bytes = k, mask_bytes
        self.queries = []
        for query in queries:
            # A term that all documents hold adds nothing.
            counts = weights[query.terms] > 0
            self.queries.append((query.terms[counts], (weights[query.terms] * query.repeats)[counts]))
        self.best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in queries]

    def add(self, counts: pa.Table, total: int, length: int) -> None:
        """Search more documents; ``total`` and ``length`` describe all documents of the search."""
        counts = counts.combine_chunks().to_batches()[0]
        names = counts["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        m = 75 + 25 * counts["n"].to_numpy() * total // length
        sizes = pc.list_value_length(counts["terms"]).to_numpy()
        rows = np.repeat(np.arange(names.size), sizes)
        terms, times = counts["terms"].flatten().to_numpy(), counts["times"].flatten().to_numpy().astype(np.int64)
        # What a document gains from a term, but for the term's weight; by term, then document.
        gains = 1_000_000_000 * times // (1000 * times + 12 * m[rows])
        order = np.argsort(terms, kind="stable")
        terms, rows, gains = terms[order], rows[order], gains[order]
        for i, (own, weights) in enumerate(self.queries):
            lows, highs = np.searchsorted(terms, own), np.searchsorted(terms, own, "right")
            held = np.flatnonzero(highs > lows)
            lists = [(rows[lows[t] : highs[t]], gains[lows[t] : highs[t]] * weights[t]) for t in held.tolist()]
            if lists:
                self._search(i, names, lists)

    def _search(self, i: int, names: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``lists`` has the documents of each term in ascending order, and what the term adds to their scores."""
        width = -(-len(lists) // 8)
        step = max(1, self.mask_bytes // width)
        most = np.array([gains.max() for _, gains in lists])
        for low in range(0, names.size, step):
            masks = np.zeros((min(step, names.size - low), width), dtype=np.uint8)
            for t, (docs, _) in enumerate(lists):
                own = docs[np.searchsorted(docs, low) : np.searchsorted(docs, low + step)]
                masks[own - low, t >> 3] |= np.uint8(128 >> (t & 7))
            keys = masks.view(np.dtype((np.void, width)))[:, 0]
            groups, group_of = np.unique(keys, return_inverse=True)
            bits = np.unpackbits(groups.view(np.uint8).reshape(groups.size, width), axis=1, count=len(lists))
            bounds = bits @ most
            # Documents from the highest bound of their group down.
            order = np.argsort(-bounds[group_of], kind="stable")
            order = order[: np.count_nonzero(bounds[group_of] > 0)]
            at, size = 0, 2 * self.k
            while at < order.size and bounds[group_of[order[at]]] >= self._least(i):
                docs = np.sort(order[at : at + size]) + low
                self._keep(i, names[docs], _scores(docs, lists))
                at, size = at + size, 2 * size

    def _least(self, i: int) -> int:
        """The score that a document needs for a place among the best."""
        scores = self.best[i][1]
        return int(scores[-1]) if scores.size == self.k else 1

    def _keep(self, i: int, names: np.ndarray, scores: np.ndarray) -> None:
        names, scores = np.concatenate([self.best[i][0], names]), np.concatenate([self.best[i][1], scores])
        first = np.lexsort((names, -scores))[: self.k]
        self.best[i] = names[first], scores[first]

    def found(self) -> pa.RecordBatch:
        items = np.repeat(np.arange(len(self.best), dtype=np.int32), [names.size for names, _ in self.best])
        names, scores = (np.concatenate([b[c] for b in self.best] or [np.empty(0, np.int64)]) for c in (0, 1))
        unnamed = pa.array(names, mask=names == np.iinfo(np.int64).min)
        return pa.record_batch([pa.array(items), unnamed, pa.array(scores)], names=["item", "doc_id", "score"])


def _scores(docs: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Whole scores of some documents, in ascending order."""
    scores = np.zeros(docs.size, dtype=np.int64)
    for held, gains in lists:
        at = np.minimum(np.searchsorted(held, docs), held.size - 1)
        scores += np.where(held[at] == docs, gains[at], 0)
    return scores


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
