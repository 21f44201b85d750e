"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

A tree keeps the vectors' hashes, long strings of bits in which each bit is
the side of a random hyperplane, as one sorted array.  Vectors that share the
first ``x`` bits with a query are one range of it.  A search goes down each
tree to the query's longest matches and then up in all trees at once, one bit
at a time, until the ranges hold enough candidates; these are scored exactly.

The rows are cut into blocks with a forest each, and every query visits every
block.  A block and its forest fit one task whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

BLOCK_ROWS = 8192
HASH_BITS = 32
SEED = 7


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    trees: int = 64,
    share: float = 0.45,
    spare: int = 100,
) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best rows found for each query row.

    ``is_query`` picks the queries among the rows of ``vectors``; all rows with
    another id are candidates.  ``score`` is the inner product in double
    precision; equal scores are ranked by id.

    In each block, a search goes up until its ranges, counted over all
    ``trees``, hold ``share`` as many entries as the block has rows, and ``spare``
    more for each of the ``k`` neighbours.  Vectors in clear clusters need far
    less than vectors that are nearly as far from their neighbours as from all
    others, for which the defaults are meant.

    Vectors that are null, empty, all zero or hold a null or non-finite number,
    and rows with a null id, take no part.  Only vectors of equal length are
    compared.  Rows that repeat an id are candidates each; as a query, an id
    counts once.
    """
    kept = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_query.alias("asks"),
    ).where(
        F.col("id").isNotNull()
        & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    kept = kept.withColumn("size", F.size("vector"))
    blocks = max(1, -(-kept.count() // BLOCK_ROWS))
    rows = kept.select("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("role"), "id", "vector")
    asked = kept.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(
        F.size("vector").alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.lit(1).alias("role"),
        "id",
        "vector",
    )
    found = (
        rows.unionByName(asked)
        .repartition(blocks, "size", "block")
        .sortWithinPartitions("size", "block", "role", "id")
        .mapInArrow(_search(k, trees, share, spare * k), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class _Forest:
    """One block's vectors and their sorted hashes in every tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self.ids, self.vectors, self.trees = ids, vectors, trees
        rng = np.random.default_rng(SEED)
        self.planes = rng.normal(size=(vectors.shape[1] + 1, trees * HASH_BITS))
        # One more number gives all rows the same length, so the smallest angle has the largest inner product.
        norms = np.linalg.norm(vectors, axis=1)
        rest = np.sqrt(np.maximum(0, 1 - (norms / norms.max()) ** 2))
        hashes = self._hashes(np.column_stack([vectors / norms.max(), rest]))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def _hashes(self, points: np.ndarray) -> np.ndarray:
        bits = (points @ self.planes > 0).reshape(len(points), self.trees, HASH_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.uint64).T

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """Numbers of the rows to score for each query."""
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros((2, self.trees, len(queries)), dtype=np.int64)
        going = np.arange(len(queries))
        # No use in prefixes so long that even all trees together could not hold enough.
        longest = min(HASH_BITS, max(0, int(np.log2(len(self.ids) * self.trees / wanted))) + 8)
        for length in range(longest, -1, -1):
            size = np.uint64(1 << (HASH_BITS - length))
            starts = hashes[:, going] // size * size
            for tree in range(self.trees):
                low[tree, going] = np.searchsorted(self.sorted[tree], starts[tree])
                high[tree, going] = np.searchsorted(self.sorted[tree], starts[tree] + size)
            going = going[(high - low)[:, going].sum(axis=0) < wanted]
            if not going.size:
                break
        chosen = np.zeros(len(self.ids), dtype=bool)
        for query in range(len(queries)):
            chosen[:] = False
            for tree in range(self.trees):
                chosen[self.order[tree, low[tree, query] : high[tree, query]]] = True
            yield np.flatnonzero(chosen)


def _search(k: int, trees: int, share: float, spare: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, block, held = None, None, []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("size", "block", "role")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low == high:
                    continue
                size, number, role = keys[:, low].tolist()
                ids = batch["id"].to_numpy()[low:high]
                vectors = _matrix(batch["vector"].slice(low, high - low))
                if (size, number) != block:
                    forest, block, held = None, (size, number), []
                if role == 0:
                    held.append((ids, vectors))
                    continue
                if not held:
                    continue
                if forest is None:
                    forest = _Forest(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), trees)
                yield _best(forest, ids, vectors, k, share * len(forest.ids) + spare)

    return search


def _best(forest: _Forest, ids: np.ndarray, queries: np.ndarray, k: int, wanted: float) -> pa.RecordBatch:
    """The ``k`` best candidates of one block for each query."""
    asked, found, scores = [], [], []
    for query, vector, rows in zip(ids, queries, forest.candidates(queries, wanted), strict=True):
        rows = rows[forest.ids[rows] != query]
        own = forest.vectors[rows] @ vector
        if rows.size > k:
            enough = own >= np.partition(own, rows.size - k)[rows.size - k]
            rows, own = rows[enough], own[enough]
        order = np.lexsort((forest.ids[rows], -own))[:k]
        asked.append(np.full(order.size, query))
        found.append(forest.ids[rows[order]])
        scores.append(own[order])
    return pa.record_batch(
        {"query_id": np.concatenate(asked), "id": np.concatenate(found), "score": np.concatenate(scores)}
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose id is divisible by 20."""
    found = nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
