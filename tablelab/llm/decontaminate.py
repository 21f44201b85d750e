"""Find documents that hold passages of benchmark items, also with words replaced.

A spaced seed is a fixed mask over neighbouring words: some positions count,
the others are ignored.  Two passages that differ only at ignored positions
have equal seed hashes, so a replaced word hides a match from some masks but
rarely from all of them.  Seeds of benchmark and documents are joined by
hash, and each hit is extended word by word to both sides, where a few more
differing words are tolerated.  Hits of a long passage extend into each other
and are chained to one.

Only document seeds that may be in the benchmark reach the join: a bitmap of
the benchmark's seeds is sent to all tasks first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm.bitmaps import hash_bitmap, may_hold
from tablelab.llm.staging import written
from tablelab.llm.words import MARKS, Chunk, chunks, mixed
from tablelab.sources.tables import read_table

# 1: the word counts, 0: it is ignored.
MASKS = ("11101101011", "11011001111", "1111111")
# Words to each side that a hit is compared with.
REACH = 40


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 20,
    min_share: float = 0.8,
) -> DataFrame:
    """``id, item_id, matched, start, length`` of each document and benchmark item that overlap.

    Two texts overlap where they share a passage with ``min_words`` equal words;
    of a shorter item ``min_share`` of its words is enough.  A passage begins
    with a seed hit, which extends to both sides.  The extension scores 1 for an
    equal word and -2 for a different one and ends at its best score; hits whose
    extensions meet are one passage, however long.  ``matched`` is the largest
    number of equal words in a passage, ``start`` its first word in the document
    and ``length`` its words there.

    Case, in any script, and ASCII punctuation are ignored.  Null and empty texts, and items of
    fewer words than the shortest mask, overlap nothing.  Rows with a null id
    are left out.  Repeated rows give one result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), _one_case(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), _one_case(item_text_col).alias("text"))
    fields = "seed long, id long, at int, total int, around binary"
    item_seeds = items.where("id is not null").mapInArrow(_seeds_of(None), fields)
    wanted = spark.sparkContext.broadcast(hash_bitmap(item_seeds, "seed", bits_each=1024))
    # Written, so that no task runs two Python steps, and their memory, at once.
    hits = written(docs.where("id is not null").mapInArrow(_seeds_of(wanted), fields), "seed-hits")
    pairs = hits.join(
        item_seeds.select(
            "seed",
            F.col("id").alias("item_id"),
            F.col("at").alias("item_at"),
            F.col("total").alias("item_total"),
            F.col("around").alias("item_around"),
        ).distinct(),
        "seed",
    )
    enough = F.least(F.lit(min_words), F.ceil(F.col("item_total") * F.lit(min_share)))
    passages = _passages(pairs.mapInArrow(_extend, RUNS)).where(F.col("matched") >= enough)
    best = F.max(F.struct("matched", (-F.col("start")).alias("back"), "length"))
    return (
        passages.groupBy("id", "item_id")
        .agg(best.alias("best"))
        .select("id", "item_id", "best.matched", (-F.col("best.back")).alias("start"), "best.length")
    )


def _passages(runs: DataFrame) -> DataFrame:
    """Chain the runs of equal words of overlapping extensions on one alignment of a document and an item."""
    line = ["id", "item_id", "item_total", "shift"]
    earlier = Window.partitionBy(*line).orderBy("start", "end", "run_start")
    runs = runs.distinct().withColumn("met", F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    apart = F.when(F.col("start") <= F.col("met"), 0).otherwise(1)
    runs = runs.withColumn("passage", F.sum(apart).over(earlier))
    within = Window.partitionBy(*line, "passage").orderBy("run_start", "run_end").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("counted", F.coalesce(F.max("run_end").over(within), F.lit(0)))
    new = F.greatest(F.lit(0), F.col("run_end") - F.greatest("run_start", "counted"))
    return runs.groupBy(*line, "passage").agg(
        F.sum(new).cast("int").alias("matched"),
        F.min("start").alias("start"),
        (F.max("end") - F.min("start")).alias("length"),
    )


def _one_case(text_col: str) -> Column:
    """The text in capitals.  This writes ß as SS, but leaves its own capital, which is therefore replaced."""
    return F.upper(F.replace(F.col(text_col).cast("string"), F.lit("ẞ"), F.lit("SS")))


def _seeds(chunk: Chunk, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the mask at each position where it lies in one row, and these positions."""
    count = chunk.words.size - len(mask) + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.full(count, number, dtype=np.uint64)
    for offset, used in enumerate(mask):
        if used == "1":
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += chunk.words[offset : offset + count]
    at = np.flatnonzero(chunk.rows[:count] == chunk.rows[len(mask) - 1 :])
    return mixed(total)[at], at


def _seeds_of(wanted):
    """Seeds with ``REACH`` 32-bit word hashes before and after their first word; 0 stands beyond the text.

    With ``wanted``, only seeds whose bit is set there.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for chunk in chunks(batch["text"], MARKS):
                totals = np.diff(chunk.bounds)
                for number, mask in enumerate(MASKS):
                    hashes, at = _seeds(chunk, mask, number)
                    if wanted is not None:
                        keep = may_hold(wanted.value, hashes)
                        hashes, at = hashes[keep], at[keep]
                    rows = chunk.rows[at]
                    near = at[:, None] + np.arange(-REACH, REACH)
                    inside = (near >= chunk.bounds[rows][:, None]) & (near < chunk.bounds[rows + 1][:, None])
                    around = np.where(inside, chunk.words[np.where(inside, near, 0)].astype("<u4") | np.uint32(1), 0)
                    yield pa.record_batch(
                        {
                            "seed": hashes.view(np.int64),
                            "id": ids[chunk.first + rows].astype(np.int64),
                            "at": pa.array(at - chunk.bounds[rows], pa.int32()),
                            "total": pa.array(totals[rows], pa.int32()),
                            "around": pa.array([a.tobytes() for a in around.astype("<u4")], pa.binary()),
                        }
                    )

    return seeds


def _stretch(equal: np.ndarray) -> np.ndarray:
    """Length of the best-scoring start of each row."""
    scores = np.cumsum(np.where(equal, 1, -2), axis=1)
    return np.where(scores.max(axis=1) > 0, scores.argmax(axis=1) + 1, 0)


# Of each hit: its extension, and each run of equal words in it, as places in the document.
RUNS = "id long, item_id long, item_total int, shift int, start int, end int, run_start int, run_end int"


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        own, item = (
            np.frombuffer(b"".join(batch[c].to_pylist()), "<u4").reshape(-1, 2 * REACH) for c in ("around", "item_around")
        )
        equal = (own == item) & (own != 0)
        before, after = _stretch(equal[:, REACH - 1 :: -1])[:, None], _stretch(equal[:, REACH:])[:, None]
        places = np.arange(-REACH, REACH)
        equal &= (places >= -before) & (places < after)
        edges = np.diff(equal, axis=1, prepend=False, append=False)
        # Edges alternate: a run begins, then ends.
        rows, turns = np.nonzero(edges)
        rows, begins, ends = rows[::2], turns[::2] - REACH, turns[1::2] - REACH
        at = batch["at"].to_numpy()
        places = (at - batch["item_at"].to_numpy(), at - before[:, 0], at + after[:, 0])
        taken = batch.select(["id", "item_id", "item_total"]).take(pa.array(rows))
        numbers = [*(p[rows] for p in places), at[rows] + begins, at[rows] + ends]
        names = [field.split()[0] for field in RUNS.split(", ")]
        yield pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(n, pa.int32()) for n in numbers)], names=names)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ``documents`` and ``benchmark`` items that share a passage."""
    overlaps = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return overlaps.withColumnRenamed("id", "doc_id")
