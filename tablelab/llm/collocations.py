"""Phrases of two and three words that occur together more often than their parts suggest.

Counting goes in rounds: words, then pairs of frequent words, then frequent
pairs with the word after them.  In each of the last two rounds the most
frequent left and right sides are ranked, and the ranks span a square of
counters.  Each task cuts the square into tiles.  A tile with many occurrences
is counted by direct address in a dense array; all others, and sides without
a rank, are sorted and counted as coordinates.  Spark adds up the tasks' counts.

Words are 64-bit hashes of their text and language until the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.bitmaps import hash_bitmap, may_hold
from tablelab.llm.staging import written
from tablelab.llm.words import chunks
from tablelab.operators.windows import top_k_per_group
from tablelab.sources.tables import read_table

# Marks and line ends that part pieces, and with blanks and tabs, words.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = PIECE_ENDS.copy()
GAPS[[0x09, 0x20]] = True

RANKED = 1 << 15
TILE = 1 << 10
DENSE_SHARE = 1 / 16
HELD_OCCURRENCES = 1 << 20
RANGE_BITS = 4
SLOT_BITS = 20
TURN = 23


def collocations(
    docs: DataFrame,
    least: int = 10,
    first: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``first`` best phrases of each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words
    at blanks and tabs; A to Z are folded.  A phrase is two or three words of
    one piece that occur ``a >= least`` times, overlaps included.  Cut in two parts
    that occur ``l`` and ``r`` times, it scores ``10^6 * a^2 / (l * r)``, rounded down;
    of a phrase's cuts the lowest score counts, at equal ones the first.  A pair is
    left out if a phrase that holds it occurs at least half as often.  ``n`` is the
    number of words in the language.  Ties go by ``a``, descending, then by the phrase.

    A null language reads ``und``, a null text is empty.  Repeated rows count
    each time; other columns play no part.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    docs = docs.select(lang, F.col(text_col).cast("string").alias("text"))
    counted = docs.mapInArrow(_count_words, "id long, lang string, word string, times long")
    words = written(_frequent(counted, ["id", "lang", "word"], least), "words")
    # Rows without a word hold the number of all words in a language.
    totals = words.where("word is null").select("lang", F.col("a").alias("n"))
    words = words.where("word is not null")

    ranks = _ranks(words)
    counted = docs.mapInArrow(_counter(docs, ranks, ranks, words), "left long, right long, times long")
    found = _frequent(counted, ["left", "right"], least).withColumn("id", _joined(F.col("left"), F.col("right")))
    one = words.select(F.col("id").alias("left"), "lang", F.col("word").alias("word1"), F.col("a").alias("a1"))
    two = words.select(F.col("id").alias("right"), F.col("word").alias("word2"), F.col("a").alias("a2"))
    pairs = written(found.join(one, "left").join(two, "right"), "pairs")

    counted = docs.mapInArrow(_counter(docs, _ranks(pairs), ranks, words, pairs), "left long, right long, times long")
    found = _frequent(counted, ["left", "right"], least)
    front = pairs.select(
        F.col("id").alias("left"), F.col("right").alias("middle"), "lang", "word1", "word2", "a1", F.col("a").alias("front")
    )
    back = pairs.select(F.col("id").alias("rest"), F.col("word2").alias("word3"), F.col("a2").alias("a3"), F.col("a").alias("back"))
    triples = found.join(front, "left").withColumn("rest", _joined(F.col("middle"), F.col("right"))).join(back, "rest")
    triples = written(triples, "triples")

    holders = triples.select("a", F.explode(F.array("left", "rest")).alias("id")).groupBy("id").agg(F.max("a").alias("longer"))
    lone = pairs.join(holders, "id", "left").where(F.col("longer").isNull() | (F.col("longer") * 2 < F.col("a")))
    phrases = lone.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", _cut("a1", "a2").alias("cut"))
    cuts = [_cut("a1", "back"), _cut("front", "a3")]
    lowest = F.when(cuts[1].score < cuts[0].score, cuts[1]).otherwise(cuts[0])
    phrases = phrases.unionByName(
        triples.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", lowest.alias("cut"))
    )
    phrases = phrases.select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First among a part of each language's phrases, so that no task sorts them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))).alias("part")
    heads = top_k_per_group(phrases.select("*", part), ["lang", "part"], order, first).drop("part", "rank")
    best = top_k_per_group(heads, ["lang"], order, first)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent(counted: DataFrame, keys: list[str], least: int) -> DataFrame:
    return counted.groupBy(*keys).agg(F.sum("times").alias("a")).where(F.col("a") >= least)


def _cut(left: str, right: str) -> Column:
    """``l``, ``r`` and the score of a cut, by whole numbers of up to 38 digits."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", left, right))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    return F.struct(F.col(left).alias("l"), F.col(right).alias("r"), score.alias("score"))


def _joined(left, right):
    """The id of a phrase from those of its first words and its last: for columns, and for numpy arrays."""
    if isinstance(left, Column):
        return F.shiftleft(left, TURN).bitwiseOR(F.shiftrightunsigned(left, 64 - TURN)).bitwiseXOR(right)
    return ((left << np.uint64(TURN)) | (left >> np.uint64(64 - TURN))) ^ right


def _language_ids(langs: pa.Array) -> np.ndarray:
    """A 64-bit number for the language of each row."""
    coded = langs.dictionary_encode()
    ids = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
    return np.array(ids, dtype=np.uint64)[coded.indices.to_numpy()]


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Chunks of a batch with the ids of their words."""
    langs = _language_ids(batch["lang"])
    for chunk in chunks(pc.ascii_lower(batch["text"]), GAPS):
        yield chunk, chunk.words ^ langs[chunk.first + chunk.rows]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch with their numbers, and the sum for each language."""
    for batch in batches:
        ids, times, texts, rows = [], [], [], []
        for chunk, own in _words(batch):
            found, first, n = np.unique(own, return_index=True, return_counts=True)
            ids.append(found)
            times.append(n)
            texts.append(_texts(chunk, first))
            rows.append(chunk.first + chunk.rows[first])
        if not ids:
            continue
        found, first, which = np.unique(np.concatenate(ids), return_index=True, return_inverse=True)
        times = np.bincount(which, np.concatenate(times), found.size).astype(np.int64)
        langs = batch["lang"].take(pa.array(np.concatenate(rows)[first]))
        words = pa.concat_arrays(texts).take(pa.array(first))
        yield pa.record_batch([found.view(np.int64), langs, words, times], names=["id", "lang", "word", "times"])
        sums = pa.table({"lang": langs, "times": times}).group_by("lang").aggregate([("times", "sum")])
        none = pa.nulls(len(sums))
        columns = [none.cast(pa.int64()), sums["lang"].combine_chunks(), none.cast(pa.string()), sums["times_sum"].combine_chunks()]
        yield pa.record_batch(columns, names=["id", "lang", "word", "times"])


def _texts(chunk, words: np.ndarray) -> pa.Array:
    """The text of some words of a chunk."""
    starts, lengths = chunk.starts[words], chunk.ends[words] - chunk.starts[words]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    data = chunk.data[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.string(), words.size, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


class Ranks:
    """The most frequent ids by direct address; two that share a slot leave it to the more frequent one."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.shift = np.append(ids, np.uint64(0)), np.uint64(64 - SLOT_BITS)
        self.slots = np.full(1 << SLOT_BITS, ids.size, dtype=np.int32)
        self.slots[ids[::-1] >> self.shift] = np.arange(ids.size, dtype=np.int32)[::-1]

    def of(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id from 0, or -1."""
        found = self.slots[ids >> self.shift]
        return np.where((self.ids[found] == ids) & (found < self.ids.size - 1), found, -1)


def _ranks(counted: DataFrame) -> Ranks:
    top = counted.select("id", "a").orderBy(F.desc("a"), "id").limit(RANKED).collect()
    return Ranks(np.array([r["id"] for r in top], dtype=np.int64).view(np.uint64))


def _counter(docs: DataFrame, lefts: Ranks, rights: Ranks, words: DataFrame, pairs: DataFrame | None = None):
    """Count the pairs of frequent words in texts or, given ``pairs``, the words after frequent pairs."""
    tile, most = TILE, HELD_OCCURRENCES
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((lefts, rights, hash_bitmap(words, "id"), None if pairs is None else hash_bitmap(pairs, "id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lefts, rights, known_words, known_pairs = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for chunk, ids in _words(batch):
                marks = np.concatenate([[0], np.cumsum(PIECE_ENDS[chunk.data])])[chunk.starts]
                known = may_hold(known_words, ids)
                joined = (marks[1:] == marks[:-1]) & (chunk.rows[1:] == chunk.rows[:-1]) & known[1:] & known[:-1]
                if known_pairs is None:
                    at = np.flatnonzero(joined)
                    held.append((ids[at], ids[at + 1]))
                else:
                    phrases = _joined(ids[:-1], ids[1:])
                    joined &= may_hold(known_pairs, phrases)
                    at = np.flatnonzero(joined[1:] & joined[:-1])
                    held.append((phrases[at], ids[at + 2]))
                size += at.size
                if size >= most:
                    yield from _tile_counts(held, lefts, rights, tile)
                    size = 0
        if held:
            yield from _tile_counts(held, lefts, rights, tile)

    return count


def _tile_counts(held: list[tuple[np.ndarray, np.ndarray]], lefts: Ranks, rights: Ranks, width: int) -> Iterator[pa.RecordBatch]:
    """How often each left and right side occur together, by tiles of ``width`` ranks to either side.

    Empties ``held``.  Counts leave tile by tile, and those of the rest by ranges of
    their hashes, so that neither this task nor the reader of its rows holds them all.
    """
    left, right = (np.concatenate([h[side] for h in held]) for side in (0, 1))
    held.clear()
    rows, columns = lefts.of(left), rights.of(right)
    side = max(lefts.ids.size, rights.ids.size) // width + 1
    tiles = np.where((rows >= 0) & (columns >= 0), rows // width * side + columns // width, side * side)
    sizes = np.bincount(tiles, minlength=side * side + 1)
    sizes[-1] = 0  # without a rank
    dense = sizes >= width * width * DENSE_SHARE
    for tile in np.flatnonzero(dense).tolist():
        own = np.flatnonzero(tiles == tile)
        counts = np.bincount(rows[own] % width * width + columns[own] % width, minlength=width * width)
        cells = np.flatnonzero(counts)
        low, across = divmod(tile, side)
        yield _counts(lefts.ids[low * width + cells // width], rights.ids[across * width + cells % width], counts[cells])
    rest = ~dense[tiles]
    del rows, columns, tiles
    left, right = left[rest], right[rest]
    phrases = _joined(left, right)
    ranges = (phrases >> np.uint64(64 - RANGE_BITS)).astype(np.uint8)
    for number in range(1 << RANGE_BITS):
        own = np.flatnonzero(ranges == number)
        _, first, counts = np.unique(phrases[own], return_index=True, return_counts=True)
        yield _counts(left[own[first]], right[own[first]], counts)


def _counts(left: np.ndarray, right: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([column.view(np.int64) for column in (left, right, times)], names=["left", "right", "times"])


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
