"""Clean a document corpus and pack it for training, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's rows as Parquet to the shared checkpoint folder and reads
them again for the next, so a stage never computes an earlier one twice.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.decontaminate import benchmark_overlaps
from tablelab.llm.encoding import tokenizer_description
from tablelab.llm.language import UNKNOWN, fit_languages, has_letter, held_out, identify_language
from tablelab.llm.near_duplicates import first_of_each_class
from tablelab.llm.packing import pack_documents
from tablelab.llm.secrets import labelled_samples, redact_secrets, transition_weights
from tablelab.llm.staging import keyed, written
from tablelab.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a recognisable language, which is filled in where ``lang`` is null.

    Those without any letter go, null and empty texts among them.  Where no
    label names a language, all documents with a letter stay as they are.
    """
    network = fit_languages(docs.where(~held_out() & (F.col("lang") != UNKNOWN)))
    if network is None:
        return docs.where(has_letter())
    # The whole row in one column, since its own columns may have the names of the result's.
    rows = docs.where(has_letter()).select(F.struct("*").alias("row"), "text")
    found = identify_language(rows, network)
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], F.col("lang_pred"))
    return found.select(*[value.alias(c) for c, value in columns.items()])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are near duplicates of each other, the one with the smallest id."""
    return first_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    # By a key of each row, since ids can be null or repeated.
    rows = keyed(docs, "documents")
    overlaps = benchmark_overlaps(rows.select("key", "row.text"), read_table(spark, data_dir, "benchmark"), "key")
    leaked = overlaps.select(F.col("id").alias("key")).distinct()
    return rows.join(leaked, "key", "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    return redact_secrets(docs, transition_weights(labelled_samples(spark)))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return pack_documents(docs, tokenizer_description(None, "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
