"""Keyed tables that grow by batches in Parquet, and working folders on shared storage.

Storing a batch only adds files to the table, each row marked with its batch.
A reader keeps, for each key, the row with the latest (or earliest) order
value over all batches.  That rule does not depend on the order of batches or
on repeats, so the table reads the same however its rows arrived, and a batch
that stopped halfway is simply stored again.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.dedupe import earliest_per_key, latest_per_key


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), on shared storage.

    A session on one machine that has none gets a new temporary folder.  On a
    cluster the setting is required, since executors do not share local folders.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("this job needs spark.checkpoint.dir to name a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelab-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str = "stage"):
    """Write ``df`` once to a new folder under the checkpoint folder and yield it
    read back: later steps reuse the written rows instead of recomputing the
    lineage, and a lost executor costs a re-read, not a recomputation.  The
    folder, made here, is removed when the block ends."""
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's FileSystem (any supported URI)."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging) through Hadoop's FileSystem."""
    hpath, fs = hadoop_path(spark, path)
    fs.delete(hpath, True)


def store_batches(table_path: str, rows: DataFrame, batch: Column, partition_col: str, keys: Sequence[str]) -> None:
    """Add ``rows``, each marked with its ``batch``, to the table at ``table_path``.

    One job stores any number of batches.  Rows are range-partitioned by
    partition and key, so a task writes few files and a large partition
    spreads over several tasks.
    """
    ordered = rows.withColumn("batch", batch.cast("string")).repartitionByRange(partition_col, *keys)
    ordered.write.mode("append").partitionBy(partition_col).parquet(table_path)


def read_current(
    spark: SparkSession,
    table_path: str,
    types: Mapping[str, str],
    keys: Sequence[str],
    order_col: str,
    keep: str = "latest",
) -> DataFrame:
    """The columns of ``types`` over all batches, one row per key: the one with the
    latest (or earliest) ``order_col``.  A table with no batch yet has no rows."""
    schema = ", ".join(f"`{name}` {t}" for name, t in types.items())
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    pick = latest_per_key if keep == "latest" else earliest_per_key
    return pick(spark.read.schema(schema).parquet(table_path).select(*types), list(keys), order_col)
