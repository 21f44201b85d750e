"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.sources.store import scratch_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under ``spark.checkpoint.dir`` and read back.

    Several later steps read the written rows instead of computing them
    again, and a lost executor costs a re-read.  The result stays lazy over
    these files, so they are left to the retention rule of that folder.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, name: str) -> DataFrame:
    """``row, key``: the rows of ``df`` as structs, each with a number that no other row has.

    They are written together, since numbers computed again could fall to other rows.
    """
    return written(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), name)
