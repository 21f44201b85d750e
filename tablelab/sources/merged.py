"""Keyed tables with one row per key, which change in whole versions.

A merge writes anew only the partitions that its rows touch, in a folder of its
own.  It then publishes the list of all current partition folders under the
next version number, in one step.  Readers follow the latest list, so a merge
that stops before that step changes nothing, and running it again is harmless.
One merge at a time may run on a table.  Folders that no list names any more
are left to the retention rule of the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.dedupe import latest_per_key
from tablelab.sources.store import hadoop_path, path_exists, staged

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def merge_rows(
    table_path: str, rows: DataFrame, types: Mapping[str, str], partition: Column, keys: Sequence[str], order_col: str
) -> None:
    """Merge ``rows`` into the table; the row with the latest ``order_col`` stays for each key.

    ``types`` names the table's columns; those that ``rows`` lacks are null.
    ``partition`` is a short text made of key columns, so that all rows of a key
    share it.  A stored row stays when a new one is no later.
    """
    spark = rows.sparkSession
    own = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()]
    with staged(spark, rows.select(*own), "merge") as new:
        touched = [r[0] or NO_VALUE for r in new.select(partition).distinct().collect()]
        if not touched:
            return
        number, folders = _latest_version(spark, table_path)
        old = [folders[value] for value in touched if value in folders]
        merged = new.unionByName(_read(spark, types, old)) if old else new
        merged = latest_per_key(merged, list(keys), order_col).withColumn("part", partition)
        written = f"{table_path.rstrip('/')}/rows/{number + 1:08}-{uuid.uuid4().hex}"
        merged.repartitionByRange("part", *keys).write.partitionBy("part").parquet(written)
    folders |= {value: f"{written}/part={value}" for value in touched}
    _publish(spark, table_path, number + 1, folders)


def read_merged(spark: SparkSession, table_path: str, types: Mapping[str, str]) -> DataFrame:
    """The latest version of a table; without any, a table without rows."""
    return _read(spark, types, list(_latest_version(spark, table_path)[1].values()))


def _read(spark: SparkSession, types: Mapping[str, str], folders: list[str]) -> DataFrame:
    schema = ", ".join(f"`{name}` {t}" for name, t in types.items())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest_version(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """The latest version's number, 0 for none, and the folder of each partition."""
    versions = f"{table_path.rstrip('/')}/versions"
    if not path_exists(spark, versions):
        return 0, {}
    folder, fs = hadoop_path(spark, versions)
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    latest = max((n for n in names if n.isdigit()), default=None)
    if latest is None:
        return 0, {}
    return int(latest), json.loads(spark.read.text(f"{versions}/{latest}", wholetext=True).first()[0])


def _publish(spark: SparkSession, table_path: str, number: int, folders: dict[str, str]) -> None:
    """Write the list beside its place, then move it there."""
    versions = f"{table_path.rstrip('/')}/versions"
    draft, fs = hadoop_path(spark, f"{versions}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(folders).encode()))
    stream.close()
    place, _ = hadoop_path(spark, f"{versions}/{number:08}")
    if fs.exists(place) or not fs.rename(draft, place):
        raise RuntimeError(f"another merge published version {number} of {table_path} first")
