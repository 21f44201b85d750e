"""Keeping one row per key.

All three operators are one hash-partitioned aggregation.  Map-side partial
aggregation collapses copies before the shuffle, so a key repeated many times
costs one row per map task rather than one row per copy, and no group is ever
sorted or buffered whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of


def _keep_by(df: DataFrame, keys: Sequence[str], order_col: str, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c != order_col]
    order = col_of(order_col)
    # Rows whose order value is null lose to any row that has one.
    known = order.isNotNull() if latest else order.isNull()
    # Ordering on (order_col, rest...) breaks ties on the whole row, so the
    # pick is deterministic even when the promise "ties are copies" fails.
    packed = F.struct(
        known.alias("_k"), order.alias("_o"), *[col_of(c).alias(c) for c in rest]
    )
    pick = F.max(packed) if latest else F.min(packed)
    keep = df.groupBy(*[col_of(k) for k in keys]).agg(pick.alias("_row"))
    out = [col_of(k) for k in keys]
    out += [F.col("_row._o").alias(order_col)] + [F.col(f"_row.`{c}`").alias(c) for c in rest]
    return keep.select(*out).select(*[col_of(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (latest publication)."""
    return _keep_by(df, keys, order_col, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (first arrival)."""
    return _keep_by(df, keys, order_col, latest=False)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing a key are copies of each other."""
    return df.dropDuplicates(list(keys))
