"""Projections, derived columns, threshold filters and ordering.

Filters stay native predicates, so Catalyst pushes them into the Parquet
scan; sorts with a limit run as a per-partition top-n plus one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order (names may hold spaces or symbols)."""
    return df.select(*[col_of(c) for c in cols])


def label_and_features(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """The target renamed to ``label``, followed by the feature columns."""
    return df.select(col_of(label).alias("label"), *[col_of(c) for c in cols])


def with_ratio(df: DataFrame, name: str, num: str, den: str) -> DataFrame:
    """Append ``num / den`` as a double; null for a zero or null denominator."""
    return df.withColumn(name, F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")))


def rows_below(df: DataFrame, c: str, limit: float) -> DataFrame:
    """Rows with ``c < limit`` (strict; nulls excluded)."""
    return df.where(col_of(c) < F.lit(limit))


def rows_above(df: DataFrame, c: str, limit: float) -> DataFrame:
    """Rows with ``c > limit`` (strict; nulls excluded)."""
    return df.where(col_of(c) > F.lit(limit))


def prediction_pairs(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(prediction, label) as doubles."""
    return df.select(col_of(prediction).cast("double").alias("prediction"), col_of(label).cast("double").alias("label"))


def top_rows(df: DataFrame, c: str, k: int, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``c``, ties ordered by ``tiebreak``."""
    order = [F.desc(col_of(c))] + [col_of(t) if isinstance(t, str) else t for t in tiebreak]
    return df.orderBy(*order).limit(int(k))


def sort_desc(df: DataFrame, c: str) -> DataFrame:
    """Order by ``c`` descending, nulls last."""
    return df.orderBy(col_of(c).desc_nulls_last())
