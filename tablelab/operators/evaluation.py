"""Evaluation of scored rows: accuracy, error rate, confusion matrix, clustering cost.

They take any table of (label, prediction), so a fixed rule can stand in for
a model.  Each is one aggregation; the confusion matrix first counts cells
(at most classes x classes rows) and only then builds the zero-filled grid
from that tiny result, so no join or pair generation touches the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction", n_name: str = "scored") -> DataFrame:
    """One row: the number of scored rows and the share whose prediction equals the label."""
    hit = (col_of(prediction) == col_of(label)).cast("double")
    return df.agg(F.count(F.lit(1)).alias(n_name), F.avg(hit).alias("accuracy"))


def error_rate(df: DataFrame, label: str = "label", prediction: str = "prediction", n_name: str = "scored") -> DataFrame:
    """One row: scored rows and ``1 - accuracy``; null when nothing was scored."""
    acc = accuracy(df, label, prediction, n_name)
    return acc.select(n_name, (F.lit(1.0) - F.col("accuracy")).alias("error"))


def confusion_matrix(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence | None = None,
) -> DataFrame:
    """Counts per (label, prediction) over every pair of classes, zero-filled.

    Classes are the union of labels and predictions seen (plus ``classes`` if
    given), so a class only predicted or only actual is kept and the cells sum
    to the number of rows.
    """
    cells = df.groupBy(col_of(label).alias("label"), col_of(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    seen = F.array_union(F.collect_set("label"), F.collect_set("prediction"))
    if classes:
        ltype = cells.schema["label"].dataType
        seen = F.array_union(seen, F.array(*[F.lit(c).cast(ltype) for c in classes]))
    grid = cells.agg(
        F.array_sort(seen).alias("_classes"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("label", "prediction"), "n"))).alias("_cells"),
    )
    pairs = grid.select(F.explode("_classes").alias("label"), "_classes", "_cells").select(
        "label", F.explode("_classes").alias("prediction"), "_cells"
    )
    n = F.coalesce(F.col("_cells")[F.struct("label", "prediction")], F.lit(0)).cast("long")
    return pairs.select("label", "prediction", n.alias("n"))


def matrix_accuracy(cells: DataFrame, n_name: str = "test_rows") -> DataFrame:
    """One row from a confusion matrix (label, prediction, n): the rows counted
    and the share on the diagonal (null for an empty matrix)."""
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)))
    total = F.sum("n")
    return cells.agg(total.cast("long").alias(n_name), F.try_divide(hits.cast("double"), total.cast("double")).alias("accuracy"))


def squared_distance(x: Sequence[Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of a row's features to one centre."""
    terms = [(xi.cast("double") - F.lit(float(ci))) * (xi.cast("double") - F.lit(float(ci))) for xi, ci in zip(x, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def clustering_cost(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row: rows scored and the sum of each row's smallest squared distance
    to any centre.  The centres are literals in the expression, so the cost is
    one scan with a single global sum."""
    x = [col_of(c) for c in features]
    nearest = F.least(*[squared_distance(x, c) for c in centres]) if len(centres) > 1 else squared_distance(x, centres[0])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nearest).cast("double").alias("cost"))
