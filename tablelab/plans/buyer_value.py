"""How well the buyer segments separate, and which buyers bring most of the spend."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.dedupe import one_per_key
from tablelab.operators.features import assemble
from tablelab.operators.models import clusters_by_fit, persisted
from tablelab.operators.windows import running_aggregates
from tablelab.plans.buyers import BUYER_FEATURES, SPEND, centres_by_k, clean_buyers
from tablelab.sources.tables import read_table


def segment_silhouette(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = tuple(range(2, 9)), seed: int = 1, parallelism: int = 4
) -> DataFrame:
    """For each number of clusters, the mean silhouette of the buyer segments, to choose it.

    The clusters are those whose cost ``kmeans_cost_by_k`` gives.  See :func:`silhouettes`.
    """
    data = assemble(clean_buyers(read_table(spark, data_dir, "buyer_spend")), BUYER_FEATURES)
    with persisted(data) as cached:
        fits = centres_by_k(cached, ks, seed, parallelism) if not cached.isEmpty() else [(int(k), []) for k in ks]
        return silhouettes(cached, BUYER_FEATURES, fits)


def silhouettes(rows: DataFrame, features: Sequence[str], fits: Sequence[tuple[int, Sequence]]) -> DataFrame:
    """``k, clusters, silhouette`` for each (k, centres), with squared Euclidean distances.

    A row's silhouette is ``(b - a) / max(a, b)``: ``a`` is its mean distance
    to the others of its cluster, ``b`` to the rows of the nearest other one.
    It is 0 for a row alone in its cluster.  With fewer than two clusters there
    is none.

    The mean distance to all rows of a cluster is the distance to their mean
    plus their own mean distance to it.  One scan for all clusters and one for
    all silhouettes therefore give exact means over all pairs, and only a few
    numbers for each cluster reach the driver.
    """
    fits = [(k, np.array([list(map(float, c)) for c in centres])) for k, centres in fits]
    judged = [i for i, (_, centres) in enumerate(fits) if len(centres)]
    found: dict[int, list[Row]] = {i: [] for i in range(len(fits))}
    if judged:
        for r in clusters_by_fit(rows, features, [fits[i][1] for i in judged]).collect():
            found[judged[r["fit"]]].append(r)
    several = [i for i in judged if len(found[i]) > 1]
    scores = dict(zip(several, _mean_scores(rows, features, [(fits[i][1], found[i]) for i in several]))) if several else {}
    table = [(k, len(found[i]), scores.get(i)) for i, (k, _) in enumerate(fits)]
    return rows.sparkSession.createDataFrame(table, "k int, clusters int, silhouette double")


def _mean_scores(rows: DataFrame, features: Sequence[str], fits: Sequence[tuple[np.ndarray, list[Row]]]) -> list[float]:
    """The mean silhouette for each (centres, clusters with rows)."""
    known = []
    for centres, clusters in fits:
        # Without rows a cluster is infinitely far away.
        means, spread, n = centres.copy(), np.full(len(centres), np.inf), np.zeros(len(centres))
        for r in clusters:
            i = r["cluster"]
            n[i], means[i] = r["n"], [r[f"sum_{c}"] / r["n"] for c in features]
            spread[i] = max(0.0, r["distance"] / r["n"] - ((means[i] - centres[i]) ** 2).sum())
        known.append((centres, means, spread, n))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(known))
        for batch in batches:
            columns = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for fit, (centres, means, spread, n) in enumerate(known):
                own = ((columns - centres[:, :, None]) ** 2).sum(axis=1).argmin(axis=0), np.arange(batch.num_rows)
                away = ((columns - means[:, :, None]) ** 2).sum(axis=1) + spread[:, None]
                others = n[own[0]] - 1
                a = away[own] * (others + 1) / np.maximum(others, 1)
                away[own] = np.inf
                b = away.min(axis=0)
                scored = (others > 0) & (a != b)
                sums[fit] += ((b - a)[scored] / np.maximum(a, b)[scored]).sum()
        yield pa.record_batch([pa.array(np.arange(len(sums), dtype="int32")), pa.array(sums)], names=["fit", "score"])

    parts = rows.select(*[F.col(c).cast("double") for c in features]).mapInArrow(add_up, "fit int, score double")
    totals = dict(parts.groupBy("fit").agg(F.sum("score")).collect())
    return [float(totals[fit] / n.sum()) for fit, (_, _, _, n) in enumerate(known)]


def buyer_value_classes(spark: SparkSession, data_dir: str, shares: tuple[int, int] = (80, 95)) -> DataFrame:
    """Buyers by total spend, in classes A, B and C by the percentage of all spend that larger buyers bring.

    A buyer is in A while those before it bring less than ``shares[0]`` percent,
    then in B below ``shares[1]``, else in C.  Ties go by ``buyer_id``.  Unless
    the total is above zero there are no shares, and all are in C.
    """
    buyers = read_table(spark, data_dir, "buyer_spend").select("buyer_id", *SPEND).dropna(subset=list(SPEND))
    spend = reduce(Column.__add__, [F.col(c).cast("long") for c in SPEND])
    buyers = one_per_key(buyers, ["buyer_id"]).select("buyer_id", spend.alias("spend"))
    total = F.lit(buyers.agg(F.sum("spend")).first()[0]).cast("long")
    ranked = running_aggregates(
        buyers, [], [F.desc("spend"), F.asc("buyer_id")], sums={"rank": F.lit(1), "running": F.col("spend")}
    )
    # Whole numbers, so that a buyer on a border always falls on the same side.
    before = (F.col("running") - F.col("spend")) * 100
    label = F.when((total > 0) & (before < total * shares[0]), "A").when((total > 0) & (before < total * shares[1]), "B")
    share = F.when(total > 0, F.col("running") / total)
    return ranked.select("buyer_id", "spend", "rank", share.alias("running_share"), label.otherwise("C").alias("class"))


# DuckDB query stating the expected result.
BUYER_VALUE_CLASSES_SQL = """
WITH buyers AS (
  SELECT DISTINCT buyer_id, fresh + milk + grocery + frozen + detergents_paper + delicassen AS spend FROM buyer_spend),
sums AS (
  SELECT *, row_number() OVER w AS rank, sum(spend) OVER w AS running, sum(spend) OVER () AS total
  FROM buyers WHERE spend IS NOT NULL WINDOW w AS (ORDER BY spend DESC, buyer_id))
SELECT buyer_id, spend, rank, CASE WHEN total > 0 THEN running / total END AS running_share,
       CASE WHEN total > 0 AND 100 * (running - spend) < 80 * total THEN 'A'
            WHEN total > 0 AND 100 * (running - spend) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM sums
"""
