"""Models that decide whom to call next, and the choice of the campaign tree's depth."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.scalar import folded_key
from tablelab.operators.features import keyed_split_column, split_key
from tablelab.operators.models import checkpointed, decision_tree, fit_pipeline, logistic, persisted
from tablelab.operators.windows import running_aggregates
from tablelab.plans.campaign import CALL_FEATURES, clean_calls, usable_calls
from tablelab.sources.store import scratch_folder
from tablelab.sources.tables import read_table

# What is known before a call; its duration is not.
NUMBERS = ("age", "balance", "day", "campaign", "pdays", "previous")
TEXTS = ("job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome")

# Weight of the squared coefficients in the loss, beside the mean log-loss.
PENALTY = 0.0005


def known_before_call(calls: DataFrame) -> DataFrame:
    """Clean calls with the label ``yes`` (0 or 1) and their features; a missing text reads 'unknown'."""
    texts = {c: F.coalesce(folded_key(c), F.lit("unknown")) for c in TEXTS}
    label = (F.col("y") == "yes").cast("double").alias("yes")
    return clean_calls(calls).withColumns(texts).select("contact_id", "client_ref", label, *NUMBERS, *TEXTS)


class SubscriptionModel:
    """The chance that a call wins a subscription, by a penalised logistic regression.

    A missing number counts as the mean of the fitted calls.  Numbers are
    divided by their deviation there; each text value has its own 0/1
    feature, and one that the fit has not seen has none.
    """

    def __init__(self, calls: DataFrame, penalty: float = PENALTY):
        rows = F.count(F.lit(1))
        spread = {c: F.sqrt(F.var_samp(c) * F.try_divide(F.count(c) - 1, rows - 1)) for c in NUMBERS}
        stats = calls.agg(
            *[F.avg(c).alias(f"{c}_mean") for c in NUMBERS], *[s.alias(f"{c}_spread") for c, s in spread.items()]
        ).first()
        self.means = {c: float(stats[f"{c}_mean"] or 0) for c in NUMBERS}
        self.spreads = {c: float(stats[f"{c}_spread"] or 0) for c in NUMBERS}
        codes, flags = [f"{c}_code" for c in TEXTS], [f"{c}_flags" for c in TEXTS]
        stages = [
            StringIndexer(inputCols=list(TEXTS), outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
            # Spark halves the squares.  The penalty applies to the features as they are here.
            logistic(label="yes", regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-9, family="binomial"),
        ]
        self.fitted: PipelineModel = fit_pipeline(self._scaled(calls), stages)

    def _scaled(self, calls: DataFrame) -> DataFrame:
        def scaled(c: str) -> Column:
            if not self.spreads[c]:
                return F.lit(0.0)
            return F.coalesce(F.col(c).cast("double"), F.lit(self.means[c])) / F.lit(self.spreads[c])

        return calls.withColumns({c: scaled(c) for c in NUMBERS})

    def probabilities(self, calls: DataFrame) -> DataFrame:
        """``contact_id, client_ref, yes, probability`` for each call."""
        scored = self.fitted.transform(self._scaled(calls))
        return scored.select("contact_id", "client_ref", "yes", vector_to_array("probability")[1].alias("probability"))


def rank_clients_to_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients without a subscription, ranked by their chance to subscribe at a call like their last one.

    Ranks run from 1 without gaps; ties go by ``client_ref``.  They come from
    ranges of about equal size, so no task sorts all clients.
    """
    calls = checkpointed(known_before_call(read_table(spark, data_dir, "campaign_calls")))
    if calls.isEmpty():
        return spark.createDataFrame([], "client_ref long, probability double, rank long")
    model = SubscriptionModel(calls)
    last = F.max_by(F.struct("contact_id", "yes", *NUMBERS, *TEXTS), "contact_id").alias("last")
    clients = calls.groupBy("client_ref").agg(F.max("yes").alias("subscribed"), last)
    open_clients = clients.where("subscribed = 0").select("client_ref", "last.*")
    scored = model.probabilities(open_clients).select("client_ref", "probability")
    return running_aggregates(scored, [], [F.desc("probability"), F.asc("client_ref")], sums={"rank": F.lit(1)})


def call_ranking_gains(spark: SparkSession, data_dir: str, seed: int = 12345, groups: int = 10) -> DataFrame:
    """Held-out calls in ``groups`` equal parts by predicted chance, with the subscriptions that each part wins.

    All calls of a client are on one side of the 70/30 split.  ``gain`` is the
    share of subscriptions won when calling this and all likelier parts.
    """
    names = "tenth int, calls long, subscriptions long, expected double, gain double"
    calls = checkpointed(known_before_call(read_table(spark, data_dir, "campaign_calls")))
    part = keyed_split_column(split_key(calls, "client_ref"), seed)
    train, test = calls.where(part == "train"), calls.where(part == "test")
    total = test.count()
    if not total or train.isEmpty():
        return spark.createDataFrame([], names)
    scored = SubscriptionModel(train).probabilities(test)
    ranked = running_aggregates(scored, [], [F.desc("probability"), F.asc("contact_id")], sums={"rank": F.lit(1)})
    # The first ``total % groups`` parts hold one call more.
    size, longer = divmod(total, groups)
    place = F.col("rank") - 1
    in_longer = F.floor(place / (size + 1))
    tenth = in_longer if not size else F.when(
        place < longer * (size + 1), in_longer
    ).otherwise(longer + F.floor((place - longer * (size + 1)) / size))
    parts = ranked.groupBy((tenth + 1).cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("yes").cast("long").alias("subscriptions"), F.sum("probability").alias("expected")
    )
    won, rows = 0, []
    found = parts.orderBy("tenth").collect()  # one row for each part
    wins = sum(r["subscriptions"] for r in found)
    for r in found:
        won += r["subscriptions"]
        rows.append((*r, won / wins if wins else None))
    return spark.createDataFrame(rows, names)


def tune_campaign_tree(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    depths: Sequence[int] = (2, 3, 5, 7, 10),
    folds: int = 3,
    seed: int = 12345,
    parallelism: int = 4,
) -> DataFrame:
    """Accuracy of the campaign tree at each depth by cross-validation; the best depth's final tree is saved.

    Every usable call is predicted once per depth, by a tree fitted to all
    folds but its own.  A call's fold follows from its id and ``seed``.  The
    final tree is fitted to all usable calls and saved as a pipeline at
    ``model_path``, by default a new folder under the session's checkpoint
    folder.  Without usable calls there is no tree, and no depth is chosen.
    """
    calls = usable_calls(read_table(spark, data_dir, "campaign_calls"))
    names = [str(i) for i in range(int(folds))]
    fold = keyed_split_column(split_key(calls, "contact_id"), seed, [1] * len(names), names)
    calls = calls.select("contact_id", "label", *CALL_FEATURES, fold.alias("fold"))
    features = VectorAssembler(inputCols=list(CALL_FEATURES), outputCol="features")

    with persisted(calls) as cached:
        sizes = {r["fold"]: r["count"] for r in cached.groupBy("fold").count().collect()}

        def right_ones(task: tuple[int, str]) -> int:
            depth, own = task
            if len(sizes) < 2:
                return 0
            model = fit_pipeline(cached.where(F.col("fold") != own), [features, decision_tree(seed=seed, maxDepth=depth)])
            return model.transform(cached.where(F.col("fold") == own)).where("prediction = label").count()

        tasks = [(int(depth), own) for depth in depths for own in sizes]
        with ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
            right = dict(zip(tasks, pool.map(right_ones, tasks)))
        total = sum(sizes.values())
        hits = {int(depth): sum(right[int(depth), own] for own in sizes) for depth in depths}
        best = max(sorted(hits), key=lambda depth: hits[depth]) if total else None
        if total:
            final = fit_pipeline(cached, [features, decision_tree(seed=seed, maxDepth=best)])
            final.write().save(model_path or scratch_folder(spark, "campaign-tree"))
    rows = [(depth, total, n / total if total else None, depth == best) for depth, n in hits.items()]
    return spark.createDataFrame(rows, "depth int, calls long, accuracy double, chosen boolean")
