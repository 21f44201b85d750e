"""Bank marketing campaign calls: cleaning, per-job collections, balances, splits and rules.

*Clean calls* keep one row per ``contact_id`` (repeated rows are copies),
trim and lower-case ``y`` and ``month``, and leave out calls whose ``y`` is
not yes or no or whose ``day`` is outside 1-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.collections import list_unique, map_of, map_put
from tablelab.functions.collections import map_key_list as sorted_map_keys
from tablelab.functions.scalar import folded_key, parity
from tablelab.operators.aggregates import weighted_sum
from tablelab.operators.dedupe import one_per_key
from tablelab.operators.evaluation import accuracy, confusion_matrix, error_rate
from tablelab.operators.features import keyed_split_column, label_indexer, split_key
from tablelab.operators.windows import balanced_groups
from tablelab.sources.tables import read_table

# Numeric call features of the campaign models, in model order.
CALL_FEATURES = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")

# Call attributes packed into one record by the field-pick job, in order.
CALL_RECORD = ("age", "job", "marital", "education", "credit_default", "balance", "housing", "loan", "contact")

# Labels a clean call may carry.
ANSWERS = ("yes", "no")


def unique_calls(calls: DataFrame) -> DataFrame:
    """One row per contact_id."""
    return one_per_key(calls, ["contact_id"])


def clean_calls(calls: DataFrame) -> DataFrame:
    """Unique calls with ``y``/``month`` normalised and invalid answers or days left out.

    Copies of a call are identical, so the row filters run before the
    de-duplication: the day range reaches the Parquet scan and rejected rows
    never enter the shuffle.
    """
    c = calls.withColumn("y", folded_key("y")).withColumn("month", folded_key("month"))
    return unique_calls(c.where(F.col("day").between(1, 31) & F.col("y").isin(*ANSWERS)))


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_calls(read_table(spark, data_dir, "campaign_calls"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_calls(read_table(spark, data_dir, "campaign_calls"))


def struct_field_pick(spark: SparkSession, data_dir: str, position: int = 7) -> DataFrame:
    """Pack age..contact into one record and take field ``position`` (from one) as text."""
    if not 1 <= position <= len(CALL_RECORD):
        raise ValueError(f"position must lie in 1..{len(CALL_RECORD)}")
    calls = _unique(spark, data_dir)
    record = calls.select("contact_id", F.struct(*CALL_RECORD).alias("record"))
    picked = F.col("record").getField(CALL_RECORD[position - 1]).cast("string")
    return record.select("contact_id", picked.alias("picked"))


def parity_of_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call's balance labelled 'even' or 'odd' (null for null)."""
    calls = _unique(spark, data_dir)
    return calls.select("contact_id", "balance", parity("balance").alias("parity"))


def distinct_campaign_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the distinct numbers of campaign contacts, ascending.

    ``collect_set`` builds partial sets before the shuffle; a set is bounded
    by the distinct contact counts, not by the number of calls.
    """
    calls = _unique(spark, data_dir)
    sets = calls.groupBy("job").agg(F.collect_set("campaign").alias("_s"))
    return sets.select("job", list_unique("_s").alias("values"))


def marital_count_map_of(calls: DataFrame) -> DataFrame:
    """Per job, a map from marital status to its number of calls.

    Counting per (job, marital) first means the map is built from one row per
    status, so its size is bounded by the number of statuses.
    """
    cells = calls.groupBy("job", "marital").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("marital").isNotNull(), F.struct(F.col("marital").alias("key"), F.col("n").alias("value")))
    maps = cells.groupBy("job").agg(F.collect_list(entry).alias("_e"))
    return maps.select("job", map_of("_e").alias("counts"))


def marital_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job (null jobs together), a map from marital status to its number of calls."""
    return marital_count_map_of(_unique(spark, data_dir))


def map_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the marital statuses of its count map in ascending byte order."""
    maps = marital_count_map(spark, data_dir)
    return maps.select("job", sorted_map_keys("counts").alias("keys"))


def map_put_entry(spark: SparkSession, data_dir: str, key: str = "widowed", value: int = 0) -> DataFrame:
    """Per job, the count map with ``key`` set to ``value`` (added or replaced)."""
    maps = marital_count_map(spark, data_dir)
    return maps.select("job", map_put("counts", key, value, "bigint").alias("counts"))


def lucky_weighted_sum(spark: SparkSession, data_dir: str, special: int = 7, weight: int = 2) -> DataFrame:
    """Per job, the sum of campaign contacts where each ``special`` counts ``weight`` times."""
    return weighted_sum(_unique(spark, data_dir), ["job"], "campaign", special, weight, name="total")


def balanced_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, whether the balances of its calls (by contact_id) split into a
    non-empty prefix and a rest of equal sums."""
    calls = _unique(spark, data_dir).where(F.col("balance").isNotNull())
    out = balanced_groups(calls, ["client_ref"], "contact_id", "balance")
    return out.select("client_ref", F.col("n").alias("calls"), "balanced")


def keyed_split(spark: SparkSession, data_dir: str, seed: int = 12345, weights=(0.7, 0.3)) -> DataFrame:
    """Each clean call's part, 'train' or 'test', from a hash of (seed, contact_id)."""
    calls = _clean(spark, data_dir)
    return calls.select("contact_id", keyed_split_column(split_key(calls, "contact_id"), seed, weights).alias("part"))


def one_hot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month index by call count (ties alphabetical) and its indicator vector with
    the last category dropped, per clean call."""
    from pyspark.ml.feature import OneHotEncoder

    from tablelab.operators.features import to_array

    calls = _clean(spark, data_dir).select("contact_id", "month")
    indexed = label_indexer("month", "month_index").fit(calls).transform(calls)
    encoded = OneHotEncoder(inputCols=["month_index"], outputCols=["_vec"], dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("contact_id", "month", "month_index", to_array("_vec").alias("month_vector"))


def rule_scored(calls: DataFrame, duration_limit: int = 500) -> DataFrame:
    """Clean calls with a known duration, labelled by ``y`` and predicted 'yes'
    when the call lasted longer than ``duration_limit`` seconds."""
    scored = calls.where(F.col("duration").isNotNull())
    pred = F.when(F.col("duration") > F.lit(int(duration_limit)), F.lit("yes")).otherwise(F.lit("no"))
    return scored.select(F.col("y").alias("label"), pred.alias("prediction"))


def rule_accuracy(spark: SparkSession, data_dir: str, duration_limit: int = 500) -> DataFrame:
    """Scored calls and the share where the duration rule matches the answer."""
    return accuracy(rule_scored(_clean(spark, data_dir), duration_limit))


def rule_error_rate(spark: SparkSession, data_dir: str, duration_limit: int = 500) -> DataFrame:
    """Scored calls and one minus the duration rule's accuracy."""
    return error_rate(rule_scored(_clean(spark, data_dir), duration_limit))


def rule_confusion_matrix(spark: SparkSession, data_dir: str, duration_limit: int = 500) -> DataFrame:
    """Scored calls per (answer, rule prediction), zero-filled over the classes seen."""
    return confusion_matrix(rule_scored(_clean(spark, data_dir), duration_limit))


def campaign_yes_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls, subscriptions and subscription rate per month."""
    calls = _clean(spark, data_dir)
    out = calls.groupBy("month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("y") == "yes").cast("long").alias("yes_calls"),
    )
    return out.withColumn("rate", F.try_divide(F.col("yes_calls").cast("double"), F.col("calls").cast("double")))


# DuckDB queries stating the expected results.
UNIQUE_CALLS_SQL = """
WITH uc AS (SELECT DISTINCT ON (contact_id) * FROM campaign_calls),
cc AS (
  SELECT * REPLACE (lower(trim(y)) AS y, lower(trim(month)) AS month) FROM uc
  WHERE lower(trim(y)) IN ('yes', 'no') AND day BETWEEN 1 AND 31)
"""

STRUCT_FIELD_PICK_SQL = UNIQUE_CALLS_SQL + "SELECT contact_id, housing AS picked FROM uc"

PARITY_OF_BALANCE_SQL = UNIQUE_CALLS_SQL + """
SELECT contact_id, balance,
       CASE WHEN balance % 2 = 0 THEN 'even' WHEN balance IS NOT NULL THEN 'odd' END AS parity
FROM uc
"""

DISTINCT_CAMPAIGN_VALUES_SQL = UNIQUE_CALLS_SQL + """
SELECT job, list_sort(list(DISTINCT campaign)) AS "values" FROM uc GROUP BY job
"""

MARITAL_COUNT_MAP_SQL = UNIQUE_CALLS_SQL + """
SELECT job, map_from_entries(list({'k': marital, 'v': n}) FILTER (WHERE marital IS NOT NULL)) AS counts
FROM (SELECT job, marital, count(*) AS n FROM uc GROUP BY ALL) t GROUP BY job
"""

MAP_KEY_LIST_SQL = UNIQUE_CALLS_SQL + """
SELECT job, list_sort(list(DISTINCT marital) FILTER (WHERE marital IS NOT NULL)) AS keys FROM uc GROUP BY job
"""

MAP_PUT_ENTRY_SQL = UNIQUE_CALLS_SQL + """
SELECT job, map_from_entries(
         coalesce(list({'k': marital, 'v': n}) FILTER (WHERE marital IS NOT NULL AND marital <> 'widowed'), [])
         || [{'k': 'widowed', 'v': 0::BIGINT}]) AS counts
FROM (SELECT job, marital, count(*) AS n FROM uc GROUP BY ALL) t GROUP BY job
"""

LUCKY_WEIGHTED_SUM_SQL = UNIQUE_CALLS_SQL + """
SELECT job, CAST(sum(CASE WHEN campaign = 7 THEN campaign * 2 ELSE campaign END) AS BIGINT) AS total
FROM uc GROUP BY job
"""

BALANCED_CLIENTS_SQL = UNIQUE_CALLS_SQL + """
SELECT client_ref, count(*) AS calls, bool_or(2 * prefix = total) AS balanced FROM (
  SELECT client_ref,
         sum(CAST(balance AS BIGINT)) OVER (PARTITION BY client_ref ORDER BY contact_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prefix,
         sum(CAST(balance AS BIGINT)) OVER (PARTITION BY client_ref) AS total
  FROM uc WHERE balance IS NOT NULL) t
GROUP BY client_ref
"""

RULE_ACCURACY_SQL = UNIQUE_CALLS_SQL + """
SELECT count(*) AS scored,
       avg(CASE WHEN (CASE WHEN duration > 500 THEN 'yes' ELSE 'no' END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM cc WHERE duration IS NOT NULL
"""

RULE_ERROR_RATE_SQL = UNIQUE_CALLS_SQL + """
SELECT count(*) AS scored,
       1.0 - avg(CASE WHEN (CASE WHEN duration > 500 THEN 'yes' ELSE 'no' END) = y THEN 1.0 ELSE 0.0 END) AS error
FROM cc WHERE duration IS NOT NULL
"""

RULE_CONFUSION_MATRIX_SQL = UNIQUE_CALLS_SQL + """,
s AS (SELECT y AS label, CASE WHEN duration > 500 THEN 'yes' ELSE 'no' END AS prediction
      FROM cc WHERE duration IS NOT NULL),
k AS (SELECT label AS c FROM s UNION SELECT prediction FROM s)
SELECT a.c AS label, b.c AS prediction,
       (SELECT count(*) FROM s WHERE s.label = a.c AND s.prediction = b.c) AS n
FROM k a, k b
"""

CAMPAIGN_YES_RATE_BY_MONTH_SQL = UNIQUE_CALLS_SQL + """
SELECT month, count(*) AS calls, count(*) FILTER (WHERE y = 'yes') AS yes_calls,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS rate
FROM cc GROUP BY month
"""


# Models over the seven numeric call features.  Each job fits on the training
# part of a keyed split, so the parts never depend on partitioning.

def usable_calls(calls: DataFrame) -> DataFrame:
    """Clean calls with every model feature present, labelled 0/1 by ``y``
    frequency (the more frequent answer is 0) over all clean calls."""
    from tablelab.operators.models import checkpointed

    clean = checkpointed(clean_calls(calls))
    indexer = label_indexer("y", "label").fit(clean)
    ok = F.lit(True)
    for c in CALL_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return indexer.transform(clean.where(ok))


def split_calls(calls: DataFrame, seed: int, weights=(0.7, 0.3)) -> tuple[DataFrame, DataFrame]:
    """(training, test) calls from a hash of (seed, contact_id)."""
    parts = calls.withColumn("_part", keyed_split_column(split_key(calls, "contact_id"), seed, weights))
    return (
        parts.where(F.col("_part") == "train").drop("_part"),
        parts.where(F.col("_part") == "test").drop("_part"),
    )


def _call_model(kind: str, seed: int):
    from tablelab.operators.models import decision_tree, logistic, perceptron

    if kind == "logistic":
        return logistic()
    if kind == "tree":
        return decision_tree(seed=seed)
    if kind == "network":
        return perceptron([len(CALL_FEATURES), 5, 5, 2], seed=1234)
    raise ValueError(f"unknown model kind {kind!r}")


def fit_call_model(train: DataFrame, kind: str, seed: int = 12345, scale: bool = False):
    """Fit assembly and one classifier on training calls; features are unscaled
    unless ``scale`` adds a standard-deviation scaler (fitted on training calls)."""
    from pyspark.ml.feature import StandardScaler

    from tablelab.operators.features import assembler
    from tablelab.operators.models import fit_pipeline

    if not scale:
        return fit_pipeline(train, [assembler(CALL_FEATURES), _call_model(kind, seed)])
    model = _call_model(kind, seed).setFeaturesCol("scaled")
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withStd=True, withMean=False)
    return fit_pipeline(train, [assembler(CALL_FEATURES), scaler, model])


def campaign_scored_from(calls: DataFrame, kind: str, seed: int, scale: bool = False) -> tuple[DataFrame, object]:
    """Fit one model kind on the training part of ``calls`` (raw call rows) and
    score the test part; returns (scored test calls, fitted pipeline)."""
    usable = usable_calls(calls)
    train, test = split_calls(usable, seed)
    model = fit_call_model(train, kind, seed, scale)
    return model.transform(test), model


def campaign_scored(
    spark: SparkSession, data_dir: str, kind: str, seed: int, scale: bool = False
) -> tuple[DataFrame, object]:
    """:func:`campaign_scored_from` over the stored call table."""
    return campaign_scored_from(read_table(spark, data_dir, "campaign_calls"), kind, seed, scale)


def campaign_logistic_from_files(spark: SparkSession, path: str, seed: int = 12345) -> DataFrame:
    """The logistic confusion matrix over semicolon-delimited call files with a
    header and inferred types."""
    from tablelab.sources.text import read_delimited

    scored, _ = campaign_scored_from(read_delimited(spark, path), "logistic", seed)
    return confusion_matrix(scored, classes=[0.0, 1.0])


def campaign_logistic_accuracy(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """One row: held-out calls and accuracy of the campaign logistic regression."""
    from tablelab.operators.evaluation import matrix_accuracy

    return matrix_accuracy(campaign_logistic(spark, data_dir, seed), "test_calls")


def campaign_logistic(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Held-out confusion matrix of logistic regression on campaign calls."""
    scored, _ = campaign_scored(spark, data_dir, "logistic", seed)
    return confusion_matrix(scored, classes=[0.0, 1.0])


def campaign_tree_model(spark: SparkSession, data_dir: str, seed: int = 12345):
    """Scored test calls and the fitted depth-five tree pipeline."""
    return campaign_scored(spark, data_dir, "tree", seed)


def campaign_tree(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Per test call: contact_id, label and the tree's prediction."""
    scored, _ = campaign_tree_model(spark, data_dir, seed)
    return scored.select("contact_id", "label", "prediction")


def tree_rules(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """The fitted campaign tree's rules as (line, depth, rule), features named."""
    from tablelab.operators.models import tree_rules as rules_of

    _, model = campaign_tree_model(spark, data_dir, seed)
    return rules_of(spark, model.stages[-1], CALL_FEATURES)


def tree_feature_importance(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Per call feature, its importance in the fitted campaign tree (the total
    impurity decrease of its splits, weighted by rows and normalised to sum
    to one), with its rank."""
    _, model = campaign_tree_model(spark, data_dir, seed)
    weights = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(CALL_FEATURES)), key=lambda i: (-weights[i], CALL_FEATURES[i]))
    rows = [(rank + 1, CALL_FEATURES[i], float(weights[i])) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def campaign_tree_error(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Test error (one minus accuracy) of the campaign tree."""
    scored, _ = campaign_tree_model(spark, data_dir, seed)
    return error_rate(scored, n_name="test_calls")


def campaign_mlp(spark: SparkSession, data_dir: str, seed: int = 1234, scale: bool = False) -> DataFrame:
    """Held-out calls and accuracy of the [7, 5, 5, 2] network, on unscaled
    features unless ``scale``."""
    scored, _ = campaign_scored(spark, data_dir, "network", seed, scale)
    return accuracy(scored, n_name="test_calls")


def campaign_model_comparison(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Held-out accuracy of logistic regression, a tree and a network on one split.

    The three fits share one cached training set and run concurrently from
    driver threads, so the job takes about as long as its slowest fit.
    """
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce

    from tablelab.operators.models import persisted

    calls = usable_calls(read_table(spark, data_dir, "campaign_calls"))
    train, test = split_calls(calls, seed)
    kinds = ("logistic", "tree", "network")
    with persisted(train) as cached:
        with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
            fitted = list(pool.map(lambda kind: fit_call_model(cached, kind, seed), kinds))
    results = [
        accuracy(model.transform(test), n_name="test_calls").select(F.lit(kind).alias("model"), "*")
        for kind, model in zip(kinds, fitted)
    ]
    return reduce(DataFrame.unionByName, results)


# Column types of the campaign call table, in table order.
CALL_TYPES = {
    "contact_id": "bigint",
    "client_ref": "bigint",
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "balance": "bigint",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "day": "int",
    "month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "y": "string",
}

# Month abbreviations a call may carry, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def call_rules() -> dict:
    """Validation rules of campaign call files: reason -> condition marking a bad row."""
    return {
        "bad contact_id": F.col("contact_id").isNull(),
        "bad answer": F.col("y").isNotNull() & ~F.col("y").isin(*ANSWERS),
        "bad month": F.col("month").isNull() | ~F.col("month").isin(*MONTHS),
        "bad day": F.col("day").isNull() | ~F.col("day").between(1, 31),
    }


def call_transforms() -> dict:
    """Answer and month trimmed and lower-cased before validation."""
    return {"y": folded_key("y"), "month": folded_key("month")}


def ingest_campaign_files(spark: SparkSession, path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Load semicolon-delimited call files with a header into the typed call table.

    Columns are typed by name; ``y`` and ``month`` are trimmed and lower-cased;
    bad rows (no contact id, an answer other than yes/no/null, an unknown
    month, a day outside 1-31) go to quarantine with their raw line.  Exact
    repeats are kept once; other text, including 'unknown', is kept as written.
    """
    from tablelab.sources.ingest import load_validated

    return load_validated(
        spark, path, CALL_TYPES, call_rules(), output_path, quarantine_path, sep=";", transforms=call_transforms()
    )
