"""Flower measurements: clean samples, label indexes and the species network.

*Clean samples* keep one row per ``sample_id``, trim and lower-case
``species``, and leave out rows with no species, stray header lines (species
``species``) and rows with a missing measure.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.scalar import folded_key
from tablelab.operators.dedupe import one_per_key
from tablelab.operators.features import (
    assembler,
    keyed_split_column,
    label_index_table,
    label_indexer,
    to_array,
)
from tablelab.operators.models import checkpointed, fit_pipeline, perceptron
from tablelab.sources.tables import read_table
from tablelab.sources.text import read_csv_typed, read_libsvm

# Flower measures, in table and feature order.
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# Declared columns of headerless flower files, bound by position.
FLOWER_TYPES = {"sample_id": "bigint", **dict.fromkeys(MEASURES, "double"), "species": "string"}
FLOWER_SCHEMA = ", ".join(f"{name} {t}" for name, t in FLOWER_TYPES.items())

# The species column's own name, as found on stray header lines.
HEADER_SPECIES = "species"


def usable_sample(df: DataFrame) -> F.Column:
    """Whether a sample (species already normalised) has a label and every measure."""
    ok = F.col("species").isNotNull() & (F.col("species") != F.lit(HEADER_SPECIES))
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    return ok & F.col("sample_id").isNotNull()


def clean_samples(samples: DataFrame) -> DataFrame:
    """Usable samples, one per sample_id (copies are identical, so the filter
    runs first and its null tests reach the Parquet scan)."""
    normalised = samples.withColumn("species", folded_key("species"))
    return one_per_key(normalised.where(usable_sample(normalised)), ["sample_id"])


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_samples(read_table(spark, data_dir, "flower_samples"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(species, n, label_index): most frequent species first, ties alphabetical."""
    return label_index_table(_clean(spark, data_dir), "species")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean sample's species index and the label decoded back from it."""
    samples = _clean(spark, data_dir)
    model = label_indexer("species", "label_index").fit(samples)
    indexed = model.transform(samples)
    decoded = IndexToString(inputCol="label_index", outputCol="decoded", labels=model.labels).transform(indexed)
    return decoded.select("sample_id", "label_index", "decoded")


def species_network(
    samples: DataFrame, seed: int = 1234, split_seed: int = 1234, hidden=(5, 5), weights=(0.7, 0.3)
):
    """Split clean samples by a hash of (split_seed, sample_id), fit label index,
    assembly and a network on the training part, and score the test part.
    The clean samples are computed once (see :func:`checkpointed`).

    Returns (scored test rows with ``species`` and ``predicted_species``, fitted pipeline).
    """
    parts = checkpointed(samples).withColumn("_part", keyed_split_column("sample_id", split_seed, weights))
    train = parts.where(F.col("_part") == "train").drop("_part")
    test = parts.where(F.col("_part") == "test").drop("_part")
    indexer = label_indexer("species", "label").setHandleInvalid("keep")
    index_model = indexer.fit(train)
    n_classes = len(index_model.labels)
    layers = [len(MEASURES), *hidden, n_classes]
    model = fit_pipeline(
        train,
        [index_model, assembler(MEASURES), perceptron(layers, seed=seed)],
    )
    scored = model.transform(test)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=index_model.labels)
    return decode.transform(scored), model


def classify_species(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """Network [4, 5, 5, 3] on flower measures; one row per test sample with its
    species and the predicted species."""
    scored, _ = species_network(_clean(spark, data_dir), seed=seed, split_seed=seed)
    return scored.select("sample_id", "species", "predicted_species")


def classify_species_from_files(spark: SparkSession, path: str, seed: int = 1234) -> DataFrame:
    """:func:`classify_species` over headerless comma files bound by position to
    the declared flower schema (stray header lines parse to nulls and drop out)."""
    scored, _ = species_network(clean_samples(read_csv_typed(spark, path, FLOWER_SCHEMA)), seed=seed, split_seed=seed)
    return scored.select("sample_id", "species", "predicted_species")


def accuracy_of_species(scored: DataFrame) -> DataFrame:
    """Test samples and held-out accuracy of species predictions."""
    hit = (F.col("species") == F.col("predicted_species")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("test_samples"), F.avg(hit).alias("accuracy"))


def species_accuracy(spark: SparkSession, data_dir: str, seed: int = 1234) -> DataFrame:
    """One row: test samples and held-out accuracy of the species network."""
    return accuracy_of_species(classify_species(spark, data_dir, seed))


def read_libsvm_vectors(spark: SparkSession, path: str, n_features: int = len(MEASURES)) -> DataFrame:
    """Labelled sparse vectors in LIBSVM text back into (label, f1..fn); an omitted
    index reads as 0.0."""
    vectors = read_libsvm(spark, path, n_features).select("label", to_array("features").alias("_f"))
    return vectors.select("label", *[F.col("_f")[i].alias(f"f{i + 1}") for i in range(n_features)])


def sample_rules() -> dict:
    """Validation rules of flower files: reason -> condition marking a bad row."""
    missing = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(m).isNull()
    return {
        "no sample id": F.col("sample_id").isNull(),
        "no species": F.col("species").isNull(),
        "header line": F.col("species") == F.lit(HEADER_SPECIES),
        "missing measure": missing,
    }


def ingest_flower_files(spark: SparkSession, path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Load headerless flower files bound by position to the declared schema.

    Unparsable fields become null.  Clean samples, species normalised, are
    written to ``output_path``, one per sample_id.  Stray header lines and
    rows with no id, no species or a missing measure go to quarantine with
    their raw line.  Returns the written clean table.
    """
    from tablelab.sources.ingest import load_validated

    return load_validated(
        spark, path, FLOWER_TYPES, sample_rules(), output_path, quarantine_path,
        keys=["sample_id"], transforms={"species": folded_key("species")}, header=False,
    )


# DuckDB queries stating the expected results.
CLEAN_SAMPLES_SQL = """
WITH cs AS (
  SELECT * FROM (
    SELECT DISTINCT ON (sample_id) * REPLACE (lower(trim(species)) AS species) FROM flower_samples) t
  WHERE species IS NOT NULL AND species <> 'species' AND sepal_length IS NOT NULL
    AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL)
"""

LABEL_INDEX_SQL = CLEAN_SAMPLES_SQL + """
SELECT species, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label_index
FROM cs GROUP BY species
"""

DECODE_LABELS_SQL = CLEAN_SAMPLES_SQL + """,
li AS (SELECT species, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS idx
       FROM cs GROUP BY species)
SELECT cs.sample_id, li.idx AS label_index, cs.species AS decoded FROM cs JOIN li USING (species)
"""
