"""Feature preparation: vectors, label indexes, scaling, splits and encodings.

Fitting a stage (label index, scaler, PCA) aggregates on the executors and
brings only model-sized results to the driver: one count per label value,
one statistic per feature, one features x features matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from tablelab.functions.scalar import col_of


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns, in order, into one vector column."""
    va = VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)
    return va.transform(df)


def assembler(cols: Sequence[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """The assembling stage for a pipeline."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)


def label_indexer(col: str, output: str = "label") -> StringIndexer:
    """Index string labels 0..k-1, most frequent first, ties alphabetical."""
    return StringIndexer(inputCol=col, outputCol=output, stringOrderType="frequencyDesc", handleInvalid="error")


def index_labels(df: DataFrame, col: str, output: str = "label", fit_on: DataFrame | None = None):
    """Fit a label index on ``fit_on`` (default: ``df``) and apply it to ``df``.

    Returns (indexed DataFrame, fitted model).
    """
    model = label_indexer(col, output).fit(fit_on if fit_on is not None else df)
    return model.transform(df), model


def label_index_table(df: DataFrame, col: str) -> DataFrame:
    """(value, n, label_index): values by count descending, ties by value, numbered from 0.

    Counting is one aggregation; the numbering runs over the distinct values
    only (one row per label), never over the table.
    """
    from pyspark.sql import Window

    counts = df.where(col_of(col).isNotNull()).groupBy(col_of(col).alias(col)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(col))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def decode_labels(df: DataFrame, index_col: str, labels: Sequence[str], output: str = "decoded") -> DataFrame:
    """Map class indexes back to their label strings."""
    return IndexToString(inputCol=index_col, outputCol=output, labels=list(labels)).transform(df)


def standardize(
    df: DataFrame, input_col: str = "features", output: str = "scaled", with_std: bool = True, with_mean: bool = False
):
    """Divide each feature by its sample standard deviation, without centring by
    default; a constant feature becomes 0.  Returns (scaled DataFrame, model)."""
    model = StandardScaler(inputCol=input_col, outputCol=output, withStd=with_std, withMean=with_mean).fit(df)
    return model.transform(df), model


def keyed_split_column(key: Column | str, seed: int, weights: Sequence[float] = (0.7, 0.3), names=("train", "test")) -> Column:
    """Name of the part a row belongs to, from a hash of (seed, key).

    The part depends only on the key and the seed, never on partitioning, file
    order or the number of tasks, so reruns and repartitioned inputs split
    identically, and the split needs no shuffle or sort.
    """
    total = float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), col_of(key)), F.lit(1_000_000))
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        cond = bucket < F.lit(int(round(bound * 1_000_000)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def split_key(df: DataFrame, key: str) -> Column:
    """The key column as the split hashes it: integral keys as bigint, so a key
    read as int (say, inferred from text) splits as the same key stored as bigint."""
    field = df.select(col_of(key)).schema.fields[0]
    c = col_of(key)
    return c.cast("bigint") if isinstance(field.dataType, (ByteType, ShortType, IntegerType)) else c


def keyed_split(df: DataFrame, key: str, seed: int, weights: Sequence[float] = (0.7, 0.3)) -> tuple[DataFrame, ...]:
    """Split by a hash of (seed, key): repeatable, disjoint and complete, and the
    same for a key whether it is stored as int or bigint."""
    names = tuple(f"part{i}" for i in range(len(weights)))
    tagged = df.withColumn("_part", keyed_split_column(split_key(df, key), seed, weights, names))
    return tuple(tagged.where(F.col("_part") == name).drop("_part") for name in names)


def random_split(df: DataFrame, weights: Sequence[float], seed: int | None = None) -> list[DataFrame]:
    """Spark's row-sampling split (depends on partitioning; prefer :func:`keyed_split`)."""
    return df.randomSplit(list(weights), seed)


def one_hot(df: DataFrame, index_col: str, output: str, drop_last: bool = True):
    """Indicator vector of a class index, the last category dropped by default.
    Returns (encoded DataFrame, model)."""
    model = OneHotEncoder(inputCols=[index_col], outputCols=[output], dropLast=drop_last).fit(df)
    return model.transform(df), model


def index_categoricals(df: DataFrame, input_col: str, output: str, max_categories: int = 20):
    """Detect vector features with at most ``max_categories`` distinct values and
    replace their values by category indexes (0 first when present, then the
    others ascending).  Returns (indexed DataFrame, model)."""
    model = VectorIndexer(inputCol=input_col, outputCol=output, maxCategories=int(max_categories)).fit(df)
    return model.transform(df), model


def to_array(c: Column | str) -> Column:
    """Vector column as array<double>."""
    return vector_to_array(col_of(c))


def to_vector(c: Column | str) -> Column:
    """array<double> column as a dense vector."""
    return array_to_vector(col_of(c))


def train_test_split(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = None, key: str | None = None
) -> tuple[DataFrame, ...]:
    """Split into parts of about the given weights.

    With ``key`` the split is a hash of (seed, key) and repeatable on any
    partitioning; without it, Spark's sampling split is used.
    """
    if key is not None:
        return keyed_split(df, key, 0 if seed is None else seed, weights)
    return tuple(random_split(df, weights, seed))


def pca_project(df: DataFrame, k: int = 4, input_col: str = "features", output: str = "pca"):
    """Project a vector column onto its top-k principal components (the input is
    not centred by the projection).  Returns (projected DataFrame, model)."""
    from pyspark.ml.feature import PCA

    model = PCA(k=int(k), inputCol=input_col, outputCol=output).fit(df)
    return model.transform(df), model
