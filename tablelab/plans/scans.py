"""Tissue scans: radius estimate, standard-deviation scaling and principal components.

*Clean scans* keep one row per ``scan_id`` and leave out rows with a null
among the 30 measures.  Scaling divides each measure by its sample standard
deviation without centring (a constant measure becomes 0).  Components are
the eigenvectors of the centred sample covariance of the scaled measures, by
decreasing eigenvalue, each signed so that its largest-magnitude entry is
positive; projections use the uncentred scaled vector.

The statistics (30 deviations, a 30 x 30 covariance) are aggregated on the
executors and are the only values that reach the driver; projections and
scaling are then plain column arithmetic over the table.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.scalar import PI_ROUNDED, radius
from tablelab.operators.dedupe import one_per_key
from tablelab.operators.features import assemble
from tablelab.operators.models import persisted
from tablelab.plans.catalog import TISSUE_MEASURES
from tablelab.sources.tables import read_table

MEASURES = TISSUE_MEASURES


def clean_scans(scans: DataFrame) -> DataFrame:
    """Scans with all 30 measures, one per scan_id (copies are identical, so the
    null tests run first and reach the Parquet scan)."""
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    return one_per_key(scans.where(ok), ["scan_id"])


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_scans(read_table(spark, data_dir, "tissue_scans"))


def radius_from_perimeter(spark: SparkSession, data_dir: str, pi: float = PI_ROUNDED) -> DataFrame:
    """Measured mean radius beside the estimate perimeter / (2 pi)."""
    scans = one_per_key(read_table(spark, data_dir, "tissue_scans"), ["scan_id"])
    return scans.select("scan_id", F.col("mean_radius").alias("measured"), radius("mean_perimeter", pi).alias("estimated"))


def measure_deviations(scans: DataFrame) -> list[float]:
    """Sample standard deviation of each measure over ``scans`` (one aggregation)."""
    row = scans.agg(*[F.stddev_samp(m).alias(m) for m in MEASURES]).first()
    return [float(row[m]) if row[m] is not None else 0.0 for m in MEASURES]


def scaled_columns(deviations: list[float]):
    """Each measure divided by its deviation, 0 where the deviation is 0."""
    return [
        (F.col(m) / F.lit(s)) if s != 0.0 else F.lit(0.0)
        for m, s in zip(MEASURES, deviations)
    ]


def scale_scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(scan_id, feature, scaled): every clean measure over its sample deviation."""
    scans = _clean(spark, data_dir)
    cols = scaled_columns(measure_deviations(scans))
    rows = F.array(*[F.struct(F.lit(m).alias("feature"), c.alias("scaled")) for m, c in zip(MEASURES, cols)])
    return scans.select("scan_id", F.inline(rows))


def principal_components(scans: DataFrame, k: int = 4):
    """Fit scaling and PCA on clean scans.

    Returns (loadings: k lists of 30 sign-fixed entries; variances: the k
    eigenvalues; shares: each eigenvalue over the sum of all 30; deviations:
    the 30 sample deviations used for scaling).  The covariance is accumulated
    on the executors; its eigen-decomposition is 30 x 30 on the driver.
    """
    data = assemble(scans, MEASURES, "_raw")
    with persisted(data) as cached:
        scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withStd=True, withMean=False).fit(cached)
        scaled = scaler.transform(cached)
        pca = PCA(k=int(k), inputCol="_scaled", outputCol="_pcs").fit(scaled)
        n_rows = cached.count()
    deviations = [float(s) for s in scaler.std]
    # Each scaled measure has variance 1, or 0 when it is constant.
    total = float(sum(1.0 for s in deviations if s != 0.0)) if n_rows > 1 else 0.0
    pc = pca.pc.toArray()
    loadings = []
    for j in range(pc.shape[1]):
        v = [float(x) for x in pc[:, j]]
        biggest = max(range(len(v)), key=lambda i: abs(v[i]))
        if v[biggest] < 0:
            v = [-x for x in v]
        loadings.append(v)
    shares = [float(x) for x in pca.explainedVariance.toArray()]
    variances = [s * total for s in shares]
    return loadings, variances, shares, deviations


def pca_explained_variance(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """(component, variance, share) of the top-k components of the scaled measures."""
    _, variances, shares, _ = principal_components(_clean(spark, data_dir), k)
    rows = [(j + 1, variances[j], shares[j]) for j in range(len(variances))]
    return spark.createDataFrame(rows, "component int, variance double, share double")


def pca_loadings(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """(component, feature, loading) of the top-k sign-fixed components."""
    loadings, _, _, _ = principal_components(_clean(spark, data_dir), k)
    rows = [(j + 1, m, v[i]) for j, v in enumerate(loadings) for i, m in enumerate(MEASURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def project_scans(scans: DataFrame, loadings, deviations) -> DataFrame:
    """scan_id and pc1..pck: dot products of the uncentred scaled measures with
    each component, as column arithmetic inside generated code."""
    scaled = scaled_columns(deviations)
    pcs = []
    for j, v in enumerate(loadings):
        expr = None
        for c, w in zip(scaled, v):
            term = c * F.lit(float(w))
            expr = term if expr is None else expr + term
        pcs.append(expr.alias(f"pc{j + 1}"))
    return scans.select("scan_id", *pcs)


def reduce_scan_dimensions(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Each clean scan projected onto the top-k components of the scaled measures."""
    scans = _clean(spark, data_dir)
    loadings, _, _, deviations = principal_components(scans, k)
    return project_scans(scans, loadings, deviations)


def reduce_scan_files(spark: SparkSession, path: str, k: int = 4) -> DataFrame:
    """The same projection over comma-separated scan files with a header row."""
    from tablelab.sources.ingest import read_scan_files

    scans = clean_scans(read_scan_files(spark, path))
    loadings, _, _, deviations = principal_components(scans, k)
    return project_scans(scans, loadings, deviations)


RADIUS_FROM_PERIMETER_SQL = """
SELECT scan_id, mean_radius AS measured, mean_perimeter / (2 * 3.1416) AS estimated
FROM (SELECT DISTINCT ON (scan_id) * FROM tissue_scans) t
"""


def ingest_scan_files(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Load comma-separated scan files (header row, no extension) into the typed
    scan table, exact repeats once, nulls kept; returns the written table."""
    from tablelab.sources.ingest import read_scan_files

    read_scan_files(spark, path).distinct().write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
