"""Score ad views as they stream in with the saved click model.

The model is loaded once when the query starts; scoring is native column
arithmetic on its coefficients.  A view is scored at its first arrival:
streaming de-duplication on view_id (kept in the state store) drops later
copies.  The file sink commits each micro-batch exactly once through its own
log, so a restart neither loses nor repeats a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans.ad_views import load_click_model, score_views
from tablelab.streaming.common import file_stream, run_available, unique_views


def stream_score_views(
    spark: SparkSession,
    source_path: str,
    schema,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    resend_bound: str | None = None,
) -> DataFrame:
    """Append one prediction per distinct view to ``output_path``; returns the output.

    ``resend_bound`` bounds the de-duplication state as in
    :func:`tablelab.streaming.common.unique_views`.
    """
    intercept, weights, threshold = load_click_model(model_path)
    views = file_stream(spark, source_path, schema, max_files_per_trigger=max_files_per_trigger)
    scored = score_views(unique_views(views, resend_bound), intercept, weights, threshold)
    run_available(scored.writeStream.format("parquet").option("path", output_path).outputMode("append"), checkpoint_path)
    return spark.read.parquet(output_path)
