"""Ingest semicolon-delimited campaign files as they arrive, with a quarantine.

Each micro-batch binds, types and validates its rows like the batch ingestion and
writes good and bad rows to folders named by its batch id, overwriting them,
so a replayed batch rewrites the same output.  Reading the table keeps each
distinct good row once, across all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans.campaign import CALL_TYPES, call_rules, call_transforms
from tablelab.sources.ingest import good_rows, tag_rows, typed, write_quarantine
from tablelab.sources.store import staged
from tablelab.sources.text import fields_by_name
from tablelab.streaming.common import line_stream, run_available


def read_call_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested calls: each distinct good row once, in table column order."""
    return spark.read.parquet(table_path).select(*CALL_TYPES).distinct()


def stream_campaign_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every call file present under ``source_path``; returns the table."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rows = typed(fields_by_name(batch, list(CALL_TYPES), sep=";"), CALL_TYPES)
        rows = rows.withColumns(call_transforms())
        with staged(spark, tag_rows(rows, call_rules()), "calls") as tagged:
            write_quarantine(tagged, f"{quarantine_path}/batch_id={batch_id}")
            good_rows(tagged).distinct().write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    lines = line_stream(spark, source_path, max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(ingest), checkpoint_path)
    return read_call_table(spark, table_path)
