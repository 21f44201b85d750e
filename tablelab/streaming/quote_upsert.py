"""Merge the stream of published quotes into the stored price table.

Each micro-batch is one merge.  A replay after a restart merges its rows again,
which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.plans.quotes import merge_quotes, read_price_table
from tablelab.streaming.common import file_stream, run_available


def stream_quote_upsert(
    spark: SparkSession,
    source_path: str,
    schema,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every quote file present into ``table_path``; returns the table."""
    quotes = file_stream(spark, source_path, schema, max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_quotes(table_path, batch)

    run_available(quotes.writeStream.foreachBatch(merge), checkpoint_path)
    return read_price_table(spark, table_path)
