"""Access to the domain tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six tables the jobs of this package read.
DOMAIN_TABLES = (
    "ad_views",
    "campaign_calls",
    "daily_quotes",
    "buyer_spend",
    "flower_samples",
    "tissue_scans",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (local path or any Hadoop URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet keeps column pruning and filter push-down."""
    return spark.read.parquet(table_path(data_dir, name))
