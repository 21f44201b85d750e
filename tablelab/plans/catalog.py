"""Catalog jobs over all domain tables: schemas, column lists and numeric profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import inspection
from tablelab.operators.aggregates import numeric_columns, profile
from tablelab.sources.tables import DOMAIN_TABLES, read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in DOMAIN_TABLES}


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's columns: position, name, type name and nullability as stored."""
    return inspection.schema_table(spark, _tables(spark, data_dir))


def column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's column names in file order."""
    return inspection.column_names(spark, _tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column of every table.

    One scan and one global aggregation per table (no shuffle beyond the
    one-row merge); the per-table results are unioned.
    """
    parts = []
    for name, df in _tables(spark, data_dir).items():
        cols = numeric_columns(df)
        if cols:
            parts.append(profile(df, cols).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Numeric columns of each domain table, in table order.
TISSUE_MEASURES = tuple(
    f"{kind}_{m}" if kind != "error" else f"{m}_error"
    for kind in ("mean", "error", "worst")
    for m in (
        "radius", "texture", "perimeter", "area", "smoothness", "compactness",
        "concavity", "concave_points", "symmetry", "fractal_dimension",
    )
)
NUMERIC_COLUMNS = {
    "ad_views": ("view_id", "visitor_id", "daily_time_on_site", "age", "area_income",
                 "daily_internet_usage", "male", "clicked_on_ad"),
    "campaign_calls": ("contact_id", "client_ref", "age", "balance", "day", "duration",
                       "campaign", "pdays", "previous"),
    "daily_quotes": ("open", "high", "low", "close", "volume", "adj_close"),
    "buyer_spend": ("buyer_id", "channel", "region_code", "fresh", "milk", "grocery", "frozen",
                    "detergents_paper", "delicassen"),
    "flower_samples": ("sample_id", "sepal_length", "sepal_width", "petal_length", "petal_width"),
    "tissue_scans": ("scan_id",) + TISSUE_MEASURES,
}


def _profile_select(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({v}) AS n, "
        f"avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max "
        f"FROM {table}"
    )


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _profile_select(t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols
)
