"""Table inspection: schema as rows, column lists, ordered previews, example records.

Schemas are metadata that Spark already holds on the driver, so turning them
into rows moves no table data.  Previews use a sort with a limit, which Spark
runs as a per-partition top-n followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablelab.functions.scalar import col_of, value_text

SCHEMA_COLUMNS = "table_name string, position int, column_name string, data_type string, nullable boolean"


def required_columns(df: DataFrame) -> set[str]:
    """Columns that the first Parquet file under ``df`` declares as never null.

    Spark reads every file column as nullable, so this looks into the file's
    footer, through Hadoop's FileSystem.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    path = hadoop.Path(spark.sparkContext._jvm.java.net.URI(df.inputFiles()[0]))
    source = parquet.util.HadoopInputFile.fromPath(path, spark.sparkContext._jsc.hadoopConfiguration())
    reader = parquet.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def schema_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table_name, position, column_name, data_type, nullable) for each column of a
    Parquet table, nullable as its file declares it."""
    required = required_columns(df)
    return [
        (table_name, i + 1, f.name, f.dataType.simpleString(), f.name not in required)
        for i, f in enumerate(df.schema.fields)
    ]


def schema_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each Parquet table's columns with position (1-based), name, SQL type name and nullability."""
    rows = [r for name, df in tables.items() for r in schema_rows(df, name)]
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def column_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's column names in order, as one array per table."""
    rows = [(name, list(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, columns array<string>")


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under a given order (add a tiebreak to make it repeatable)."""
    return df.orderBy(*[col_of(o) if isinstance(o, str) else o for o in order_by]).limit(int(n))


def example_record(df: DataFrame, order_by: Sequence[Column | str], skip: int = 0) -> DataFrame:
    """The first row under ``order_by`` as (position, column_name, value) text pairs.

    ``skip`` drops that many leading columns.  Values are shown as text:
    integers in decimal, doubles in plain decimal digits (``33.0``,
    ``61250.75``), timestamps as ``YYYY-MM-DD HH:MM:SS[.fraction]``, strings
    unchanged, null kept null.
    """
    first = preview(df, 1, order_by)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    pairs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            value_text(name, floating=name in floating).alias("value"),
        )
        for i, name in enumerate(df.columns)
        if i >= skip
    ]
    return first.select(F.inline(F.array(*pairs)))
