"""Table analytics on Spark DataFrames.

The package covers table profiling, price-series analytics, feature
preparation, classification, clustering, PCA and model evaluation over
tabular data.  Every operator is a plain function over Spark DataFrames,
Columns or ``pyspark.ml`` models, so Catalyst plans the work and nothing
row-sized passes through the Python driver.

Layout:

``functions``  Column expressions (units, text, arrays, maps, parity).
``operators``  DataFrame operators (inspection, aggregation, windows,
               de-duplication, features, models, evaluation).
``sources``    Readers for delimited text and LIBSVM, validated ingestion
               with quarantine, and the keyed merge into stored tables.
``plans``      End-to-end jobs over the six domain tables, each a function
               of ``(spark, data_dir)`` that returns a DataFrame.
``streaming``  Structured Streaming versions of the ingestion, merge,
               counting and scoring jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
