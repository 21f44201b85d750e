"""End-to-end jobs over the domain tables.

Each job is a function of ``(spark, data_dir, **params)`` returning a
DataFrame; the DataFrame-level building blocks beside them take and return
DataFrames so they compose with any source.
"""
