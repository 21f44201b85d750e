"""Preparation of text corpora for training language models.

Each module holds one operator over Spark DataFrames and the job that applies
it to a stored table.  Nothing else in the library depends on this package.
"""
