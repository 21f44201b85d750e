"""Readers, validated ingestion and keyed tables stored as batches."""
from tablelab.sources.merged import merge_rows, read_merged
from tablelab.sources.store import read_current, store_batches
from tablelab.sources.tables import DOMAIN_TABLES, read_table, table_path

__all__ = [
    "DOMAIN_TABLES",
    "merge_rows",
    "read_current",
    "read_merged",
    "read_table",
    "store_batches",
    "table_path",
]
