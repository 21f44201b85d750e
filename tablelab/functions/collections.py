"""Array and map Column expressions.

They suit bounded collections held in one row.  Where a collection grows with
the data, keep it as rows ``(key, position, value)`` and use the window
operators instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of, list_slice

__all__ = [
    "list_concat",
    "list_slice",
    "list_unique",
    "map_of",
    "map_key_list",
    "map_put",
]


def list_concat(*arrays: Column | str) -> Column:
    """Append arrays, keeping order and duplicates."""
    return F.concat(*[col_of(a) for a in arrays])


def list_unique(c: Column | str) -> Column:
    """Distinct elements in ascending order."""
    return F.array_sort(F.array_distinct(col_of(c)))


def map_of(entries: Column | str) -> Column:
    """Map from an array of ``struct(key, value)`` entries.

    A repeated key keeps its last value, as a sequence of writes would, and
    never raises a duplicate-key error.  Entries with a null key are dropped,
    since a map key cannot be null.
    """
    e = col_of(entries)

    def last_of_its_key(x: Column, i: Column) -> Column:
        later = F.slice(e, i + 2, F.greatest(F.size(e) - i - 1, F.lit(0)))
        return x["key"].isNotNull() & ~F.exists(later, lambda y: y["key"] == x["key"])

    return F.map_from_entries(F.filter(e, last_of_its_key))


def map_key_list(m: Column | str) -> Column:
    """Keys of a map in ascending (byte) order."""
    return F.array_sort(F.map_keys(col_of(m)))


def map_put(m: Column | str, key: str, value, value_type: str = "bigint") -> Column:
    """Insert or overwrite one entry: the old entry is dropped first, so a key
    never appears twice and no duplicate-key error can occur."""
    mc = col_of(m)
    kept = F.map_filter(mc, lambda k, _v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), F.lit(value).cast(value_type)))
