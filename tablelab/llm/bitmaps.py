"""Bitmaps of 64-bit hashes, which tell tasks what can be left out."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE = 32768


def hash_bitmap(hashes: DataFrame, column: str, bits_each: int = 16, most_bits: int = 31) -> np.ndarray:
    """Bit ``i`` is set if the upper bits of a hash in ``column`` (long) are ``i``.

    There are ``bits_each`` bits for each row or more, so that at most about one
    other hash in ``bits_each`` passes.  They stop growing at ``2 ** most_bits``;
    then more hashes pass.
    """
    bits = min(most_bits, max(15, math.ceil(math.log2(bits_each * max(1, hashes.count())))))
    cell = F.shiftrightunsigned(column, 64 - bits)
    slices = (
        hashes.select(F.shiftrightunsigned(cell, 15).alias("slice"), (cell % _SLICE).alias("bit"))
        .groupBy("slice")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    found = np.zeros(((1 << bits) // _SLICE, _SLICE // 8), dtype=np.uint8)
    for number, packed in slices.toLocalIterator():
        found[number] = np.frombuffer(packed, np.uint8)
    return found.reshape(-1)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the bitmap."""
    cells = hashes >> np.uint64(64 - (8 * bitmap.size).bit_length() + 1)
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
