"""A bit table of fixed size that tells which keys can be left out of a count.

Counting only what may be frequent needs the frequent parts in every task, and
their number grows with the input. The table keeps one bit per hash value
instead: a key whose bit is off is surely not among the marked ones, and a
few others pass, which an exact count sorts out afterwards. A larger input fills
the table and so weakens it, but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 67_108_859  # the largest prime below 2 ** 26: the table takes 8 MiB
# Odd factors below 2 ** 29, so that the sum of three products with 32-bit checksums fits 63 bits.
_FACTORS = (400_891_753, 312_070_483, 517_261_099)


def slot(*parts: Column) -> Column:
    """Place in the table of a key made of up to three texts."""
    total = F.lit(0).cast("long")
    for factor, part in zip(_FACTORS, parts, strict=False):
        total = total + F.lit(factor).cast("long") * F.crc32(part)
    return total % BITS


def slots(*checksums: np.ndarray | int) -> np.ndarray:
    """:func:`slot` from the crc32 of each text."""
    return sum(np.int64(factor) * c for factor, c in zip(_FACTORS, checksums, strict=False)) % BITS


def bit_table(marked: DataFrame, key: Column) -> np.ndarray:
    """The table with the ``key`` of every row of ``marked`` switched on, as 64-bit words.

    Its fixed size bounds what reaches the driver and is broadcast from there.
    """
    place = marked.select(key.alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    words = place.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(BITS // 64 + 1, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def passes(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is on."""
    return (table[places >> 6] >> (places & 63)) & 1 == 1
