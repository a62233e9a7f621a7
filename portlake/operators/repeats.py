"""Telling rows that have no copy from those that may have one.

Most records are delivered once, so only a few rows need to be brought together to
remove copies or to pick a version.  Hashes of the keys find them: only these are
shuffled for every row, and whole rows stay where they were read.

What may be repeated is kept as a bitmap of fixed size, so it can be broadcast however
many rows there are.  Different keys can share a bit.  Such rows are then looked at
together with the repeated ones, which changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap as a power of two; at 26 it has a million rows of 64 bits at most.
BITS = 26


def _place(keys: list[str]) -> tuple[Column, Column]:
    """The row of the bitmap that stands for ``keys``, and the bit within it."""
    key = F.xxhash64(*keys)
    return F.shiftrightunsigned(key, 64 - BITS + 6), key.bitwiseAND(63).cast("int")


def repeated_keys(keys: list[str], *tables: DataFrame) -> DataFrame:
    """A bitmap of the ``keys`` that stand in more than one row of ``tables``."""
    hashes = reduce(DataFrame.union, [t.select(F.xxhash64(*keys).alias("key")) for t in tables])
    repeated = hashes.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    return (repeated.groupBy(F.shiftrightunsigned("key", 64 - BITS + 6).alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("_bits")))


def split(table: DataFrame, keys: list[str], repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``keys`` are surely not in ``repeated``, and all others."""
    word, bit = _place(keys)
    marked = table.withColumns({"_at": word, "_bit": bit}).join(F.broadcast(repeated), F.col("_at") == F.col("_word"), "left")
    found = F.coalesce(F.expr("shiftright(_bits, _bit) & 1") == 1, F.lit(False))
    return tuple(marked.where(rows).select(*table.columns) for rows in (~found, found))


def distinct(table: DataFrame, keys: list[str]) -> DataFrame:
    """``table.distinct()``, where equal rows are equal in ``keys`` and few others are."""
    alone, others = split(table, keys, repeated_keys(keys, table))
    return alone.union(others.distinct())
