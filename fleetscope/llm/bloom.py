"""A blocked Bloom filter as a small table: a 64-bit word for each block.

Testing a key looks at one row, so a broadcast join tells which rows of a large
table may have a key among those listed. The filter has at most ``BLOCKS`` rows
however many keys it holds; the more keys, the more rows pass by mistake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 18

#: The four bits that a key's second hash sets in its block.
BITS = " | ".join(
    f"shiftleft(1L, cast(pmod(shiftright(_code, {6 * i}), 64) as int))" for i in range(4)
)
#: True where a row joined with the filter may have its key in it.
POSSIBLE = "coalesce((_word & _bits) = _bits, false)"


def with_block(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the filter's ``_block`` for ``key`` and the ``_bits`` it sets there."""
    coded = df.withColumn("_code", F.xxhash64(F.col(key), F.lit("bits")))
    return coded.withColumns(
        {"_block": F.pmod(F.xxhash64(F.col(key)), F.lit(BLOCKS)), "_bits": F.expr(BITS)}
    ).drop("_code")


def build(keys: DataFrame, key: str) -> DataFrame:
    """The filter of a column's values: ``_block`` and ``_word``."""
    return with_block(keys.select(key), key).groupBy("_block").agg(F.bit_or("_bits").alias("_word"))


def may_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in ``keys``: all that are, few others."""
    probed = with_block(df, key).join(F.broadcast(build(keys, key)), "_block")
    return probed.where(POSSIBLE).select(*df.columns)


def without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``keys``.

    Only rows that may have a listed key are moved to be compared with the list.
    """
    probed = with_block(df, key).join(F.broadcast(build(keys, key)), "_block", "left")
    checked = probed.where(POSSIBLE).join(keys.select(key), key, "left_anti")
    return probed.where(f"not {POSSIBLE}").unionByName(checked).select(*df.columns)
