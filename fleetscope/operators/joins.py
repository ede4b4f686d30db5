"""Fact-to-dimension lookups that stay fast when the dimension or a key is big.

``lookup_join`` picks the plan from a checked size:

- a dimension of at most ``broadcast_max_rows`` rows is broadcast, so the
  facts are never shuffled and a hot key costs nothing extra;
- a larger dimension is joined by shuffle. Keys that carry at least
  ``hot_key_min_rows`` fact rows are split: their fact rows are spread over
  several salt values and their dimension rows are copied once per salt, so
  no single task receives a hot key's whole share. Only the hot keys'
  dimension rows are copied. The hot-key table has at most
  rows / ``hot_key_min_rows`` entries, so it can be broadcast.

Either way the result is the same multiset as a plain equi-join, duplicate
dimension keys included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is broadcast (a few tens of MB for the
# narrow tables fleetscope joins).
BROADCAST_MAX_ROWS = 2_000_000
# A key with this many fact rows or more is treated as hot and split.
HOT_KEY_MIN_ROWS = 2_000_000
# Target fact rows per salt of a hot key.
ROWS_PER_SALT = 1_000_000

# Null keys match nothing, so their rows may go anywhere: this many salts spread them.
NULL_SALTS = 1 << 20

_KEY = "__lookup_key"
_SALT = "__lookup_salt"
_SALTS = "__lookup_salts"


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, not guessed)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(facts: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys with at least ``min_rows`` fact rows and the salts each should get.

    A grouped count: partial aggregation on the map side means a hot key
    costs one row per task before the shuffle.
    """
    counts = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_rows)
    )
    return _salts_for(counts.withColumnRenamed(key, _KEY), rows_per_salt)


def _salts_for(counts: DataFrame, rows_per_salt: int) -> DataFrame:
    return counts.select(
        F.col(_KEY), F.greatest(F.lit(2), F.ceil(F.col("n") / rows_per_salt)).cast("int").alias(_SALTS)
    )


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    dim_rows: int | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
    salt_by: Sequence[str] | None = None,
    split_hot_keys: bool = True,
    known_hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key``; the facts keep their own key column.

    ``dim_rows`` is a known upper bound on the dimension's rows; without it
    the rows are counted (up to the limit). ``salt_by`` names fact columns
    that spread a hot key's rows over its salts (default: all fact columns).
    ``split_hot_keys=False`` skips the hot-key pass, as a stream must, and
    leaves skew to adaptive execution. ``known_hot_keys`` (columns ``key``
    and ``n``, rows per key, for example the heavy senders found by an
    earlier run) replaces the counting pass over the facts; it needs no pass
    over the facts, so it splits hot keys in a stream as well.
    """
    dim_keyed = dim.withColumnRenamed(key, _KEY)
    condition = F.col(key) == F.col(_KEY)
    small = dim_rows <= broadcast_max_rows if dim_rows is not None else is_small(dim, broadcast_max_rows)
    if small:
        return facts.join(F.broadcast(dim_keyed), condition, how).drop(_KEY)
    if not split_hot_keys and known_hot_keys is None:
        return facts.join(dim_keyed, condition, how).drop(_KEY)

    if known_hot_keys is not None:
        hot = F.broadcast(_salts_for(known_hot_keys.withColumnRenamed(key, _KEY), rows_per_salt))
    else:
        hot = F.broadcast(hot_keys(facts, key, hot_key_min_rows, rows_per_salt))
    spread: list[Column] = [F.col(c) for c in (salt_by or facts.columns)]
    facts_salted = (
        facts.join(hot, F.col(key) == F.col(_KEY), "left")
        .withColumn(
            _SALT,
            F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread), F.lit(NULL_SALTS)))
            .when(F.col(_SALTS).isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*spread), F.col(_SALTS)))
            .cast("int"),
        )
        .drop(_KEY, _SALTS)
    )
    dim_salted = (
        dim_keyed.join(hot, _KEY, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
        .drop(_SALTS)
    )
    joined = facts_salted.join(
        dim_salted,
        (F.col(key) == F.col(_KEY)) & (facts_salted[_SALT] == dim_salted[_SALT]),
        how,
    )
    if how.replace("_", "").lower() in ("leftsemi", "semi", "leftanti", "anti"):
        return joined.drop(_SALT)
    return joined.drop(_KEY).drop(facts_salted[_SALT]).drop(dim_salted[_SALT])
