"""Keyed reductions and merges: the building blocks of every load.

Parquet tables have no MERGE, primary keys or row order, so the loads say explicitly
which row wins for a key:

* ``latest_per_key`` / ``first_per_key`` keep one whole row per key, the one with the
  greatest / smallest ordering value. They are grouped aggregations, so Spark combines
  rows map-side before the shuffle and a hot key never lands in one task whole.
* ``upsert`` lets every batch row replace the stored row of its key (NULLs included).
* ``upsert_if_newer`` replaces a stored row only with a row of a greater version.
* ``insert_ignore`` adds batch rows whose key is not stored yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick
) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    order_fields = [c.alias(f"_order{i}") for i, c in enumerate(_as_cols(order))]
    # Ties on the ordering fall back to the row's own values, so the winner never
    # depends on partitioning or task order.
    packed = F.struct(*order_fields, *[F.col(c) for c in values])
    return df.groupBy(*keys).agg(pick(packed).alias("_winner")).select(
        *[F.col(k) for k in keys], *[F.col(f"_winner.{c}").alias(c) for c in values]
    ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared in turn)."""
    return _pick_per_key(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (compared in turn)."""
    return _pick_per_key(df, keys, order, F.min)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    The batch must hold at most one row per key; its values replace stored ones,
    NULLs included.
    """
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_if_newer(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version: str | Sequence[str]
) -> DataFrame:
    """Per key, the stored or batch row with the greatest ``version`` (one column, or
    several compared in turn).

    Replaying a batch, or applying batches out of order, gives the same table.
    """
    both = target.unionByName(batch.select(*target.columns))
    return latest_per_key(both, keys, [version] if isinstance(version, str) else list(version))


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows plus the batch rows whose key is not stored yet."""
    new = batch.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)
