"""Data-quality checks: missing required values, unknown foreign keys, repeated keys.

Each check is a single pass (or one grouped aggregation) over its table and returns the
offending rows, so a load can refuse them and a report can show them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_required(df: DataFrame, source: str, row_id: str, required: Sequence[str]) -> DataFrame:
    """One row per source row and required column that is NULL: ``source``, ``row_id``
    and ``column_name``. A row with several NULL columns gives several rows."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (
        df.select(F.col(row_id).alias("row_id"), F.explode(flags).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .select(F.lit(source).alias("source"), "row_id", "column_name")
    )


def unknown_keys(facts: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is not among the ``known`` keys."""
    return facts.join(known.select(key), key, "left_anti")


def key_audit(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row: distinct key values, keys with more than one row, and rows beyond the
    first per key. Counting is a two-level aggregation, combined map-side, so a hot key
    costs no more than any other."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("keys").cast("bigint"),
        F.col("duplicated_keys").cast("bigint"),
        F.col("extra_rows").cast("bigint"),
    )
