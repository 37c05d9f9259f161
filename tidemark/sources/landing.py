"""Read the landed feed tables.

A landing folder holds one Parquet dataset per feed (``<folder>/<feed>.parquet``, a
file or a folder of files). Every read declares the schema, so Spark neither infers
nor merges schemas across thousands of files, and only the columns a job uses are
read (Parquet column pruning) with its filters pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import LANDED


def landed_path(landing: str, feed: str) -> str:
    return f"{landing.rstrip('/')}/{feed}.parquet"


def read_landed(spark: SparkSession, landing: str, feed: str, *, file_order: bool = False) -> DataFrame:
    """One landed feed table.

    With ``file_order``, adds ``_file`` and ``_row``: the file a row came from and its
    position in it, which together give the order the rows were landed in (for
    first-row-wins loads of code lists).
    """
    df = spark.read.schema(LANDED[feed]).parquet(landed_path(landing, feed))
    if file_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df
