"""Intermediate tables on storage that every executor and the driver share."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under `spark.checkpoint.dir`, or under the warehouse if that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
    )
    return f"{root.rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to shared storage and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. It also
    hides the partitioning of `df`, so that Spark can split a skewed key in a later join.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called so; case does not count, as in Spark."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
