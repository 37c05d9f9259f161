"""Connected components of a graph that is a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import written


def are_stars(links: DataFrame) -> bool:
    """Whether each node of `links` has one parent `b` at most, and none that has children has one."""
    parents = links.select(F.col("a").alias("node"), F.col("b").alias("parent")).union(links.select("b", "b"))
    own = parents.groupBy("node").agg(F.min("parent").alias("least"), F.max("parent").alias("most"))
    return own.where("least < most").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: comparable and never NULL) that is not its own root.

    The root is the smallest node of the component. Two steps alternate until all links lead to roots: each
    node passes the smallest node around it to its larger neighbours, then to its smaller ones. The number of
    links never grows, and each step's links are written to shared storage.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links = written(links.distinct(), "links")
    while not are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        passed = both.join(written(least, "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(passed.distinct(), "links")
        least = written(links.groupBy("a").agg(F.min("b").alias("m")), "least")
        passed = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(passed.union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
