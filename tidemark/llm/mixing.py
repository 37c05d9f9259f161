"""Mixing the sources of a corpus to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times, whose mean is its source's target
share over its actual share. The number comes from a hash of the row, so reruns and retried
tasks give the same mixture.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tidemark.llm.storage import written


COUNTS = StructType([StructField("least", LongType()), StructField("below", ArrayType(DoubleType()))])


@F.pandas_udf(COUNTS)
def poisson_table(rate: pd.Series) -> pd.DataFrame:
    """For each mean, P(count <= k) for k from `least` on; the tails left out hold under 1e-15."""
    rows = []
    for mean in rate:
        spread = 9 * math.sqrt(mean) + 30
        least = max(0, int(mean - spread))
        total, below = 0.0, []
        for k in range(least, int(mean + spread) + 1):
            total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
            below.append(total)
        rows.append((least, below))
    return pd.DataFrame(rows, columns=["least", "below"])


def source_rates(
    documents: DataFrame, weights: dict[str | None, float] | None, evenness: float, size: float
) -> DataFrame:
    """Mean repetitions by source: columns source, rate.

    Target shares come from `weights` (sources not named get 0) or, without them, from each source's
    number of rows to the power 1 - `evenness`: 0 keeps the shares, 1 makes them equal. `size` is
    the expected number of output rows per input row.
    """
    counts = written(documents.groupBy("source").agg(F.count("*").alias("rows")), "source-counts")
    if weights is None:
        target = F.pow("rows", F.lit(1 - evenness))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(target)
    counts = counts.withColumn("target", target)
    rows, targets = counts.agg(F.sum("rows"), F.sum("target")).first()
    return counts.select("source", (F.col("target") / (targets or 1) * (rows or 0) * size / F.col("rows")).alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float] | None = None,
    evenness: float = 0.3,
    size: float = 1.0,
    seed: int = 17,
    copy_column: str | None = "copy_no",
) -> DataFrame:
    """Repeat documents so that sources have their target weights, in a globally shuffled order.

    Returns the columns of `documents` and `copy_column` (1, 2, ... within a document), which
    replaces a column of that name. Rows of a NULL source form a source of their own. Identical rows are repeated
    equally often.
    """
    rates = source_rates(documents, weights, evenness, size).where("rate > 0")
    # Written first: its size is then known, and Spark can send it to the documents.
    rates = written(rates.select("source", poisson_table("rate").alias("counts")), "source-rates")
    row = documents.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    # 53 bits of the hash as a number from 0 to under 1.
    chance = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    copies = F.col("counts.least") + F.size(F.filter("counts.below", lambda p: p <= F.col("chance")))
    mixed = (
        row.withColumn("chance", chance)
        .join(rates, F.col("row.source").eqNullSafe(rates["source"]))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed), "key", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    names = [F.col("row")[name].alias(name) for name in documents.columns if name != copy_column]
    return mixed.select(*names, *([F.col("copy").alias(copy_column)] if copy_column else []))
