"""Streamed loads over landed feed files that can stop and restart anywhere.

A stream reads the Parquet files that a feed lands in a folder and merges each micro-batch into its table:

    start_price_ingest(spark, folder, warehouse, checkpoint).awaitTermination()

Without further arguments a run takes in all that has landed as one micro-batch and ends, so however many files
there are, the table is merged once. With ``every`` the stream goes on and merges at that interval.

Spark records the progress in the checkpoint folder, and a restart continues with the first file not yet merged.
A crash before the progress is recorded merges a batch again. That does not change the result: every merge keeps, per
key, the row with the greatest landed version. For the same reason files may land late, twice or out of
order, and no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.curves import observed_cells
from tidemark.plans.prices import price_candidates
from tidemark.plans.statements import merge_snapshots
from tidemark.schemas import CURVE_CELLS, CURVE_SERIES, LANDED, PRICE_DATA, TREASURY_CURVES
from tidemark.warehouse import Warehouse


def landed_stream(
    spark: SparkSession, folder: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet files landed in ``folder`` for ``feed``."""
    reader = spark.readStream.schema(LANDED[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def merge_prices(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert the bars of landed batches; a stored bar is replaced only by one from a greater batch id."""
    warehouse.merge(PRICE_DATA, price_candidates(batches), version="batch_id")


def merge_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Merge landed observations into ``treasury_curves``.

    A (series, date) cell takes an observation only when its ``obs_id`` is greater than the stored one. The wide
    rows of the dates at hand are then rebuilt from all their cells, so an observation never blanks another series.
    """
    cells = observed_cells(observations).persist()
    warehouse.merge(CURVE_CELLS, cells, version="obs_id")
    touched = cells.select("date", F.year("date").alias("year")).distinct()
    stored = warehouse.scan(CURVE_CELLS).join(touched, ["year", "date"], "left_semi")
    wide = stored.groupBy("date").pivot("series_id", CURVE_SERIES).agg(F.max("value"))
    warehouse.merge(TREASURY_CURVES, wide.select("date", *CURVE_SERIES))
    cells.unpersist()


def _start(
    feed: str,
    merge: Callable[[Warehouse, DataFrame], object],
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None,
    every: str | None,
) -> StreamingQuery:
    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        # Micro-batches belong to a session of their own, which shares the catalogue.
        merge(Warehouse(batch.sparkSession, warehouse.database), batch)

    stream = landed_stream(spark, landing_folder, feed, max_files_per_trigger)
    writer = stream.writeStream.queryName(feed).foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def start_price_ingest(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the bars of landed batches into ``price_data``, which then equals one batch load of all that landed."""
    return _start("bar_batches", merge_prices, spark, landing_folder, warehouse, checkpoint, max_files_per_trigger, every)


def start_curve_ingest(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream landed series observations into ``treasury_curves``."""
    return _start("series_observations", merge_observations, spark, landing_folder, warehouse, checkpoint, max_files_per_trigger, every)


def start_statement_snapshots(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream landed statement documents into the snapshot table.

    Per (statement, London day, symbol) the document with the greatest fetch time, then doc id, is kept.
    """
    return _start("statement_docs", merge_snapshots, spark, landing_folder, warehouse, checkpoint, max_files_per_trigger, every)
