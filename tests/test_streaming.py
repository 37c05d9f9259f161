"""Streamed loads stopped and restarted mid-feed end equal to one batch load."""

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from tidemark.plans.curves import LOAD_TREASURY_CURVES_SQL
from tidemark.plans.prices import LOAD_PRICE_HISTORY_SQL
from tidemark.plans.statements import SNAPSHOT_FINANCIAL_STATEMENTS_SQL
from tidemark.schemas import LANDED, PRICE_DATA, STATEMENT_SNAPSHOTS, TREASURY_CURVES
from tidemark.sources.landing import landed_path
from tidemark.streaming import ingest
from tidemark.streaming.ingest import (
    merge_prices,
    start_curve_ingest,
    start_price_ingest,
    start_statement_snapshots,
)
from tidemark.warehouse import Warehouse


def _slices(spark, landing, feed, id_col, n):
    table = spark.read.schema(LANDED[feed]).parquet(landed_path(landing, feed))
    bucket = F.pmod(F.col(id_col), F.lit(n))
    return [table.filter(bucket == i) for i in range(n)]


@pytest.mark.parametrize(
    "feed,id_col,start,table,sql",
    [
        ("bar_batches", "batch_id", start_price_ingest, PRICE_DATA, LOAD_PRICE_HISTORY_SQL),
        ("series_observations", "obs_id", start_curve_ingest, TREASURY_CURVES, LOAD_TREASURY_CURVES_SQL),
        ("statement_docs", "doc_id", start_statement_snapshots, STATEMENT_SNAPSHOTS, SNAPSHOT_FINANCIAL_STATEMENTS_SQL),
    ],
)
@pytest.mark.parametrize("landing", ["tiny", "odd"])
def test_restarted_stream_equals_batch_load(spark, request, scratch, landing, feed, id_col, start, table, sql):
    folder = request.getfixturevalue(landing)
    feed_dir, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    wh = Warehouse.fresh(spark, "test-stream")
    parts = _slices(spark, folder, feed, id_col, 3)
    # The slices land out of id order, and the first lands twice: the result must not care.
    parts[2].coalesce(1).write.mode("append").parquet(feed_dir)
    start(spark, feed_dir, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    parts[0].coalesce(1).write.mode("append").parquet(feed_dir)
    start(spark, feed_dir, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    parts[1].coalesce(1).write.mode("append").parquet(feed_dir)
    parts[2].coalesce(1).write.mode("append").parquet(feed_dir)
    start(spark, feed_dir, wh, checkpoint).awaitTermination()
    assert_same(wh.read(table), folder, sql)


def test_a_crash_between_merge_and_recorded_progress_changes_nothing(spark, tiny, scratch, monkeypatch):
    feed_dir, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    wh = Warehouse.fresh(spark, "test-stream")
    spark.read.schema(LANDED["bar_batches"]).parquet(landed_path(tiny, "bar_batches")).write.parquet(feed_dir)

    def merged_then_crashed(warehouse, batch):
        merge_prices(warehouse, batch)
        raise RuntimeError("stopped before the progress was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "merge_prices", merged_then_crashed)
        with pytest.raises(Exception, match="before the progress"):
            start_price_ingest(spark, feed_dir, wh, checkpoint).awaitTermination()
    assert wh.read(PRICE_DATA).count()
    start_price_ingest(spark, feed_dir, wh, checkpoint).awaitTermination()
    assert_same(wh.read(PRICE_DATA), tiny, LOAD_PRICE_HISTORY_SQL)


def test_a_run_merges_once_however_many_files_landed(spark, tiny, scratch, monkeypatch):
    feed_dir, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    landed = spark.read.schema(LANDED["bar_batches"]).parquet(landed_path(tiny, "bar_batches"))
    merges = []
    monkeypatch.setattr(ingest, "merge_prices", lambda warehouse, batch: merges.append(batch.count()))
    wh = Warehouse.fresh(spark, "test-stream")
    for run in range(2):
        landed.repartition(20).write.mode("append").parquet(feed_dir)
        start_price_ingest(spark, feed_dir, wh, checkpoint).awaitTermination()
        assert merges == [landed.count()] * (run + 1)
