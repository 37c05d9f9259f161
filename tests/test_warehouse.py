"""Warehouse tables: partition-wise merges, self-reading rewrites, failed writes."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import strict_date
from tidemark.operators.merge import first_per_key
from tidemark.schemas import PRICE_DATA, TICKERS
from tidemark.warehouse import Warehouse

BAR = "ticker string, date timestamp_ntz, open float, high float, low float, close float, volume bigint, batch_id bigint"


def bars(spark, rows):
    return spark.createDataFrame(
        [(t, dt.datetime.fromisoformat(d), p, p, p, p, v, b) for t, d, p, v, b in rows], BAR
    )


def table(wh, spec):
    return sorted((tuple(r) for r in wh.read(spec).collect()), key=repr)


def test_absent_table_reads_empty_with_its_schema(spark):
    wh = Warehouse.fresh(spark, "test-absent")
    df = wh.read(PRICE_DATA)
    assert df.count() == 0
    assert df.schema == PRICE_DATA.schema


def test_merge_rewrites_only_touched_months(spark):
    wh = Warehouse.fresh(spark, "test-months")
    wh.merge(PRICE_DATA, bars(spark, [
        ("A", "2024-01-02", 1.0, 10, 1), ("A", "2024-02-01", 2.0, 20, 1), ("B", "2024-02-01", 3.0, 30, 1),
    ]), version="batch_id")
    # A newer bar for (A, Feb 1), an older one for (B, Feb 1), a new key in February.
    wh.merge(PRICE_DATA, bars(spark, [
        ("A", "2024-02-01", 5.0, 50, 2), ("B", "2024-02-01", 9.0, 90, 0), ("C", "2024-02-05", 7.0, 70, 2),
    ]), version="batch_id")
    got = [(r[0], r[1].date().isoformat(), r[2], r[6]) for r in table(wh, PRICE_DATA)]
    assert got == [
        ("A", "2024-01-02", 1.0, 10), ("A", "2024-02-01", 5.0, 50),
        ("B", "2024-02-01", 3.0, 30), ("C", "2024-02-05", 7.0, 70),
    ]


def test_failed_merge_leaves_the_table_intact(spark):
    wh = Warehouse.fresh(spark, "test-failed")
    wh.merge(PRICE_DATA, bars(spark, [("A", "2024-01-02", 1.0, 10, 1), ("A", "2024-02-01", 2.0, 20, 1)]),
             version="batch_id")
    before = table(wh, PRICE_DATA)
    # A batch whose volume comes from malformed date text: the touched months are found
    # (that step reads only the date), and the merge job itself fails while writing.
    bad = spark.createDataFrame([("A", "2024-02-30")], "ticker string, day string").select(
        "ticker", F.lit("2024-02-01 00:00:00").cast("timestamp_ntz").alias("date"),
        *[F.lit(1.0).cast("float").alias(c) for c in ("open", "high", "low", "close")],
        F.year(strict_date("day")).cast("bigint").alias("volume"), F.lit(9).cast("bigint").alias("batch_id"),
    )
    with pytest.raises(Exception):
        wh.merge(PRICE_DATA, bad, version="batch_id")
    assert table(wh, PRICE_DATA) == before


def test_replace_from_a_query_over_the_same_table(spark):
    wh = Warehouse.fresh(spark, "test-self")
    rows = [("B", "b2", "m", "us", True, "x"), ("A", "a1", "m", "us", True, "x"), ("B", "b1", "m", "us", False, "x")]
    wh.append(TICKERS, spark.createDataFrame(rows, TICKERS.ddl))
    wh.replace(TICKERS, first_per_key(wh.read(TICKERS), ["ticker"], ["name"]))
    assert table(wh, TICKERS) == [("A", "a1", "m", "us", True, "x"), ("B", "b1", "m", "us", False, "x")]


def test_insert_ignore_keeps_stored_rows(spark):
    wh = Warehouse.fresh(spark, "test-ignore")
    wh.merge(TICKERS, spark.createDataFrame([("A", "old", "m", "us", True, "x")], TICKERS.ddl))
    wh.merge(
        TICKERS,
        spark.createDataFrame([("A", "new", "m", "us", True, "x"), ("C", "c", "m", "us", None, None)], TICKERS.ddl),
        how="insert_ignore",
    )
    assert table(wh, TICKERS) == [("A", "old", "m", "us", True, "x"), ("C", "c", "m", "us", None, None)]


def tables(spark, wh):
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {wh.database}").collect()}


def test_rewrites_leave_one_table_and_no_older_rows(spark):
    wh = Warehouse.fresh(spark, "test-staging")
    wh.replace(TICKERS, spark.createDataFrame([("A", "a", "m", "us", True, "x")], TICKERS.ddl))
    size = []
    for _ in range(3):
        wh.replace(TICKERS, wh.read(TICKERS).withColumn("name", F.upper("name")))
        size.append(len(wh.read(TICKERS).inputFiles()))
        folder = spark.sql(f"DESCRIBE DATABASE {wh.database}").filter("info_name = 'Location'").first()[1]
        size.append(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).count())
    assert len(set(size)) == 1
    assert table(wh, TICKERS) == [("A", "A", "m", "us", True, "x")]
    assert tables(spark, wh) == {"tickers"}
    wh.empty(TICKERS)
    assert table(wh, TICKERS) == []


def test_a_failed_last_copy_names_the_staging_table_that_holds_all_rows(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test-copy")
    rows = spark.createDataFrame([("A", "a", "m", "us", True, "x")], TICKERS.ddl)
    wh.replace(TICKERS, rows)

    def fail(self, *args, **kwargs):
        raise RuntimeError("the copy failed")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_insert", fail)
        with pytest.raises(RuntimeError) as error:
            wh.replace(TICKERS, rows.withColumn("name", F.lit("new")))
    (staging,) = tables(spark, wh) - {"tickers"}
    assert staging in error.value.__notes__[0]
    assert [r.name for r in spark.table(f"{wh.database}.{staging}").collect()] == ["new"]


def test_tables_are_created_once_and_kept(spark):
    wh = Warehouse.fresh(spark, "test-ensure")
    wh.ensure(PRICE_DATA)
    assert wh.exists("price_data") and table(wh, PRICE_DATA) == []
    wh.merge(PRICE_DATA, bars(spark, [("A", "2024-01-02", 1.0, 10, 1)]), version="batch_id")
    wh.ensure(PRICE_DATA)
    assert len(table(wh, PRICE_DATA)) == 1
    assert len(table(Warehouse(spark, wh.database), PRICE_DATA)) == 1
    with pytest.raises(ValueError, match="partitioned"):
        wh.replace(PRICE_DATA, wh.scan(PRICE_DATA))


def test_a_versioned_merge_moves_its_rows_once(spark, monkeypatch):
    plans, insert = [], Warehouse._insert

    def recorded(self, spec, rows, overwrite):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        insert(self, spec, rows, overwrite)

    monkeypatch.setattr(Warehouse, "_insert", recorded)
    wh = Warehouse.fresh(spark, "test-merge")
    for batch_id in (2, 1, 3):
        batch = bars(spark, [(x, "2024-01-02", float(batch_id), 1, batch_id) for x in ("A", "a", "B")])
        wh.merge(PRICE_DATA, batch, version="batch_id")
        assert [(x[0], x[5]) for x in table(wh, PRICE_DATA)] == [(x, max(batch_id, 2.0)) for x in ("A", "B", "a")]
    assert [len(re.findall(r"Exchange \w*partitioning", plan)) for plan in plans] == [1, 1, 1]
