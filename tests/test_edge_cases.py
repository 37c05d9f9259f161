"""Hand-built landing tables for the cases the landed samples may not hold.

Every row here is made up for the test; each test lands the feeds it needs in its own
folder and runs the jobs over it.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tidemark.plans import companies, curves, prices, statements, yields
from tidemark.schemas import LANDED, TREASURY_CURVES, TREASURY_YIELDS
from tidemark.streaming.ingest import start_curve_ingest
from tidemark.warehouse import Warehouse

T0 = dt.datetime(2024, 6, 30, 12, 0)


def land(spark, folder, feed, rows):
    spark.createDataFrame(rows, LANDED[feed]).write.parquet(os.path.join(folder, f"{feed}.parquet"))


def detail(rid, requested, body, status="ok"):
    return (rid, requested, "stocks", status, 1, None, body, T0)


def test_company_row_takes_the_requested_symbol_and_exact_rounding(spark, scratch):
    body = {"ticker": "ABC", "name": "Abc Corp", "market_cap": 4027681845999.9995, "sic_code": "3571",
            "list_date": "1980-12-12", "currency_name": "usd", "share_class_shares_outstanding": 15}
    land(spark, scratch, "detail_responses", [
        detail(1, "abc", json.dumps(body)),
        detail(2, "xyz", None, status="error"),
        detail(3, "nobody", '"rate limited"'),
    ])
    wh = Warehouse.fresh(spark, "test-edge-companies")
    rows = companies.load_company_details(spark, scratch, wh).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ticker, r.market_cap, r.sic_code, r.list_date) == ("abc", 4027681846000, 3571, dt.date(1980, 12, 12))
    assert (r.base_currency, r.shares_outstanding, r.total_employees) == ("usd", 15, None)


def test_industry_join_is_one_row_per_code_and_keeps_unmatched(spark, scratch):
    land(spark, scratch, "detail_responses", [
        detail(1, "TWO", json.dumps({"ticker": "TWO", "sic_code": "100"})),
        detail(2, "NONE", json.dumps({"ticker": "NONE", "sic_code": "200"})),
        detail(3, "NULL", json.dumps({"ticker": "NULL"})),
    ])
    land(spark, scratch, "sic_naics_map", [(100, "Farms", 111, "Crops"), (100, "Farms", 112, "Cattle")])
    got = sorted(
        (r.ticker, r.naics_code, r.mapped_sic_code)
        for r in companies.company_industry_all(spark, scratch).collect()
    )
    assert got == sorted([("TWO", 111, 100), ("TWO", 112, 100), ("NONE", None, None), ("NULL", None, None)],
                         key=repr)


def _bar(ms, price=1.0):
    return (ms, price, price, price, price, 100.0, price, 3)


def test_bars_times_empty_lists_and_symbol_case(spark, scratch):
    five_am = 1704171600000  # 2024-01-02 05:00:00 UTC
    day = 86_400_000
    land(spark, scratch, "bar_batches", [
        (1, "abc", dt.date(2024, 1, 1), dt.date(2024, 1, 2), T0, "ok", 1, None,
         [_bar(five_am - day), _bar(five_am)]),
        (2, "ABC", dt.date(2024, 1, 1), dt.date(2024, 1, 2), T0, "ok", 1, None, [_bar(five_am - day, 2.0)]),
        (3, "EMPTY", dt.date(2024, 1, 1), dt.date(2024, 1, 2), T0, "ok", 1, None, []),
        (4, "FAILED", dt.date(2024, 1, 1), dt.date(2024, 1, 2), T0, "error", 3, "timeout", None),
    ])
    flat = prices.flatten_bars(spark, scratch)
    assert flat.filter(F.col("ticker").isin("EMPTY", "FAILED")).count() == 0
    wh = Warehouse.fresh(spark, "test-edge-bars")
    prices.load_price_history(spark, scratch, wh)
    times = sorted((r.ticker, r.date) for r in prices.price_history(spark, scratch, "Abc", warehouse=wh).collect())
    assert times == [
        ("ABC", dt.datetime(2024, 1, 1, 5)), ("abc", dt.datetime(2024, 1, 1, 5)), ("abc", dt.datetime(2024, 1, 2, 5)),
    ]
    strict = prices.price_history_range(spark, scratch, "abc", "2024-01-02", "2024-01-02", warehouse=wh)
    whole = prices.price_history_range(
        spark, scratch, "abc", "2024-01-02", "2024-01-02", whole_end_day=True, warehouse=wh
    )
    assert strict.count() == 0
    assert [r.date for r in whole.collect()] == [dt.datetime(2024, 1, 2, 5)]


def _obs(oid, series, date, value):
    return (oid, 1, series, date, date, date, value)


def test_pivot_keeps_all_null_dates_and_columns(spark, scratch):
    land(spark, scratch, "series_observations", [
        _obs(1, "DGS1MO", "2024-01-02", "5.1"),
        _obs(2, "DGS10", "2024-01-02", "0.00"),
        _obs(3, "DGS1MO", "2024-01-03", "."),
        _obs(4, "DGS10", "2024-01-03", "."),
    ])
    rows = {r.date: r for r in curves.pivot_curve(spark, scratch).collect()}
    assert sorted(rows) == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert (rows[dt.date(2024, 1, 2)].DGS1MO, rows[dt.date(2024, 1, 2)].DGS10) == (5.1, 0.0)
    assert all(v is None for k, v in rows[dt.date(2024, 1, 3)].asDict().items() if k != "date")
    assert all(r.DGS30 is None for r in rows.values())


def _yield_record(rid, curve, date, ten_year, one_month=None):
    values = [one_month, None, None, None, None, None, None, None, ten_year, None, None]
    return (rid, curve, date, T0, *values)


def test_null_rules_differ_between_long_and_wide_loads(spark, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    catalog = [(1, 1, "Treasury", "USD", "US", None, T0)]
    land(spark, first, "curve_catalog", catalog)
    land(spark, second, "curve_catalog", catalog)
    land(spark, first, "yield_records", [_yield_record(1, 1, "2024-01-02", 4.05, one_month=0.0)])
    land(spark, second, "yield_records", [_yield_record(2, 1, "2024-01-02", None, one_month=5.0),
                                          _yield_record(3, 99, "2024-01-02", 1.0)])
    long_wh = Warehouse.fresh(spark, "test-edge-long")
    yields.load_treasury_yields(spark, first, long_wh)
    yields.load_treasury_yields(spark, second, long_wh)
    stored = {(r.curve_id, r.maturity): r.yld for r in long_wh.read(TREASURY_YIELDS)
              .withColumnRenamed("yield", "yld").collect()}
    assert stored == {(1, "1M"): 5.0, (1, "10Y"): 4.050000190734863}
    assert [r.curve_id for r in yields.check_foreign_key(spark, second).collect()] == [99]

    land(spark, first, "series_observations", [_obs(1, "DGS10", "2024-01-02", "4.05")])
    land(spark, second, "series_observations", [_obs(2, "DGS10", "2024-01-02", ".")])
    wide_wh = Warehouse.fresh(spark, "test-edge-wide")
    curves.load_treasury_curves(spark, first, wide_wh)
    curves.load_treasury_curves(spark, second, wide_wh)
    assert [r.DGS10 for r in curves.curve_history(spark, second, wide_wh).collect()] == [None]


def test_curve_reload_keeps_creation_time(spark, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    land(spark, first, "curve_catalog", [(1, 1, "Treasury", "USD", "US", "d", dt.datetime(2024, 1, 1))])
    land(spark, second, "curve_catalog", [(2, 1, "Treasury par", "USD", None, "d", dt.datetime(2024, 5, 1)),
                                          (3, 2, None, "USD", None, None, dt.datetime(2024, 5, 1))])
    wh = Warehouse.fresh(spark, "test-edge-meta")
    yields.load_curve_metadata(spark, first, wh)
    rows = yields.load_curve_metadata(spark, second, wh).collect()
    assert [(r.curve_id, r.name, r.country, r.created_at) for r in rows] == [
        (1, "Treasury par", None, dt.datetime(2024, 1, 1))
    ]


def test_snapshot_rerun_replaces_only_that_symbol(spark, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    morning, noon = dt.datetime(2024, 6, 30, 8), dt.datetime(2024, 6, 30, 12)
    land(spark, first, "statement_docs", [
        (1, "A", "EARNINGS", morning, 200, '{"v": "a1"}'),
        (2, "B", "EARNINGS", morning, 200, '{"v": "b1"}'),
    ])
    land(spark, second, "statement_docs", [
        (3, "A", "EARNINGS", noon, 200, '{"v": "a2"}'),
        (4, "B", "EARNINGS", noon, 500, '{"error": "down"}'),
        (5, "C", "EARNINGS", dt.datetime(2024, 6, 30, 23, 30), 200, '{"v": "c1"}'),
    ])
    wh = Warehouse.fresh(spark, "test-edge-snapshots")
    statements.snapshot_financial_statements(spark, first, wh)
    rows = statements.snapshot_financial_statements(spark, second, wh).collect()
    got = sorted((r.ticker, r.snapshot_date.isoformat(), r.label, json.loads(r.body)["v"]) for r in rows)
    assert got == [
        ("A", "2024-06-30", "A_EARNINGS2024-06-30", "a2"),
        ("B", "2024-06-30", "B_EARNINGS2024-06-30", "b1"),
        ("C", "2024-07-01", "C_EARNINGS2024-07-01", "c1"),
    ]


def test_streamed_observation_leaves_other_series_and_newer_values(spark, scratch):
    day, batch, feed = "2024-01-02", os.path.join(scratch, "batch"), os.path.join(scratch, "feed")
    wh = Warehouse.fresh(spark, "test-edge")
    land(spark, batch, "series_observations", [_obs(10, "DGS2", day, "4.25"), _obs(11, "DGS10", day, "4.00")])
    curves.load_treasury_curves(spark, batch, wh)
    schema = LANDED["series_observations"]
    newer, older = _obs(12, "DGS10", day, "4.50"), _obs(5, "DGS10", day, "1.00")
    for row in (newer, older):
        spark.createDataFrame([row], schema).write.mode("append").parquet(feed)
        start_curve_ingest(spark, feed, wh, os.path.join(scratch, "checkpoint")).awaitTermination()
        assert [(r.DGS2, r.DGS10) for r in wh.read(TREASURY_CURVES).collect()] == [(4.25, 4.5)]
