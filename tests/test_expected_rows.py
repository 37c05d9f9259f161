"""Lookups, loads and audits against rows worked out by hand.

Every landed row here is made up for the test.
"""

import datetime as dt
import json
import os

import pytest

from tidemark.plans import audits, classification, curves, prices, statements, tickers, yields
from tidemark.schemas import LANDED

T0 = dt.datetime(2024, 6, 3, 12)
WINDOW = (dt.date(2024, 1, 2), dt.date(2025, 12, 31))
JUNE_3 = 1717372800000  # midnight UTC
DAY = 86_400_000


def land(spark, folder, feed, rows):
    # One file, so that the rows keep their order.
    spark.createDataFrame(rows, LANDED[feed]).coalesce(1).write.parquet(os.path.join(folder, f"{feed}.parquet"))


def rows_of(df):
    return [tuple(x) for x in df.collect()]


def page(page_id, run_id, market, symbols, status="ok"):
    records = [{"ticker": t, "name": n, "market": m} for t, n, m in symbols]
    return (page_id, run_id, market, 1, status, T0, json.dumps({"results": records}))


def batch(batch_id, ticker, bars=(), status="ok", attempts=1, window=WINDOW):
    return (batch_id, ticker, *window, T0, status, attempts, None, [(ms, p, p, p, p, 10.0, p, 1) for ms, p in bars])


@pytest.fixture()
def listed(spark, scratch):
    land(spark, scratch, "symbol_pages", [
        page(1, 1, "indices", [("I:OLD", "old run", "indices")]),
        page(2, 2, "indices", [("I:B", "first", "indices"), ("I:a", "lower case", "indices"), ("X", "other market", "fx")]),
        page(3, 2, "indices", [("I:B", "later page", "indices"), ("I:A", "upper case", "indices")]),
        page(4, 2, "indices", [("I:LOST", "failed page", "indices")], status="failed"),
        page(5, 1, "stocks", [("S", "stock", "stocks")]),
    ])
    return scratch


def test_symbol_list_takes_the_latest_run_in_binary_order(spark, listed):
    found = [x[:2] for x in rows_of(tickers.src_ticker_list(spark, listed))]
    assert found == [("I:A", "upper case"), ("I:B", "later page"), ("I:a", "lower case")]
    assert [x[0] for x in rows_of(tickers.src_ticker_list(spark, listed, cap=1))] == ["I:A"]
    assert len(rows_of(tickers.src_ticker_list(spark, listed, cap=None))) == 3
    assert [x[0] for x in rows_of(tickers.src_ticker_list(spark, listed, run_id=1))] == ["I:OLD"]


def test_symbol_upsert_keeps_all_runs_and_markets(spark, listed):
    found = {x.ticker: x.name for x in tickers.upsert_tickers(spark, listed).collect()}
    assert found == {"I:OLD": "old run", "I:B": "later page", "I:a": "lower case", "I:A": "upper case", "X": "other market", "S": "stock"}


def test_only_the_first_post_of_a_new_index_is_accepted(spark, listed):
    land(spark, listed, "index_posts", [
        (i, symbol, "name", "indices", "us", True, None, T0) for i, symbol in [(1, "I:NEW"), (2, "I:NEW"), (3, "I:B"), (4, "I:new")]
    ])
    assert sorted(rows_of(tickers.add_index(spark, listed))) == [
        (1, "I:NEW", True), (2, "I:NEW", False), (3, "I:B", False), (4, "I:new", True),
    ]


def test_pending_requests_match_symbol_and_window(spark, listed):
    land(spark, listed, "bar_batches", [
        batch(1, "I:A"),
        batch(2, "I:B", status="failed", attempts=2),
        batch(3, "I:a", status="failed", attempts=3),
        batch(4, "S", window=(WINDOW[0], WINDOW[0])),
    ])
    assert sorted(rows_of(prices.pending_symbols(spark, listed))) == [("I:B", *WINDOW), ("S", *WINDOW), ("X", *WINDOW)]


def test_bars_qualify_by_their_own_day_and_the_latest_batch_wins(spark, scratch):
    land(spark, scratch, "bar_batches", [
        batch(1, "A", [(JUNE_3 - 1, 1.0), (JUNE_3, 2.0)]),
        batch(2, "A", [(JUNE_3, 3.0), (JUNE_3 + DAY, 4.0)]),
        batch(3, "B", [(JUNE_3 + DAY - 1, 5.0)]),
        batch(4, "A", [(JUNE_3, 9.0)], status="failed"),
    ])
    day = dt.date(2024, 6, 3)
    assert sorted(rows_of(prices.src_price_day(spark, scratch, date="2024-06-03"))) == [
        ("A", day, 3.0, 3.0, 3.0, 3.0, 10.0), ("B", day, 5.0, 5.0, 5.0, 5.0, 10.0),
    ]
    ranged = prices.src_price_range(spark, scratch, "A", "2024-06-03", "2024-06-04")
    assert sorted((x.timestamp_ms, x.open) for x in ranged.collect()) == [(JUNE_3, 3.0), (JUNE_3 + DAY, 4.0)]


def test_of_a_bar_time_listed_twice_the_greatest_values_count(spark, scratch):
    twice = batch(2, "A", [(JUNE_3, 3.0), (JUNE_3, 4.0), (None, 9.0)])
    land(spark, scratch, "bar_batches", [
        batch(1, "A", [(JUNE_3, 8.0)]), twice, twice, batch(3, None, [(JUNE_3, 5.0)]), batch(4, "EMPTY"),
        (5, "NULL", *WINDOW, T0, "ok", 1, None, [(JUNE_3, *[None] * 7)]), (6, "LOST", *WINDOW, T0, "ok", 1, None, None),
    ])
    found = [("A", 4.0), ("NULL", None), (None, 5.0)]
    assert sorted(((x.ticker, x.close) for x in prices.src_price_range(spark, scratch).collect()), key=repr) == sorted(found, key=repr)
    assert sorted(((x.ticker, x.close) for x in prices.src_price_day(spark, scratch, date="2024-06-03").collect()), key=repr) == sorted(found, key=repr)
    stored = prices.stored_prices(spark, scratch).select("ticker", "close", "ticker_key", "month")
    assert sorted(rows_of(stored)) == [("A", 4.0, "A", 202406), ("NULL", None, "NULL", 202406)]


@pytest.mark.parametrize("newest", [prices.src_price_range, prices.src_price_day, prices.stored_prices])
def test_bars_are_shuffled_without_columns_that_follow_from_their_key(spark, scratch, newest):
    land(spark, scratch, "bar_batches", [batch(1, "A", [(JUNE_3, 1.0)])])
    plan = newest(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning"):]
    assert not any(f"{column}#" in shuffled for column in ("day", "ticker_key", "month"))


def test_series_observations_are_the_latest_text(spark, scratch):
    values = [("DGS2", "2024-01-02", "4.1"), ("DGS2", "2024-01-02", "4.2"), ("DGS2", "2024-01-03", "."), ("DGS10", "2024-01-02", "3.9")]
    land(spark, scratch, "series_observations", [(i, 1, s, None, None, day, v) for i, (s, day, v) in enumerate(values)])
    assert sorted(rows_of(curves.src_series_observations(spark, scratch, limit=1))) == [
        ("DGS10", "2024-01-02", "3.9"), ("DGS2", "2024-01-02", "4.2"),
    ]
    assert curves.src_series_observations(spark, scratch, limit=None).count() == 3
    later = curves.src_series_observations(spark, scratch, "DGS2", observation_start="2024-01-03")
    assert rows_of(later) == [("DGS2", "2024-01-03", ".")]


def test_yield_range_is_newest_first_with_one_record_a_day(spark, scratch):
    records = [(1, 1, "2024-01-02", 1.0), (2, 1, "2024-01-02", 2.0), (3, 1, "2024-01-03", 3.0), (4, 2, "2024-01-03", 4.0), (5, 1, "2024-01-04", 5.0)]
    land(spark, scratch, "yield_records", [(i, curve, day, T0, y, *[None] * 10) for i, curve, day, y in records])
    found = yields.src_yields_range(spark, scratch, curve_id=1, end_date="2024-01-03")
    assert [(x.date.day, x.yield_1_month) for x in found.collect()] == [(3, 3.0), (2, 2.0)]


def test_statement_requests_and_report_dates(spark, scratch):
    quarters = json.dumps({"quarterlyReports": [{"fiscalDateEnding": x} for x in ("2024-03-31", "2023-12-31", "2024-03-31")]})
    land(spark, scratch, "statement_docs", [
        (1, "A", "CASH_FLOW", T0, 200, quarters), (2, "A", "CASH_FLOW", T0, 500, "down"), (3, "B", "EARNINGS", T0, 200, "{}"),
    ])
    found = statements.src_fundamentals(spark, scratch, ["A", "C"], ["CASH_FLOW", "UNKNOWN"])
    assert sorted((x.ticker, x.statement, x.doc_id, x.body) for x in found.collect()) == [
        ("A", "CASH_FLOW", 2, "down"), ("C", "CASH_FLOW", None, None),
    ]
    march, december = dt.date(2024, 3, 31), dt.date(2023, 12, 31)
    assert sorted(x[3:] for x in rows_of(statements.report_dates(spark, scratch))) == [(0, march), (1, december), (2, march)]


def test_code_lists_keep_the_first_row_of_a_code(spark, scratch):
    land(spark, scratch, "naics_list", [(11, " Farms T"), (11, "later"), (12, None)])
    land(spark, scratch, "sic_list", [(100, "office", "Farms"), (100, "other", "later")])
    land(spark, scratch, "sic_naics_map", [(100, "Farms", 11, "Crops"), (100, "Farms", 99, "unlisted"), (100, "later", 11, "later")])
    assert sorted(rows_of(classification.load_naics_codes(spark, scratch))) == [(11, " Farms T"), (12, None)]
    assert rows_of(classification.load_sic_codes(spark, scratch)) == [(100, "office", "Farms")]
    assert sorted(rows_of(classification.load_crosswalk(spark, scratch))) == [(100, "Farms", 11, "Crops"), (100, "Farms", 99, "unlisted")]


def test_audits_count_copies_of_a_row_once(spark, listed):
    land(spark, listed, "bar_batches", 2 * [batch(1, "A", [(JUNE_3, 1.0), (JUNE_3 + DAY, 1.0)])] + [batch(2, "A", [(JUNE_3, 2.0)])])
    details = [(1, "A", "stocks", "ok", 1, None, "{}", T0), (2, "A", "stocks", "ok", 1, None, "{}", T0), (3, "B", "stocks", "failed", 3, "x", None, T0)]
    land(spark, listed, "detail_responses", 2 * details)
    docs = [(1, "A", "EARNINGS", T0, 200, "{}"), (2, "A", "EARNINGS", T0, 200, "{} junk"), (3, "B", "EARNINGS", T0, 500, "{}")]
    land(spark, listed, "statement_docs", 2 * docs)
    land(spark, listed, "yield_records", 2 * [(1, 1, "2024-01-02", T0, *[None] * 11)])
    land(spark, listed, "series_observations", 2 * [(1, 1, "DGS2", None, None, "2024-01-02", "1")])
    land(spark, listed, "curve_catalog", 2 * [(1, 1, "curve", "USD", None, None, T0)] + [(2, 1, "renamed", "USD", None, None, T0)])
    assert sorted(rows_of(audits.ingest_summary(spark, listed))) == [
        ("bars", 2, 2, 3), ("details", 3, 2, 2), ("statements", 3, 2, 1), ("symbols", 5, 4, 7),
    ]
    assert sorted(rows_of(audits.duplicate_audit_all_tables(spark, listed))) == [
        ("bar_batches", 2, 1, 1), ("curve_catalog", 1, 1, 1), ("detail_responses", 1, 1, 1),
        ("series_observations", 1, 0, 0), ("statement_docs", 2, 1, 1), ("yield_records", 1, 0, 0),
    ]
