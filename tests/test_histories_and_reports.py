"""Histories, versioned loads, reports and comparisons against rows worked out by hand.

Every landed row here is made up for the test.
"""

import datetime as dt
import json
import os

import pytest

from tidemark.plans import classification, companies, comparisons, curves, prices, research, statements, tickers, yields
from tidemark.schemas import COMPANY_DETAILS, LANDED, TREASURY_CURVES
from tidemark.warehouse import Warehouse

T0 = dt.datetime(2024, 6, 3, 12)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
JUNE_3 = 1717387200000  # 04:00 UTC, midnight in New York
DAY_MS = 86_400_000


def land(spark, folder, feed, rows):
    # One file, so that the rows keep their order.
    spark.createDataFrame(rows, LANDED[feed]).coalesce(1).write.parquet(os.path.join(folder, f"{feed}.parquet"))


def rows_of(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def detail(number, ticker, status="ok", kind="stocks", **body):
    return (number, ticker, kind, status, 1, None, json.dumps(body), T0 + number * HOUR)


def bars(batch_id, ticker, *days, status="ok", attempts=1, window=(T0.date(), T0.date())):
    """A batch with a bar for each (days after June 3rd, close)."""
    found = [(JUNE_3 + day * DAY_MS, 1.0, 1.0, 1.0, close, 5.0, 1.0, 1) for day, close in days]
    return (batch_id, ticker, *window, T0, status, attempts, None, found)


# --- companies ---


def test_company_history_joins_equal_neighbours_and_splits_on_return(spark, scratch):
    land(spark, scratch, "detail_responses", [
        detail(1, "A", name="Old"), detail(2, "A", name="Old"), detail(3, "A", status="failed", name="lost"),
        detail(4, "A", name="New"), detail(5, "A", name="Old"), detail(6, "a", name="other case"),
        detail(7, "A", kind="indices", name="no stock"), detail(8, "N"), detail(9, "N", name=None),
    ])
    found = companies.company_details_history(spark, scratch).select("ticker", "version", "valid_from", "valid_to", "name")
    at = [T0 + n * HOUR for n in range(10)]
    assert rows_of(found) == sorted([
        ("A", 1, at[1], at[4], "Old"), ("A", 2, at[4], at[5], "New"), ("A", 3, at[5], None, "Old"),
        ("a", 1, at[6], None, "other case"), ("N", 1, at[8], None, None),
    ], key=repr)


@pytest.fixture()
def two_landings(spark, scratch):
    """An older and a newer landing folder with responses for overlapping symbols."""
    older, newer = os.path.join(scratch, "older"), os.path.join(scratch, "newer")
    land(spark, older, "detail_responses", [detail(1, "A", name="old"), detail(2, "B", name="only old"), detail(3, "C", name="c")])
    land(spark, newer, "detail_responses", [detail(11, "A", name="new", sic_code="0100"), detail(12, "C", status="failed")])
    return older, newer


LOADS = {
    "all symbols": lambda spark, folder, wh: companies.load_company_details(spark, folder, wh),
    "listed symbols": lambda spark, folder, wh: companies.load_batch_ticker_details(spark, folder, ["A", "A", "B", "C", "Z"], wh),
}


@pytest.mark.parametrize("load", LOADS.values(), ids=LOADS)
@pytest.mark.parametrize("order", [(0, 1), (1, 0), (1, 0, 0)])
def test_company_loads_may_come_in_any_order(spark, two_landings, load, order):
    wh = Warehouse.fresh(spark, "test-order")
    for i in order:
        load(spark, two_landings[i], wh)
    found = wh.read(COMPANY_DETAILS).select("ticker", "name", "sic_code")
    assert rows_of(found) == [("A", "new", 100), ("B", "only old", None), ("C", "c", None)]


def test_single_symbol_load_does_not_undo_a_later_response(spark, two_landings):
    older, newer = two_landings
    wh = Warehouse.fresh(spark, "test-single")
    companies.load_ticker_details(spark, newer, "A", warehouse=wh)
    assert companies.load_ticker_details(spark, older, "A", warehouse=wh).first().name == "new"
    with pytest.raises(RuntimeError, match="failed"):
        companies.load_ticker_details(spark, newer, "C", warehouse=wh)
    assert wh.read(COMPANY_DETAILS).count() == 1


def test_batch_load_takes_the_symbols_of_the_latest_stock_listing(spark, scratch):
    def page(number, run, market, symbols, status="ok"):
        return (number, run, market, 1, status, T0, json.dumps({"results": [{"ticker": s, "market": market} for s in symbols]}))

    land(spark, scratch, "symbol_pages", [
        page(1, 1, "stocks", ["GONE"]), page(2, 2, "stocks", ["A", "MISSING"]), page(3, 2, "stocks", ["B"], "failed"),
        page(4, 3, "indices", ["I:X"]),
    ])
    land(spark, scratch, "detail_responses", [detail(n, t, name=t) for n, t in enumerate(["GONE", "A", "B", "I:X"])])
    assert [r.ticker for r in companies.load_batch_ticker_details(spark, scratch).collect()] == ["A"]


def test_details_batch_keeps_the_last_success_and_skips_failures(spark, scratch):
    land(spark, scratch, "detail_responses", [
        detail(1, "A", name="first"), detail(2, "A", name="second", market_cap=1.5), detail(3, "A", status="failed"),
        detail(4, "B", status="failed"), detail(5, "a", name="other case"),
    ])
    found = companies.src_ticker_details_batch(spark, scratch).select("request_ticker", "name", "market_cap")
    assert rows_of(found) == [("A", "second", 1.5), ("a", "other case", None)]
    assert [r.name for r in companies.src_ticker_details_batch(spark, scratch, ["a", "B"], report=False).collect()] == ["other case"]


def test_distinct_symbols_keep_their_case(spark, scratch):
    land(spark, scratch, "detail_responses", [detail(1, "A"), detail(2, "A"), detail(3, "a"), detail(4, "B", status="failed")])
    assert rows_of(companies.list_tickers(spark, scratch)) == [("A",), ("a",)]


def test_listing_returns_every_market(spark):
    wh = Warehouse.fresh(spark, "test-indices")
    rows = [("A", "a", "stocks", "us", True, None), ("I:X", "x", "indices", "us", None, "feed")]
    wh.append(tickers.TICKERS, spark.createDataFrame(rows, tickers.TICKERS.ddl))
    assert rows_of(tickers.list_indices(spark, "unused", wh)) == rows


# --- prices ---


def test_planned_requests_are_marked_by_exact_symbol_and_window(spark, scratch):
    first, second = (T0.date(), T0.date()), (T0.date(), (T0 + DAY).date())
    land(spark, scratch, "price_requests", [
        (1, 202401, "A", *first, T0 + HOUR), (2, 202401, "A", *first, T0), (3, 202401, "A", *second, T0),
        (4, 202401, "a", *first, T0), (5, 202402, "A", *first, T0), (6, 202401, "TRIED", *first, T0), (7, 202401, "TWICE", *first, T0),
    ])
    land(spark, scratch, "bar_batches", [
        bars(1, "A", window=first), bars(2, "TRIED", status="failed", attempts=3, window=first),
        bars(3, "TWICE", status="failed", attempts=2, window=first),
    ])
    wh = Warehouse.fresh(spark, "test-requests")
    found = prices.price_requests_run(spark, scratch, 202401, wh)
    assert rows_of(found) == sorted([
        (202401, "A", *first, T0, True), (202401, "A", *second, T0, False), (202401, "a", *first, T0, False),
        (202401, "TRIED", *first, T0, True), (202401, "TWICE", *first, T0, False),
    ], key=repr)
    assert prices.price_requests_run(spark, scratch, 7).count() == 0
    assert prices.price_requests_run(spark, scratch, warehouse=wh).count() == 6


def test_gaps_count_days_on_which_others_traded(spark, scratch):
    land(spark, scratch, "bar_batches", [
        bars(1, "ALL", *((day, 1.0) for day in (0, 1, 2, 3, 4, 7, 8))),  # no bar of any symbol on days 5 and 6
        bars(2, "HOLES", (0, 1.0), (2, 1.0), (8, 1.0)), bars(3, "LATE", (7, 1.0), (8, None)), bars(4, "ONE", (3, 1.0)),
    ])
    day = [T0.date() + n * DAY for n in range(9)]
    assert rows_of(prices.price_coverage_gaps(spark, scratch)) == [("HOLES", day[1], day[1], 1), ("HOLES", day[3], day[7], 3)]


def test_industry_returns_weigh_companies_equally(spark, scratch):
    land(spark, scratch, "bar_batches", [
        bars(1, "A", (0, 10.0), (1, 99.0), (2, 11.0)), bars(2, "B", (0, 0.0), (1, 10.0), (2, 13.0), (30, 5.0)),
        bars(3, "NONE", (0, 4.0)), bars(4, "UNKNOWN", (0, 1.0)),
    ])
    land(spark, scratch, "detail_responses", [detail(1, "A", sic_code="100"), detail(2, "B", sic_code="0100"), detail(3, "NONE")])
    land(spark, scratch, "sic_naics_map", [(100, "Farms", 111, "Crops"), (100, "Farms", 112, "Cattle"), (100, "Farms", 111, "again")])
    land(spark, scratch, "naics_list", [(111, "Crops")])
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    found = [(*r[:4], round(r[4], 12)) for r in rows_of(comparisons.industry_monthly_returns(spark, scratch))]
    assert found == sorted([
        (111, "Crops", june, 2, 0.2), (112, None, june, 2, 0.2), (111, "Crops", july, 1, 0.0), (112, None, july, 1, 0.0),
        (None, None, june, 1, 0.0),
    ], key=repr)


# --- curves and yields ---


def observation(number, series, date, value):
    return (number, 1, series, "2024-06-03", "2024-06-03", date, value)


def record(number, curve, date, one_month=None, ten_year=None):
    return (number, curve, date, T0, one_month, *[None] * 7, ten_year, None, None)


def test_curves_load_into_a_named_table_and_leave_the_usual_one(spark, scratch):
    land(spark, scratch, "series_observations", [observation(1, "DGS2", "2024-01-02", "4.25"), observation(2, "DGS7", "2024-01-03", "1.0")])
    wh = Warehouse.fresh(spark, "test-named")
    found = curves.load_treasury_curves(spark, scratch, wh, table_name="curves_of_june")
    assert [(r.date.isoformat(), r.DGS2, r.DGS10) for r in found.collect()] == [("2024-01-02", 4.25, None)]
    assert wh.exists("curves_of_june") and not wh.exists(TREASURY_CURVES.name)
    assert rows_of(curves.load_named_treasury_curves(spark, scratch)) == rows_of(found)


def test_latest_curve_may_be_empty(spark, scratch):
    land(spark, scratch, "series_observations", [observation(1, "DGS2", "2024-01-02", "4.25"), observation(2, "DGS2", "2024-01-03", ".")])
    (row,) = curves.curve_latest(spark, scratch).collect()
    assert row.date == dt.date(2024, 1, 3) and row.DGS2 is None


def test_both_treasury_feeds_side_by_side(spark, scratch):
    land(spark, scratch, "curve_catalog", [(1, 1, "US", "USD", None, None, T0), (2, 2, "DE", "EUR", None, None, T0)])
    land(spark, scratch, "yield_records", [record(1, 1, "2024-01-02", 5.5, 4.0), record(2, 1, "2024-01-03", 5.0), record(3, 2, "2024-01-02", 1.0)])
    land(spark, scratch, "series_observations", [
        observation(1, "DGS1MO", "2024-01-02", "5.25"), observation(2, "DGS10", "2024-01-02", "."), observation(3, "DGS2", "2024-01-04", "3.5"),
    ])
    day = [dt.date(2024, 1, n) for n in range(5)[1:]]
    assert rows_of(comparisons.reconcile_treasury_feeds(spark, scratch)) == sorted([
        (day[1], "1M", 5.5, 5.25, 0.25), (day[1], "10Y", 4.0, None, None), (day[2], "1M", 5.0, None, None), (day[3], "2Y", None, 3.5, None),
    ], key=repr)
    assert len(rows_of(comparisons.reconcile_treasury_feeds(spark, scratch, curve_id=9))) == 2


def test_yield_records_by_date_in_long_form_and_checked(spark, scratch):
    land(spark, scratch, "curve_catalog", [(1, 1, "US", "USD", None, None, T0), (2, None, None, "EUR", None, None, T0)])
    land(spark, scratch, "yield_records", [record(1, 1, "2024-01-02", 5.5), record(2, 1, "2024-01-02", 0.0, -0.5), record(3, 2, "2024-01-02")])
    (row,) = yields.src_yields_on_date(spark, scratch, "2024-01-02").collect()
    assert (row.yield_1_month, row.yield_10_year, row.yield_2_year) == (0.0, -0.5, None)
    assert yields.src_yields_on_date(spark, scratch, "2024-01-01").count() == 0
    day = dt.date(2024, 1, 2)
    assert rows_of(yields.unpivot_yields(spark, scratch)) == sorted(
        [(1, 1, day, "1M", 5.5), (2, 1, day, "1M", 0.0), (2, 1, day, "10Y", -0.5)], key=repr
    )
    assert rows_of(yields.check_required(spark, scratch)) == [("curve_catalog", 2, "curve_id"), ("curve_catalog", 2, "name")]


def test_crosswalk_is_read_as_stored(spark, scratch):
    rows = [(100, "Farms ", 111, None), (100, "Farms ", 111, None), (9, "x", 1, "T")]
    land(spark, scratch, "sic_naics_map", rows)
    assert rows_of(classification.scan_crosswalk(spark, scratch)) == sorted(rows, key=repr)


# --- statements ---


def document(number, fetched, ticker="A", **body):
    return (number, ticker, "CASH_FLOW", fetched, 200, json.dumps(body))


def report(day, **figures):
    return {"fiscalDateEnding": day, "reportedCurrency": "USD", **figures}


OLD = [
    document(1, T0, annualReports=[report("2023-12-31", cash="1.5", debt="2", gone="3"), report("2023-12-31", cash="9")],
             quarterlyReports=[report("2023-09-30", cash="7")]),
    document(2, T0, "EMPTIED", annualReports=[report("2023-12-31", cash="1")]),
]
NEW = [
    document(3, T0 + DAY, annualReports=[report("2023-12-31", cash="None", debt="-2.50", odd="1e3"), report("soon", cash="1")]),
    document(4, T0 + DAY, "EMPTIED", annualReports=[report("2023-12-31")]),
]


@pytest.mark.parametrize("order", [[OLD + NEW], [OLD, NEW], [NEW, OLD], [NEW, OLD, NEW]], ids=["once", "in order", "late", "again"])
def test_a_whole_report_counts_however_documents_arrive(spark, scratch, order):
    wh = Warehouse.fresh(spark, "test-reports")
    for i, docs in enumerate(order):
        land(spark, os.path.join(scratch, str(i)), "statement_docs", docs)
        found = statements.load_financial_reports(spark, os.path.join(scratch, str(i)), wh)
    year, quarter = dt.date(2023, 12, 31), dt.date(2023, 9, 30)
    assert rows_of(found) == sorted([
        ("A", "CASH_FLOW", "annual", year, "cash", "USD", None), ("A", "CASH_FLOW", "annual", year, "debt", "USD", -2.5),
        ("A", "CASH_FLOW", "quarterly", quarter, "cash", "USD", 7.0),
    ], key=repr)
    assert rows_of(wh.read("financial_reports")) == rows_of(found)
    rejected = [r.tableName for r in spark.sql(f"SHOW TABLES IN {wh.database} LIKE 'rejected_figures*'").collect()]
    reported = {tuple(r) for name in rejected for r in spark.table(f"{wh.database}.{name}").collect()}
    assert reported == {(3, "odd"), (3, "fiscalDateEnding")}


# --- restatements, plans, listings and research ---


def test_restatements_compare_each_bar_with_the_one_before(spark, scratch):
    again = bars(3, "A", (0, 1.0), (1, 9.0), (1, 2.0))
    land(spark, scratch, "bar_batches", [
        bars(1, "A", (0, 1.0), (1, 1.0)), bars(2, "A", (0, 1.5)), again, again, bars(4, "a", (0, 7.0)), bars(5, "A", (0, 8.0), status="failed"),
    ])
    found = prices.price_restatements(spark, scratch).select("ticker", "date", "batch_id", "old_close", "new_close", "old_volume")
    at = [dt.datetime(2024, 6, 3, 4), dt.datetime(2024, 6, 4, 4)]
    assert rows_of(found) == [("A", at[0], 2, 1.0, 1.5, 5), ("A", at[0], 3, 1.5, 1.0, 5), ("A", at[1], 3, 1.0, 2.0, 5)]


def listing(number, run, *symbols, market="stocks", status="ok"):
    """A page of (symbol, name) records."""
    records = [{"ticker": s, "name": n, "market": market, "active": s != "OFF"} for s, n in symbols]
    return (number, run, market, 1, status, T0, json.dumps({"results": records}))


def test_fetch_plan_holds_the_weekdays_that_no_batch_covers(spark, scratch):
    land(spark, scratch, "symbol_pages", [listing(1, 1, ("A", "a"), ("NEW", "n"), ("OFF", "o"), ("ALL", "x"))])
    day = dt.date
    land(spark, scratch, "bar_batches", [
        bars(1, "A", window=(day(2020, 1, 1), day(2024, 5, 24))),  # up to a Friday
        bars(2, "A", window=(day(2024, 6, 1), day(2024, 6, 2))),  # a weekend only
        bars(3, "A", window=(day(2024, 6, 6), day(2024, 6, 6))), bars(4, "A", window=(day(2024, 6, 3), day(2024, 6, 3)), status="failed"),
        bars(5, "ALL", window=(day(2022, 1, 1), day(2024, 6, 7))), bars(6, "a", window=(day(2022, 1, 1), day(2024, 6, 9))),
    ])
    assert rows_of(prices.plan_price_fetch(spark, scratch)) == [  # up to Sunday, June 9th
        ("A", day(2024, 5, 27), day(2024, 6, 5), 8), ("A", day(2024, 6, 7), day(2024, 6, 7), 1), ("NEW", day(2022, 6, 9), day(2024, 6, 7), 522),
    ]


def test_listing_changes_between_neighbouring_runs(spark, scratch):
    land(spark, scratch, "symbol_pages", [
        listing(1, 1, ("A", "a"), ("GONE", "g"), ("SAME", "s")), listing(2, 3, ("A", "old"), ("SAME", "s"), ("NEW", None), ("A", "b")),
        listing(3, 5, ("A", "b"), ("SAME", "s")), listing(4, 5, ("NEW", None), status="failed"), listing(5, 9, ("I:X", "x"), market="indices"),
    ])
    assert rows_of(tickers.listing_changes(spark, scratch)) == sorted([
        ("stocks", 3, "A", "changed", ["name"], True), ("stocks", 3, "GONE", "removed", None, True),
        ("stocks", 3, "NEW", "added", None, True), ("stocks", 5, "NEW", "removed", None, False),
    ], key=repr)


def test_beta_of_a_stock_that_moves_twice_as_much(spark, scratch):
    land(spark, scratch, "bar_batches", [
        bars(1, "I:QMX100", (0, 100.0), (1, 110.0), (2, 99.0), (4, 99.0)), bars(2, "TWICE", (0, 100.0), (1, 120.0), (2, 96.0), (3, 5.0)),
        bars(3, "FLAT", (0, 2.0), (1, 2.0), (2, 2.0)), bars(4, "SHORT", (1, 2.0), (2, 3.0)), bars(5, "NONE", (1, 2.0)),
    ])
    found = {r.ticker: (r.returns, r.beta and round(r.beta, 5), r.correlation and round(r.correlation, 5)) for r in research.stock_betas(spark, scratch).collect()}
    assert found == {"TWICE": (2, 2.0, 1.0), "FLAT": (2, 0.0, None), "SHORT": (1, None, None)}


def test_valuation_needs_four_quarters_in_one_currency(spark, scratch):
    def reports(number, ticker, statement, *quarters):
        return (number, ticker, statement, T0, 200, json.dumps({"quarterlyReports": [report(day, **figures) for day, figures in quarters]}))

    days = ["2024-03-31", "2023-12-31", "2023-09-30", "2023-06-30", "2023-03-31"]
    income = [(day, {"totalRevenue": "100", "netIncome": "10"}) for day in days]
    land(spark, scratch, "statement_docs", [
        reports(1, "A", "INCOME_STATEMENT", *income), reports(2, "A", "BALANCE_SHEET", (days[0], {"totalShareholderEquity": "50"})),
        reports(3, "GAP", "INCOME_STATEMENT", *income[:3], income[4]), reports(4, "LOSS", "INCOME_STATEMENT", *[(d, {"totalRevenue": "5", "netIncome": "-1"}) for d in days]),
    ])
    land(spark, scratch, "detail_responses", [detail(1, "A", name="a", market_cap=400.0, currency_name="usd"), detail(2, "LOSS", market_cap=1.0, currency_name="eur")])
    day = dt.date(2024, 3, 31)
    assert rows_of(research.company_valuation(spark, scratch)) == sorted([
        ("A", "a", day, "USD", 400.0, 40.0, 50.0, 400, 0.1, 10.0, 8.0), ("GAP", None, day, "USD", None, None, None, None, None, None, None),
        ("LOSS", None, day, "USD", 20.0, -4.0, None, 1, -0.2, None, None),
    ], key=repr)


def test_momentum_ranks_by_past_and_measures_the_next_month(spark, scratch):
    # Closes in June, July and August; day 0 is June 3rd.
    land(spark, scratch, "bar_batches", [
        bars(1, "DOWN", (0, 50.0), (1, 10.0), (40, 5.0), (70, 10.0)), bars(2, "UP", (0, 10.0), (40, 20.0)), bars(3, "I:X", (0, 1.0), (40, 2.0)),
    ])
    july, august = dt.date(2024, 7, 1), dt.date(2024, 8, 1)
    assert rows_of(research.momentum_portfolios(spark, scratch, months=1)) == [(july, 1, 1, 1.0), (july, 2, 1, None), (august, 1, 1, None)]


def test_momentum_needs_a_close_in_the_exact_month_and_skips_odd_bars(spark, scratch):
    # Days 30, 60, 92, 184, 215 and 245 lie in July, August, September, December, January and February.
    twice, untimed = bars(3, "TWICE", (0, 10.0), (0, 20.0), (30, 40.0), (60, 20.0)), (None, 1.0, 1.0, 1.0, 9.0, 5.0, 1.0, 1)
    land(spark, scratch, "bar_batches", [
        bars(1, "GAP", (0, 10.0), (60, 20.0), (92, 30.0)), bars(2, "YEAR", (184, 10.0), (215, 20.0), (245, 30.0)), twice, twice,
        bars(4, "ODD", (0, 10.0), (1, 0.0), (2, None), (3, float("nan")), (4, float("inf")), (30, 5.0), (31, 9.0)),
        bars(5, "ODD", (31, -1.0)), bars(6, "MID", (0, 10.0), (30, 30.0)), bars(7, None, (0, 1.0), (30, 2.0)), bars(8, "EMPTY"),
        bars(9, "FAILED", (0, 1.0), (30, 2.0), status="failed"), (*bars(10, "YEAR")[:-1], [untimed]),
    ])
    july, september = dt.date(2024, 7, 1), dt.date(2024, 9, 1)
    assert rows_of(research.momentum_portfolios(spark, scratch, months=1)) == [
        (july, 1, 1, None), (july, 2, 1, -0.5), (july, 3, 1, None), (dt.date(2024, 8, 1), 1, 1, None),
        (september, 1, 1, None), (dt.date(2025, 1, 1), 1, 1, 0.5), (dt.date(2025, 2, 1), 1, 1, None),
    ]
    assert rows_of(research.momentum_portfolios(spark, scratch, months=3)) == [(september, 1, 1, None)]


def test_momentum_reads_the_bars_once(spark, scratch):
    land(spark, scratch, "bar_batches", [bars(1, "A", (0, 1.0), (30, 2.0))])
    plan = research.momentum_portfolios(spark, scratch)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
