"""Job behaviour beyond plain parity: lookups, request modes, failures, reloads."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, duck, rows_of
from tidemark.plans import classification, companies, curves, prices, tickers, yields
from tidemark.schemas import COMPANY_DETAILS, CURVES, TICKERS
from tidemark.warehouse import Warehouse


@pytest.fixture(scope="module")
def price_wh(spark, tiny):
    wh = Warehouse.fresh(spark, "test-prices")
    prices.load_price_history(spark, tiny, wh)
    return wh


@pytest.fixture(scope="module")
def curve_wh(spark, tiny):
    wh = Warehouse.fresh(spark, "test-curves")
    curves.load_treasury_curves(spark, tiny, wh)
    return wh


def _sorted(df):
    return sorted(rows_of(df), key=repr)


# --- prices ---------------------------------------------------------------------------


def test_price_lookup_ignores_case(spark, tiny, price_wh):
    upper = prices.price_history(spark, tiny, prices.DEFAULT_SYMBOL, warehouse=price_wh)
    lower = prices.price_history(spark, tiny, prices.DEFAULT_SYMBOL.lower(), warehouse=price_wh)
    assert upper.count() > 0
    assert _sorted(upper) == _sorted(lower)


def test_price_lookup_of_unknown_symbol(spark, tiny, price_wh):
    assert prices.price_history(spark, tiny, "NO-SUCH-SYMBOL", warehouse=price_wh).count() == 0
    with pytest.raises(LookupError):
        prices.price_history(spark, tiny, "NO-SUCH-SYMBOL", required=True, warehouse=price_wh)


def test_price_range_bounds(spark, tiny, price_wh):
    every = prices.price_history(spark, tiny, warehouse=price_wh)
    unbounded = prices.price_history_range(spark, tiny, start_date="", end_date=None, warehouse=price_wh)
    assert _sorted(every) == _sorted(unbounded)
    start, end = prices.DEFAULT_RANGE
    strict = prices.price_history_range(spark, tiny, start_date=start, end_date=end, warehouse=price_wh)
    whole = prices.price_history_range(
        spark, tiny, start_date=start, end_date=end, whole_end_day=True, warehouse=price_wh
    )
    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
    assert strict.count() == every.filter((F.col("date") >= lo) & (F.col("date") <= hi)).count()
    assert whole.count() == every.filter(
        (F.col("date") >= lo) & (F.to_date("date") <= F.lit(end).cast("date"))
    ).count()


def test_price_load_does_not_depend_on_session_zone(spark, tiny):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(prices.load_price_history(spark, tiny), tiny, prices.LOAD_PRICE_HISTORY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_price_reload_changes_nothing(spark, tiny):
    wh = Warehouse.fresh(spark, "test-price-reload")
    once = _sorted(prices.load_price_history(spark, tiny, wh))
    twice = _sorted(prices.load_price_history(spark, tiny, wh))
    assert once == twice


# --- curves ---------------------------------------------------------------------------


def test_curve_request_modes(spark, tiny, curve_wh):
    history = rows_of(curves.curve_history(spark, tiny, curve_wh))
    total = len(history)
    assert total > 3

    def page(**kw):
        return rows_of(curves.curve_page(spark, tiny, warehouse=curve_wh, **kw))

    def counts(**kw):
        return tuple(curves.curve_page_counts(spark, tiny, warehouse=curve_wh, **kw).first())

    assert page() == history
    assert counts() == (total, total, 0)
    assert page(offset=2) == history
    assert page(limit=2, offset=1) == history[1:3]
    assert counts(limit=2, offset=1) == (2, total, 1)
    assert page(limit=5, offset=total - 1) == history[-1:]
    assert counts(limit=5, offset=total - 1) == (1, total, total - 1)
    assert page(limit=5, offset=total + 3) == []
    assert counts(limit=5, offset=total + 3) == (0, total, total + 3)
    assert page(limit=0) == []
    assert page(latest_only=True) == history[:1]
    assert counts(latest_only=True) == (1, 1, 0)
    assert page(latest_only=True, limit=3, offset=2) == history[:1]
    assert counts(latest_only=True, limit=3, offset=2) == (1, total, 2)
    day = history[1][0]
    assert page(date=day, limit=1, offset=5, latest_only=True) == [history[1]]
    assert counts(date=day) == (1, 1, 0)
    assert counts(date=day, limit=4, offset=3) == (1, 1, 3)
    assert page(date="1900-01-01") == []
    with pytest.raises(LookupError):
        curves.curve_page(spark, tiny, date="1900-01-01", required=True, warehouse=curve_wh)


def test_curve_on_date_has_no_fallback(spark, tiny, curve_wh):
    assert curves.curve_on_date(spark, tiny, "1900-01-01", warehouse=curve_wh).count() == 0
    with pytest.raises(LookupError):
        curves.curve_on_date(spark, tiny, "1900-01-01", required=True, warehouse=curve_wh)


def test_curve_last_n_orders(spark, tiny, curve_wh):
    history = rows_of(curves.curve_history(spark, tiny, curve_wh))
    head = rows_of(curves.curve_last_n(spark, tiny, n=3, ascending=False, warehouse=curve_wh))
    tail = rows_of(curves.curve_last_n(spark, tiny, n=3, ascending=True, warehouse=curve_wh))
    assert head == history[:3]
    assert tail == history[:3][::-1]


def test_curve_reload_changes_nothing(spark, tiny, curve_wh):
    before = _sorted(curves.curve_history(spark, tiny, curve_wh))
    curves.load_treasury_curves(spark, tiny, curve_wh)
    assert _sorted(curves.curve_history(spark, tiny, curve_wh)) == before


# --- company details ------------------------------------------------------------------


def test_details_type_is_checked(spark, tiny):
    with pytest.raises(ValueError):
        companies.src_ticker_details(spark, tiny, companies.DEFAULT_TICKER, type="options")
    assert companies.src_ticker_details(spark, tiny, companies.DEFAULT_TICKER, type="STOCKS").count() == 1


def test_failed_latest_details_response_raises(spark, tiny):
    failed = duck(tiny).sql(
        """SELECT request_ticker FROM (
             SELECT *, row_number() OVER (PARTITION BY request_ticker ORDER BY response_id DESC) AS k
             FROM detail_responses) WHERE k = 1 AND status <> 'ok' LIMIT 1"""
    ).fetchall()
    if not failed:
        pytest.skip("no symbol whose latest response failed")
    with pytest.raises(RuntimeError):
        companies.src_ticker_details(spark, tiny, failed[0][0])
    with pytest.raises(RuntimeError):
        companies.load_ticker_details(spark, tiny, failed[0][0])
    with pytest.raises(LookupError):
        companies.src_ticker_details(spark, tiny, "NO-SUCH-SYMBOL")


def test_company_industry_lookup_ignores_case(spark, tiny):
    wh = Warehouse.fresh(spark, "test-companies")
    companies.load_company_details(spark, tiny, wh)
    classification.load_crosswalk(spark, tiny, wh)
    upper = companies.company_industry(spark, tiny, companies.DEFAULT_TICKER, warehouse=wh)
    lower = companies.company_industry(spark, tiny, companies.DEFAULT_TICKER.lower(), warehouse=wh)
    assert upper.count() > 0
    assert _sorted(upper) == _sorted(lower)
    with pytest.raises(LookupError):
        companies.company_industry(spark, tiny, "NO-SUCH-SYMBOL", required=True, warehouse=wh)


def test_cleaning_keeps_one_row_per_symbol_and_the_key(spark, odd):
    wh = Warehouse.fresh(spark, "test-clean")
    wh.append(COMPANY_DETAILS, companies.project_company(spark, odd))
    report = companies.find_duplicates(spark, odd, wh)
    assert companies.has_duplicates(report)
    cleaned = companies.clean_company_duplicates(spark, odd, wh)
    assert cleaned.count() == cleaned.select("ticker").distinct().count()
    assert not companies.has_duplicates(companies.find_duplicates_in(cleaned))


# --- symbol lists and curve metadata ---------------------------------------------------


def test_refresh_replaces_the_whole_table(spark, tiny):
    wh = Warehouse.fresh(spark, "test-refresh")
    stale = spark.createDataFrame([("ZZZ-STALE", "Old", "x", "us", True, "manual")], TICKERS.ddl)
    wh.replace(TICKERS, stale)
    table = tickers.refresh_ticker_list(spark, tiny, warehouse=wh)
    assert table.filter(F.col("ticker") == "ZZZ-STALE").count() == 0
    assert_same(table, tiny, tickers.REFRESH_TICKER_LIST_SQL)


def test_rejected_index_posts_change_nothing(spark, tiny):
    wh = Warehouse.fresh(spark, "test-posts")
    tickers.refresh_ticker_list(spark, tiny, warehouse=wh)
    tickers.add_index(spark, tiny, wh)
    after_first = _sorted(wh.read(TICKERS))
    again = tickers.add_index(spark, tiny, wh)
    assert again.filter("accepted").count() == 0
    assert _sorted(wh.read(TICKERS)) == after_first


def test_curve_creation_time_survives_reloads(spark, tiny):
    wh = Warehouse.fresh(spark, "test-curve-meta")
    first = {r.curve_id: r.created_at for r in yields.load_curve_metadata(spark, tiny, wh).collect()}
    second = {r.curve_id: r.created_at for r in yields.load_curve_metadata(spark, tiny, wh).collect()}
    assert first and first == second
    assert wh.read(CURVES).count() == len(first)
