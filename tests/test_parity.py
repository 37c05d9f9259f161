"""Each job against SQL that states its result, on the small and the odd tables."""

import pytest

from sqlcheck import assert_same
from tidemark.plans import audits, classification, companies, curves, prices, statements, tickers, yields

JOBS = [
    (companies.company_industry, companies.COMPANY_INDUSTRY_SQL),
    (companies.company_industry_all, companies.COMPANY_INDUSTRY_ALL_SQL),
    (companies.load_company_details, companies.LOAD_COMPANY_DETAILS_SQL),
    (companies.project_company, companies.PROJECT_COMPANY_SQL),
    (companies.load_ticker_details, companies.LOAD_TICKER_DETAILS_SQL),
    (companies.src_ticker_details, companies.SRC_TICKER_DETAILS_SQL),
    (companies.src_ticker_details_batch, companies.SRC_TICKER_DETAILS_BATCH_SQL),
    (companies.list_tickers, companies.LIST_TICKERS_SQL),
    (companies.find_duplicates, companies.FIND_DUPLICATES_SQL),
    (companies.clean_company_duplicates, companies.CLEAN_COMPANY_DUPLICATES_SQL),
    (companies.export_csv, companies.LOAD_COMPANY_DETAILS_SQL),
    (classification.load_naics_codes, classification.LOAD_NAICS_CODES_SQL),
    (classification.load_sic_codes, classification.LOAD_SIC_CODES_SQL),
    (classification.load_crosswalk, classification.LOAD_CROSSWALK_SQL),
    (classification.scan_crosswalk, classification.SCAN_CROSSWALK_SQL),
    (prices.flatten_bars, prices.FLATTEN_BARS_SQL),
    (prices.load_price_history, prices.LOAD_PRICE_HISTORY_SQL),
    (prices.price_history, prices.PRICE_HISTORY_SQL),
    (prices.price_history_range, prices.PRICE_HISTORY_RANGE_SQL),
    (prices.src_price_range, prices.SRC_PRICE_RANGE_SQL),
    (prices.src_price_day, prices.SRC_PRICE_DAY_SQL),
    (prices.pending_symbols, prices.PENDING_SYMBOLS_SQL),
    (curves.clean_observations, curves.CLEAN_OBSERVATIONS_SQL),
    (curves.src_series_observations, curves.SRC_SERIES_OBSERVATIONS_SQL),
    (curves.load_treasury_curves, curves.LOAD_TREASURY_CURVES_SQL),
    (curves.curve_on_date, curves.CURVE_ON_DATE_SQL),
    (curves.curve_latest, curves.CURVE_LATEST_SQL),
    (curves.curve_page_counts, curves.CURVE_PAGE_COUNTS_SQL),
    (yields.unpivot_yields, yields.UNPIVOT_YIELDS_SQL),
    (yields.load_treasury_yields, yields.LOAD_TREASURY_YIELDS_SQL),
    (yields.load_curve_metadata, yields.LOAD_CURVE_METADATA_SQL),
    (yields.check_required, yields.CHECK_REQUIRED_SQL),
    (yields.check_foreign_key, yields.CHECK_FOREIGN_KEY_SQL),
    (yields.src_yields_on_date, yields.SRC_YIELDS_ON_DATE_SQL),
    (tickers.src_ticker_list, tickers.SRC_TICKER_LIST_SQL),
    (tickers.refresh_ticker_list, tickers.REFRESH_TICKER_LIST_SQL),
    (tickers.upsert_tickers, tickers.UPSERT_TICKERS_SQL),
    (tickers.list_indices, tickers.LIST_INDICES_SQL),
    (tickers.add_index, tickers.ADD_INDEX_SQL),
    (statements.stamp_snapshots, statements.STAMP_SNAPSHOTS_SQL),
    (statements.snapshot_financial_statements, statements.SNAPSHOT_FINANCIAL_STATEMENTS_SQL),
    (statements.src_fundamentals, statements.SRC_FUNDAMENTALS_SQL),
    (statements.report_dates, statements.REPORT_DATES_SQL),
    (audits.ingest_summary, audits.INGEST_SUMMARY_SQL),
    (audits.duplicate_audit_all_tables, audits.DUPLICATE_AUDIT_ALL_TABLES_SQL),
]

# Jobs whose row order is part of the result.
ORDERED = [
    (curves.curve_history, curves.CURVE_HISTORY_SQL),
    (curves.curve_page, curves.CURVE_PAGE_SQL),
    (yields.src_yields_range, yields.SRC_YIELDS_RANGE_SQL),
    (curves.pivot_curve, curves.PIVOT_CURVE_SQL),
    (curves.curve_last_n, curves.CURVE_LAST_N_SQL),
]


def _ids(pairs):
    return [job.__name__ for job, _ in pairs]


@pytest.mark.parametrize("landing", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=_ids(JOBS))
def test_job_matches_sql(spark, request, landing, job, sql):
    folder = request.getfixturevalue(landing)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("landing", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=_ids(ORDERED))
def test_ordered_job_matches_sql(spark, request, landing, job, sql):
    folder = request.getfixturevalue(landing)
    assert_same(job(spark, folder), folder, sql, ordered=True)
