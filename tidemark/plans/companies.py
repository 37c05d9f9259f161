"""Company details: decode details responses, load ``company_details``, and query
companies with their industries.

``company_details`` is keyed by the *requested* symbol exactly as requested ('abc' and
'ABC' are two companies); lookups by symbol ignore case and so may return both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_json_object
from tidemark.operators.merge import first_per_key, latest_per_key
from tidemark.plans.classification import LOAD_CROSSWALK_SQL, load_crosswalk
from tidemark.schemas import COMPANY_COLUMNS, COMPANY_DETAILS, SIC_TO_NAICS
from tidemark.sources.files import write_csv_table, read_csv_table
from tidemark.plans.tickers import symbol_records
from tidemark.sources.landing import read_landed
from tidemark.sources.payloads import (
    COMPANY_SOURCE_FIELDS,
    DETAIL_COLUMNS,
    check_detail_type,
    company_columns,
    decode_details,
    successful_details,
)
from tidemark.session import new_folder
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_TICKER = "EXGIV"

# The 11 company columns of a details body, and the test for a successful stock body.
_COMPANY_FIELDS_SQL = """
       request_ticker AS ticker,
       json_extract_string(body, '$.name') AS name,
       CAST(round_even(CAST(json_extract_string(body, '$.market_cap') AS DOUBLE), 0) AS BIGINT) AS market_cap,
       CAST(json_extract_string(body, '$.active') AS BOOLEAN) AS active,
       json_extract_string(body, '$.composite_figi') AS composite_figi,
       json_extract_string(body, '$.currency_name') AS base_currency,
       CAST(strptime(json_extract_string(body, '$.list_date'), '%Y-%m-%d') AS DATE) AS list_date,
       json_extract_string(body, '$.primary_exchange') AS primary_exchange,
       CAST(json_extract_string(body, '$.share_class_shares_outstanding') AS BIGINT) AS shares_outstanding,
       CAST(json_extract_string(body, '$.total_employees') AS BIGINT) AS total_employees,
       CAST(json_extract_string(body, '$.sic_code') AS INTEGER) AS sic_code
"""
_OK_OBJECT_SQL = "status = 'ok' AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'"

# One company row per successful stock-details response, no winner chosen.
PROJECT_COMPANY_SQL = f"""
SELECT response_id AS seq, {_COMPANY_FIELDS_SQL}
FROM detail_responses
WHERE lower(requested_type) = 'stocks' AND {_OK_OBJECT_SQL}
"""

LOAD_COMPANY_DETAILS_SQL = f"""
SELECT ticker, name, market_cap, active, composite_figi, base_currency, list_date,
       primary_exchange, shares_outstanding, total_employees, sic_code
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS _k
      FROM ({PROJECT_COMPANY_SQL}))
WHERE _k = 1
"""

LIST_TICKERS_SQL = f"SELECT DISTINCT ticker FROM ({LOAD_COMPANY_DETAILS_SQL})"

FIND_DUPLICATES_SQL = f"""
SELECT ticker, count(*) AS count FROM ({PROJECT_COMPANY_SQL}) GROUP BY ticker HAVING count(*) > 1
"""

CLEAN_COMPANY_DUPLICATES_SQL = f"""
SELECT ticker, name, market_cap, active, composite_figi, base_currency, list_date,
       primary_exchange, shares_outstanding, total_employees, sic_code
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS _k
      FROM ({PROJECT_COMPANY_SQL}))
WHERE _k = 1
"""

_INDUSTRY_SELECT = f"""
SELECT cd.*, x.naics_code, x.naics_description, x.sic_code AS mapped_sic_code, x.sic_description
FROM ({LOAD_COMPANY_DETAILS_SQL}) AS cd
LEFT JOIN ({LOAD_CROSSWALK_SQL}) AS x ON cd.sic_code = x.sic_code
"""

COMPANY_INDUSTRY_ALL_SQL = _INDUSTRY_SELECT

COMPANY_INDUSTRY_SQL = _INDUSTRY_SELECT + f"WHERE upper(cd.ticker) = upper('{DEFAULT_TICKER}')\n"

# Every details field of a body by name, values as landed.
_DETAIL_FIELDS_SQL = """
       request_ticker,
       json_extract_string(body, '$.ticker') AS ticker,
       json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.market') AS market,
       json_extract_string(body, '$.locale') AS locale,
       CAST(json_extract_string(body, '$.active') AS BOOLEAN) AS active,
       json_extract_string(body, '$.source_feed') AS source_feed,
       CAST(json_extract_string(body, '$.market_cap') AS DOUBLE) AS market_cap,
       json_extract_string(body, '$.composite_figi') AS composite_figi,
       json_extract_string(body, '$.currency_name') AS currency_name,
       json_extract_string(body, '$.list_date') AS list_date,
       json_extract_string(body, '$.primary_exchange') AS primary_exchange,
       CAST(json_extract_string(body, '$.share_class_shares_outstanding') AS BIGINT) AS share_class_shares_outstanding,
       CAST(json_extract_string(body, '$.total_employees') AS BIGINT) AS total_employees,
       json_extract_string(body, '$.sic_code') AS sic_code,
       json_extract_string(body, '$.cik') AS cik,
       json_extract_string(body, '$.description') AS description,
       json_extract_string(body, '$.type') AS type
"""

# The latest successful stock-details response per requested symbol, decoded.
SRC_TICKER_DETAILS_BATCH_SQL = f"""
SELECT {_DETAIL_FIELDS_SQL}
FROM (SELECT *, row_number() OVER (PARTITION BY request_ticker ORDER BY response_id DESC) AS _k
      FROM detail_responses
      WHERE lower(requested_type) = 'stocks' AND {_OK_OBJECT_SQL})
WHERE _k = 1
"""

# The latest response of the default symbol, if it succeeded.
_LATEST_DEFAULT_RESPONSE = f"""
(SELECT * FROM (SELECT * FROM detail_responses WHERE request_ticker = '{DEFAULT_TICKER}'
                ORDER BY response_id DESC LIMIT 1)
 WHERE {_OK_OBJECT_SQL})
"""

SRC_TICKER_DETAILS_SQL = f"SELECT {_DETAIL_FIELDS_SQL} FROM {_LATEST_DEFAULT_RESPONSE}"

LOAD_TICKER_DETAILS_SQL = f"SELECT {_COMPANY_FIELDS_SQL} FROM {_LATEST_DEFAULT_RESPONSE}"


# --- decoding -------------------------------------------------------------------------


def _stock_details(spark: SparkSession, landing: str) -> DataFrame:
    rows = read_landed(spark, landing, "detail_responses")
    return rows.filter((F.lower("requested_type") == "stocks") & successful_details(rows))


def project_company(spark: SparkSession, landing: str) -> DataFrame:
    """One 11-column company row per successful stock-details response, with
    ``seq`` (the response id); no winner is chosen per symbol."""
    d = decode_details(_stock_details(spark, landing), COMPANY_SOURCE_FIELDS)
    return d.select(F.col("response_id").alias("seq"), *company_columns(d))


def _latest_response(spark: SparkSession, landing: str, ticker: str) -> DataFrame:
    """The latest details response of one requested symbol, failing if there is none,
    it failed, or its body is not a JSON object."""
    rows = read_landed(spark, landing, "detail_responses").filter(F.col("request_ticker") == ticker)
    latest = rows.orderBy(F.col("response_id").desc()).limit(1)
    head = latest.select("status", is_json_object("body").alias("ok_body")).first()
    if head is None:
        raise LookupError(f"no details response for {ticker!r}")
    if head["status"] != "ok" or not head["ok_body"]:
        raise RuntimeError(f"latest details request for {ticker!r} failed (status {head['status']!r})")
    return latest


def src_ticker_details(
    spark: SparkSession, landing: str, ticker: str = DEFAULT_TICKER, type: str = "stocks"
) -> DataFrame:
    """The decoded details record of one requested symbol (exact match).

    Fails when the type is not stocks or indices, or when the symbol's latest response
    is missing, failed or not a JSON object. For an index only listing fields are set.
    """
    check_detail_type(type)
    return decode_details(_latest_response(spark, landing, ticker)).drop("response_id")


def src_ticker_details_batch(
    spark: SparkSession, landing: str, tickers: list[str] | None = None, report: bool = True
) -> DataFrame:
    """Decoded details for many symbols (default: every requested one).

    Per symbol the latest successful stock-details response wins; symbols without one
    are skipped. With ``report``, logs how many symbols were requested and found; the
    decoded rows are then saved once (a checkpoint) and the result reads them.
    """
    ok = _stock_details(spark, landing)
    if tickers is not None:
        wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)], "request_ticker string")
        ok = ok.join(wanted, "request_ticker", "left_semi")
    latest = latest_per_key(ok.select("request_ticker", "response_id", "body"), ["request_ticker"], ["response_id"])
    out = decode_details(latest).select("request_ticker", *DETAIL_COLUMNS)
    if report:
        # Decode once into the shared checkpoint folder: the count and the caller both
        # read the saved rows instead of decoding every response again.
        out = out.checkpoint(eager=True)
        requested = (
            len(set(tickers)) if tickers is not None
            else read_landed(spark, landing, "detail_responses").select("request_ticker").distinct().count()
        )
        log.info("details batch: %d/%d successful", out.count(), requested)
    return out


# --- loads ----------------------------------------------------------------------------


def load_company_details(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None, tickers: list[str] | None = None
) -> DataFrame:
    """Upsert ``company_details`` from the details responses, or from those of the requested ``tickers`` only.

    Failed and non-stock responses are skipped; per requested symbol the latest successful response wins, among
    those at hand and the one stored, and its row counts as a whole, NULLs included. So a landing folder may be
    loaded late or twice. Stored companies absent from the batch are kept.
    """
    wh = warehouse or Warehouse.fresh(spark, "companies")
    companies = project_company(spark, landing)
    if tickers is not None:
        companies = companies.filter(F.col("ticker").isin(tickers))
    return wh.merge(COMPANY_DETAILS, companies, version="seq")


def load_batch_ticker_details(
    spark: SparkSession, landing: str, tickers: list[str] | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest details of the listed symbols into ``company_details``.

    Without ``tickers``, the list is every symbol of the latest stocks listing run. Symbols without
    a successful response are skipped, and a stored row gives way to a later response only; the numbers of listed and loaded symbols are logged.
    """
    wh = warehouse or Warehouse.fresh(spark, "companies")
    if tickers is None:
        pages = read_landed(spark, landing, "symbol_pages").filter(F.col("market") == "stocks")
        latest = pages.agg(F.max("run_id").alias("run_id"))  # one row
        records = symbol_records(spark, landing).filter(F.col("page_market") == "stocks")
        listed = records.join(F.broadcast(latest), "run_id", "left_semi").select("ticker").distinct()
    else:
        listed = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)], "ticker string")
    companies = project_company(spark, landing).join(listed, "ticker", "left_semi")
    loaded = Observation("details_load")
    winners = latest_per_key(companies, ["ticker"], ["seq"]).observe(loaded, F.count("*").alias("symbols"))
    table = wh.merge(COMPANY_DETAILS, winners, version="seq")
    log.info("details load: %d symbols listed, %d successful", listed.count(), loaded.get["symbols"])
    return table


def load_ticker_details(
    spark: SparkSession,
    landing: str,
    ticker: str = DEFAULT_TICKER,
    type: str = "stocks",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load one symbol's latest details response into ``company_details``.

    Fails, leaving the table unchanged, when the type is unsupported or the latest
    response is missing, failed or not a JSON object. A stored row of a later response stays. Returns the symbol's row.
    """
    check_detail_type(type)
    wh = warehouse or Warehouse.fresh(spark, "companies")
    d = decode_details(_latest_response(spark, landing, ticker), COMPANY_SOURCE_FIELDS)
    row = d.select(F.col("response_id").alias("seq"), *company_columns(d))
    wh.merge(COMPANY_DETAILS, row, version="seq")
    return wh.read(COMPANY_DETAILS).filter(F.col("ticker") == ticker)


# --- queries --------------------------------------------------------------------------


def _industry_join(companies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    x = crosswalk.select(
        F.col("sic_code").alias("mapped_sic_code"), "sic_description", "naics_code", "naics_description"
    )
    joined = companies.join(
        x, companies["sic_code"] == x["mapped_sic_code"], "left"
    )
    return joined.select(*COMPANY_COLUMNS, "naics_code", "naics_description", "mapped_sic_code", "sic_description")


def _built(spark: SparkSession, landing: str, warehouse: Warehouse | None) -> Warehouse:
    if warehouse is not None:
        return warehouse
    wh = Warehouse.fresh(spark, "companies")
    load_company_details(spark, landing, wh)
    load_crosswalk(spark, landing, wh)
    return wh


def company_industry_all(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every company with each of its NAICS industries, one row per mapped code.

    A NULL or unmapped SIC code gives one row with NULL industry columns; companies are
    never dropped or merged.
    """
    wh = _built(spark, landing, warehouse)
    return _industry_join(wh.read(COMPANY_DETAILS), wh.read(SIC_TO_NAICS))


def company_industry(
    spark: SparkSession,
    landing: str,
    ticker: str = DEFAULT_TICKER,
    required: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Company rows of a symbol (ignoring case) with each of their NAICS industries.

    No match gives an empty result, or ``LookupError`` with ``required``.
    """
    if warehouse is None:
        # The symbol's own responses decide its row, so no company table is built for one lookup.
        warehouse = Warehouse.fresh(spark, "companies")
        load_crosswalk(spark, landing, warehouse)
        companies = COMPANY_DETAILS.conform(latest_per_key(project_company(spark, landing), ["ticker"], ["seq"]))
        companies = companies.select(*COMPANY_COLUMNS)
    else:
        companies = warehouse.read(COMPANY_DETAILS)
    companies = companies.filter(F.upper("ticker") == F.upper(F.lit(ticker)))
    out = _industry_join(companies, warehouse.read(SIC_TO_NAICS))
    if required and out.isEmpty():
        raise LookupError(f"no company {ticker!r}")
    return out


def company_details_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of each company's details with its period of validity.

    Successive accepted responses that agree in all columns are one version, valid from the
    fetch of the first until the next version; the newest has a NULL ``valid_to``.
    """
    details = decode_details(_stock_details(spark, landing), COMPANY_SOURCE_FIELDS, also=("fetched_at",))
    rows = details.select("response_id", "fetched_at", *company_columns(details))
    values = [c for c in COMPANY_COLUMNS if c != "ticker"]
    in_order = Window.partitionBy("ticker").orderBy("response_id")
    state = F.struct(*values)
    first = F.row_number().over(in_order) == 1
    versions = rows.withColumn("_new", first | ~state.eqNullSafe(F.lag(state).over(in_order))).filter("_new")
    return versions.select(
        "ticker", F.row_number().over(in_order).cast("bigint").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), *values,
    )


def list_tickers(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct symbols of ``company_details`` (not of ``tickers``), case kept."""
    wh = warehouse
    if wh is None:
        wh = Warehouse.fresh(spark, "companies")
        load_company_details(spark, landing, wh)
    return wh.read(COMPANY_DETAILS).select("ticker").distinct()


# --- duplicates and cleaning -------------------------------------------------------------


def find_duplicates_in(companies: DataFrame) -> DataFrame:
    """Symbols (exact) stored more than once, with their row counts."""
    return companies.groupBy("ticker").count().filter(F.col("count") > 1)


def has_duplicates(report: DataFrame) -> bool:
    """The duplicate flag: true if the report has any row."""
    return not report.isEmpty()


def _load_without_key(spark: SparkSession, landing: str, wh: Warehouse) -> None:
    wh.append(COMPANY_DETAILS, project_company(spark, landing))


def find_duplicates(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Symbols stored more than once in a company table loaded without a key.

    The table is loaded with one row per successful stock response; use
    ``has_duplicates`` on the result for the flag.
    """
    wh = warehouse
    if wh is None:
        wh = Warehouse.fresh(spark, "companies")
        _load_without_key(spark, landing, wh)
    report = find_duplicates_in(wh.read(COMPANY_DETAILS))
    log.info("company duplicates present: %s", has_duplicates(report))
    return report


def clean_company_duplicates(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    backup: str | None = None,
) -> DataFrame:
    """Audit repeated symbols, back the table up as CSV, keep the first loaded row per
    symbol and replace the table with the cleaned rows.

    The duplicate report (symbol, count) is stored whole among the warehouse's reports. The
    table keeps its key, so later upserts still apply by symbol.
    """
    wh = warehouse
    if wh is None:
        wh = Warehouse.fresh(spark, "companies")
        _load_without_key(spark, landing, wh)
    stored = wh.scan(COMPANY_DETAILS)
    report = wh.report("company_duplicates", find_duplicates_in(stored))
    log.info("company duplicates present: %s", has_duplicates(report))
    write_csv_table(stored.select(*COMPANY_COLUMNS), backup or new_folder(spark, "company-backup"))
    cleaned = first_per_key(stored, ["ticker"], ["seq"])
    return wh.replace(COMPANY_DETAILS, cleaned)


def export_csv(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None, out: str | None = None
) -> DataFrame:
    """Export ``company_details`` to a CSV folder with a header and read it back."""
    wh = warehouse
    if wh is None:
        wh = Warehouse.fresh(spark, "companies")
        load_company_details(spark, landing, wh)
    folder = out or new_folder(spark, "company-csv")
    write_csv_table(wh.read(COMPANY_DETAILS), folder)
    return read_csv_table(spark, folder, COMPANY_DETAILS.schema)
