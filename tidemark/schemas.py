"""Schemas of the landed feed tables and of the stored tables, with their keys.

Landed tables are the raw responses of the market-data feeds as the loads receive
them. Stored tables are the typed, keyed tables the loads maintain. Every schema is
declared, so no job pays for (or depends on) schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# --- landed feed tables -----------------------------------------------------------

BAR_STRUCT = (
    "struct<timestamp:bigint,open:double,high:double,low:double,close:double,"
    "volume:double,vwap:double,transactions:bigint>"
)

LANDED = {
    "price_requests": (
        "request_id bigint, run_id bigint, ticker string, window_start date, window_end date, planned_at timestamp_ntz"
    ),
    "feed_requests": (
        "request_id bigint, feed string, request_key string, params string, planned_at timestamp_ntz, "
        "replies array<struct<error: string, body: string>>"
    ),
    "bar_batches": (
        "batch_id bigint, ticker string, window_start date, window_end date, "
        "fetched_at timestamp_ntz, status string, attempts int, error string, "
        f"bars array<{BAR_STRUCT}>"
    ),
    "detail_responses": (
        "response_id bigint, request_ticker string, requested_type string, status string, "
        "attempts int, error string, body string, fetched_at timestamp_ntz"
    ),
    "symbol_pages": (
        "page_id bigint, run_id bigint, market string, page_no int, status string, "
        "fetched_at timestamp_ntz, body string"
    ),
    "curve_catalog": (
        "load_id bigint, curve_id bigint, name string, currency string, country string, "
        "description string, loaded_at timestamp_ntz"
    ),
    "yield_records": (
        "record_id bigint, curve_id bigint, date string, fetched_at timestamp_ntz, "
        "yield_1_month double, yield_3_month double, yield_6_month double, yield_1_year double, "
        "yield_2_year double, yield_3_year double, yield_5_year double, yield_7_year double, "
        "yield_10_year double, yield_20_year double, yield_30_year double"
    ),
    "series_observations": (
        "obs_id bigint, fetch_id bigint, series_id string, realtime_start string, "
        "realtime_end string, date string, value string"
    ),
    "statement_docs": (
        "doc_id bigint, ticker string, statement string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "index_posts": (
        "post_id bigint, indice string, name string, market string, locale string, "
        "active boolean, source_feed string, posted_at timestamp_ntz"
    ),
    "naics_list": "naics_code bigint, naics_title string",
    "sic_list": "sic_code bigint, office string, industry string",
    "sic_naics_map": (
        "sic_code bigint, sic_description string, naics_code bigint, naics_description string"
    ),
}

# --- payloads inside landed bodies ------------------------------------------------

# Fields of a company-details body (a stock record or an index listing record).
DETAIL_FIELDS = (
    "ticker string, name string, market string, locale string, active boolean, "
    "source_feed string, market_cap double, composite_figi string, currency_name string, "
    "list_date string, primary_exchange string, share_class_shares_outstanding bigint, "
    "total_employees bigint, sic_code string, cik string, description string, type string"
)

# The symbol records of a listing page.
SYMBOL_PAGE = (
    "results array<struct<ticker:string,name:string,market:string,locale:string,"
    "active:boolean,source_feed:string>>"
)

# Wide yield columns as landed, and their maturity labels, in curve order.
YIELD_LABELS = [
    ("yield_1_month", "1M"),
    ("yield_3_month", "3M"),
    ("yield_6_month", "6M"),
    ("yield_1_year", "1Y"),
    ("yield_2_year", "2Y"),
    ("yield_3_year", "3Y"),
    ("yield_5_year", "5Y"),
    ("yield_7_year", "7Y"),
    ("yield_10_year", "10Y"),
    ("yield_20_year", "20Y"),
    ("yield_30_year", "30Y"),
]
YIELD_COLUMNS = [c for c, _ in YIELD_LABELS]

# Daily Treasury constant-maturity series stored in the wide curve table, in column order.
CURVE_SERIES = ["DGS1MO", "DGS3MO", "DGS6MO", "DGS1", "DGS2", "DGS5", "DGS10", "DGS30"]
# All daily Treasury series the observation feed carries.
ALL_SERIES = CURVE_SERIES + ["DGS3", "DGS7", "DGS20"]

# Financial statements the fundamentals feed serves; "ALL" means these five.
STATEMENTS = ["INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW", "EARNINGS", "OVERVIEW"]

# --- stored tables ------------------------------------------------------------------


def ddl_names(ddl: str) -> list[str]:
    """Column names of a flat ``name type, ...`` DDL string (read without Spark)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its public schema and key, plus how it is laid out on storage.

    ``hidden`` columns are stored but not part of the table's public schema (a version
    used by conditional merges, a partition column, a search key); ``partition_by``
    names stored columns to partition the files by; ``sort_by`` orders rows inside
    each file so Parquet min/max statistics can skip row groups. ``spread_partitions``
    marks tables of many small partitions, whose writes are spread over a fixed number
    of tasks rather than sized by bytes.
    """

    name: str
    ddl: str
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    hidden: dict[str, str] = field(default_factory=dict)
    derive: dict[str, object] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    spread_partitions: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return ddl_names(self.ddl)

    @property
    def stored_ddl(self) -> str:
        extra = ", ".join(f"{n} {t}" for n, t in self.hidden.items())
        return f"{self.ddl}, {extra}" if extra else self.ddl

    @property
    def stored_schema(self) -> StructType:
        return StructType.fromDDL(self.stored_ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the stored columns by name with their declared types.

        Hidden columns with a derivation are computed here; others must be present.
        """
        cols: list[Column] = []
        for f_ in self.stored_schema.fields:
            if f_.name in self.derive:
                expr = self.derive[f_.name]
                col = expr() if callable(expr) else expr
            else:
                col = F.col(f_.name)
            cols.append(col.cast(f_.dataType).alias(f_.name))
        return df.select(*cols)


TICKERS = TableSpec(
    "tickers",
    "ticker string, name string, market string, locale string, active boolean, source_feed string",
    keys=("ticker",),
)

COMPANY_DETAILS = TableSpec(
    "company_details",
    "ticker string, name string, market_cap bigint, active boolean, composite_figi string, "
    "base_currency string, list_date date, primary_exchange string, shares_outstanding bigint, "
    "total_employees bigint, sic_code int",
    keys=("ticker",),
    # The response a row was decoded from: the load order of the row.
    hidden={"seq": "bigint"},
)
COMPANY_COLUMNS = COMPANY_DETAILS.columns

# Daily bars: partitioned by calendar month (``yyyymm``), so a daily load rewrites one
# month and date bounds prune to the months they cover; sorted by the upper-cased symbol
# so a case-insensitive symbol lookup is a pushed-down equality on ``ticker_key``;
# ``batch_id`` is the version that decides which landed bar a stored row came from.
PRICE_DATA = TableSpec(
    "price_data",
    "ticker string, date timestamp_ntz, open float, high float, low float, close float, "
    "volume bigint",
    keys=("ticker", "date"),
    hidden={"batch_id": "bigint", "ticker_key": "string", "month": "int"},
    derive={
        "ticker_key": lambda: F.upper("ticker"),
        "month": lambda: F.year("date") * 100 + F.month("date"),
    },
    partition_by=("month",),
    sort_by=("ticker_key", "date"),
)

CURVES = TableSpec(
    "curves",
    "curve_id int, name string, currency string, country string, description string, "
    "created_at timestamp_ntz",
    keys=("curve_id",),
    required=("curve_id", "name", "currency"),
    hidden={"load_id": "bigint"},
)

TREASURY_YIELDS = TableSpec(
    "treasury_yields",
    "curve_id int, date date, maturity string, yield float",
    keys=("curve_id", "date", "maturity"),
    required=("curve_id", "date", "maturity"),
    # A load rewrites only the years its records touch.
    hidden={"record_id": "bigint", "year": "int"},
    derive={"year": lambda: F.year("date")},
    partition_by=("year",),
    sort_by=("curve_id", "date"),
)

TREASURY_CURVES = TableSpec(
    "treasury_curves",
    "date date, " + ", ".join(f"{s} float" for s in CURVE_SERIES),
    keys=("date",),
    hidden={"year": "int"},
    derive={"year": lambda: F.year("date")},
    partition_by=("year",),
    sort_by=("date",),
)

# Long form of the curve table with the observation each cell came from; the streamed
# curve load keeps it so a late observation can be compared with the stored one.
CURVE_CELLS = TableSpec(
    "treasury_curve_cells",
    "series_id string, date date, obs_id bigint, value float",
    keys=("series_id", "date"),
    hidden={"year": "int"},
    derive={"year": lambda: F.year("date")},
    partition_by=("year",),
)

PRICE_REQUESTS = TableSpec(
    "price_requests",
    "run_id bigint, ticker string, window_start date, window_end date, planned_at timestamp_ntz, processed boolean",
    keys=("run_id", "ticker", "window_start", "window_end"),
)

PRICE_FETCH_PLAN = TableSpec(
    "price_fetch_plan",
    "ticker string, window_start date, window_end date, days bigint",
    keys=("ticker", "window_start"),
)

# Whole reports with the document each came from, from which the table of figures is made.
STATEMENT_REPORTS = TableSpec(
    "statement_reports",
    "ticker string, statement string, period string, fiscal_date date, currency string, "
    "figures array<struct<key: string, value: string>>",
    keys=("ticker", "statement", "period", "fiscal_date"),
    hidden={"fetched_at": "timestamp_ntz", "doc_id": "bigint"},
)

FINANCIAL_REPORTS = TableSpec(
    "financial_reports",
    "ticker string, statement string, period string, fiscal_date date, item string, currency string, value double",
    keys=("ticker", "statement", "period", "fiscal_date", "item"),
)

NAICS_CODES = TableSpec("naics_codes", "naics_code int, description string", keys=("naics_code",))
SIC_CODES = TableSpec("sic_codes", "sic_code int, office string, industry string", keys=("sic_code",))
SIC_TO_NAICS = TableSpec(
    "sic_to_naics",
    "sic_code int, sic_description string, naics_code int, naics_description string",
    keys=("sic_code", "naics_code"),
)

STATEMENT_SNAPSHOTS = TableSpec(
    "statement_snapshots",
    "statement string, snapshot_date date, ticker string, label string, body string",
    keys=("statement", "snapshot_date", "ticker"),
    hidden={"fetched_at": "timestamp_ntz", "doc_id": "bigint"},
    # Grouped by statement and London day: a daily run rewrites only that day's
    # partition of each statement. A backfill touches many small partitions.
    partition_by=("statement", "snapshot_date"),
    spread_partitions=True,
)

TABLES = {
    t.name: t
    for t in (
        TICKERS,
        COMPANY_DETAILS,
        PRICE_DATA,
        CURVES,
        TREASURY_YIELDS,
        TREASURY_CURVES,
        CURVE_CELLS,
        NAICS_CODES,
        SIC_CODES,
        SIC_TO_NAICS,
        STATEMENT_SNAPSHOTS,
        FINANCIAL_REPORTS,
        STATEMENT_REPORTS,
        PRICE_REQUESTS,
        PRICE_FETCH_PLAN,
    )
}
