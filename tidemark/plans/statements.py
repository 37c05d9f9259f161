"""Financial-statement documents: label, snapshot and read them.

Statement documents are landed as fetched, one row per (symbol, statement) fetch. A
document's snapshot day is the Europe/London calendar date of its fetch time, so an
evening fetch in UTC can fall on the next London day. Per (statement, snapshot day,
symbol) the latest fetch is the saved document.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import http_ok, is_json_object, london_date, parses_as_json, snapshot_label, strict_date
from tidemark.operators.merge import latest_per_key
from tidemark.schemas import FINANCIAL_REPORTS, STATEMENT_REPORTS, STATEMENT_SNAPSHOTS, STATEMENTS
from tidemark.sources.landing import read_landed
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATEMENT_LIST = ", ".join(f"'{s}'" for s in STATEMENTS)
_LONDON_DATE_SQL = "CAST(timezone('Europe/London', timezone('UTC', fetched_at)) AS DATE)"

STAMP_SNAPSHOTS_SQL = f"""
SELECT doc_id, {_LONDON_DATE_SQL} AS snapshot_date,
       ticker || '_' || statement || strftime({_LONDON_DATE_SQL}, '%Y-%m-%d') AS label
FROM statement_docs
"""

SNAPSHOT_FINANCIAL_STATEMENTS_SQL = f"""
SELECT statement, snapshot_date, ticker, ticker || '_' || statement || strftime(snapshot_date, '%Y-%m-%d') AS label, body
FROM (SELECT *, row_number() OVER (PARTITION BY statement, snapshot_date, ticker
                                   ORDER BY fetched_at DESC, doc_id DESC) AS _k
      FROM (SELECT *, {_LONDON_DATE_SQL} AS snapshot_date FROM statement_docs
            WHERE statement IN ({_STATEMENT_LIST}) AND http_status BETWEEN 200 AND 299 AND json_valid(body)))
WHERE _k = 1
"""

REPORT_DATES_SQL = """
SELECT doc_id, ticker, statement, CAST(pos AS INTEGER) AS pos,
       CAST(strptime(e.fiscalDateEnding, '%Y-%m-%d') AS DATE) AS fiscal_date
FROM (SELECT doc_id, ticker, statement, UNNEST(range(len(q))) AS pos, UNNEST(q) AS e
      FROM (SELECT doc_id, ticker, statement,
                   from_json(body, '{"quarterlyReports": [{"fiscalDateEnding": "VARCHAR"}]}').quarterlyReports AS q
            FROM statement_docs
            WHERE http_status BETWEEN 200 AND 299
              AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'))
"""

SRC_FUNDAMENTALS_SQL = f"""
WITH requests AS (SELECT t.ticker, s.statement
                  FROM (SELECT DISTINCT ticker FROM statement_docs) AS t
                  CROSS JOIN (SELECT UNNEST([{_STATEMENT_LIST}]) AS statement) AS s),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, statement
                                                       ORDER BY fetched_at DESC, doc_id DESC) AS _k
                          FROM statement_docs) WHERE _k = 1)
SELECT r.ticker, r.statement, l.doc_id, l.fetched_at, l.http_status, l.body
FROM requests AS r LEFT JOIN latest AS l ON r.ticker = l.ticker AND r.statement = l.statement
"""


def _docs(spark: SparkSession, landing: str) -> DataFrame:
    return read_landed(spark, landing, "statement_docs")


def stamp_documents(docs: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` (Europe/London date of the UTC fetch time, DST applied)
    and ``label`` (``{ticker}_{STATEMENT}{YYYY-MM-DD}``) to statement documents."""
    day = london_date("fetched_at")
    return docs.withColumn("snapshot_date", day).withColumn(
        "label", snapshot_label("ticker", "statement", "snapshot_date")
    )


def stamp_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed document's snapshot date and file label."""
    return stamp_documents(_docs(spark, landing)).select("doc_id", "snapshot_date", "label")


def snapshot_candidates(docs: DataFrame) -> DataFrame:
    """Documents worth saving: one of the five statements, a 2xx status and a JSON body
    (an error note returned with status 200 counts), stamped."""
    ok = docs.filter(F.col("statement").isin(STATEMENTS) & http_ok("http_status") & parses_as_json("body"))
    return stamp_documents(ok).select(
        "statement", "snapshot_date", "ticker", "label", "body", "fetched_at", "doc_id"
    )


def merge_snapshots(wh: Warehouse, docs: DataFrame) -> DataFrame:
    """Save the latest document per (statement, snapshot day, symbol) of ``docs`` into
    the snapshot table; a stored document is only replaced by a later fetch. Only the
    (statement, day) partitions the documents touch are rewritten."""
    # The versioned merge picks the latest document per key among stored and new ones.
    return wh.merge(STATEMENT_SNAPSHOTS, snapshot_candidates(docs), version=["fetched_at", "doc_id"])


def snapshot_financial_statements(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each symbol's latest statement document per statement and London day.

    Documents are stored grouped (partitioned) by statement and snapshot day; a rerun
    the same day replaces that symbol's document; failed fetches are not saved;
    documents of other days are kept.
    """
    wh = warehouse or Warehouse.fresh(spark, "statements")
    return merge_snapshots(wh, _docs(spark, landing))


def load_financial_reports(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the figures of income, balance-sheet and cash-flow documents into ``financial_reports``.

    Per symbol, statement, period and fiscal date the whole report of the latest document counts, of
    repeats within it the first. The reports themselves are kept with their documents' fetch times in
    ``statement_reports``, so landing folders may be loaded in any order: a later report replaces all
    figures of an earlier one, and an earlier one replaces nothing. Reports without a valid date, and figures that
    are no plain decimal number, are stored as the report ``rejected_figures`` and not loaded.
    """
    wh = warehouse or Warehouse.fresh(spark, "reports")
    docs = _docs(spark, landing).filter(
        F.col("statement").isin("INCOME_STATEMENT", "BALANCE_SHEET", "CASH_FLOW")
        & http_ok("http_status") & is_json_object("body")
    )
    fields = "annualReports array<map<string, string>>, quarterlyReports array<map<string, string>>"

    def listed(name: str, period: str) -> Column:
        reports = F.coalesce(F.col(f"_d.{name}"), F.array().cast("array<map<string, string>>"))
        return F.transform(
            reports, lambda r, i: F.struct(F.lit(period).alias("period"), (-i).alias("place"), r.alias("report"))
        )

    reports = docs.withColumn("_d", F.from_json("body", fields)).select(
        "doc_id", "ticker", "statement", "fetched_at",
        F.inline(F.concat(listed("annualReports", "annual"), listed("quarterlyReports", "quarterly"))),
    )
    text = F.col("report")["fiscalDateEnding"]
    day = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    dated = reports.select(
        "doc_id", "ticker", "statement", "fetched_at", "period", "place", day.alias("fiscal_date"),
        F.col("report")["reportedCurrency"].alias("currency"), F.map_entries("report").alias("figures"),
    )
    keys = ["ticker", "statement", "period", "fiscal_date"]
    latest = latest_per_key(dated.filter(F.col("fiscal_date").isNotNull()), keys, ["fetched_at", "doc_id", "place"])

    def figures(reports: DataFrame) -> DataFrame:
        rows = reports.select("doc_id", *keys, "currency", F.inline("figures").alias("item", "text"))
        return rows.filter(~F.col("item").isin("fiscalDateEnding", "reportedCurrency"))

    missing = F.col("text").isNull() | (F.col("text") == "None")
    number = F.col("text").rlike(r"^-?\d+(\.\d+)?$")
    undated = dated.filter(F.col("fiscal_date").isNull()).select("doc_id", F.lit("fiscalDateEnding").alias("item"))
    wh.report("rejected_figures", undated.union(figures(latest).filter(~missing & ~number).select("doc_id", "item")))
    wh.merge(STATEMENT_REPORTS, latest, version=["fetched_at", "doc_id"])
    value = F.when(~missing, F.col("text").try_cast("double")).alias("value")
    loaded = figures(wh.scan(STATEMENT_REPORTS)).filter(missing | number)
    return wh.replace(FINANCIAL_REPORTS, loaded.select(*keys, "item", "currency", value))


def report_dates(spark: SparkSession, landing: str) -> DataFrame:
    """Every quarterly report date of each successful statement document, with its
    0-based position in the list; repeats kept; bad date text raises."""
    docs = _docs(spark, landing).filter(http_ok("http_status") & is_json_object("body"))
    parsed = docs.select(
        "doc_id", "ticker", "statement",
        F.from_json("body", "quarterlyReports array<struct<fiscalDateEnding:string>>").alias("_d"),
    )
    return parsed.select(
        "doc_id", "ticker", "statement", F.posexplode("_d.quarterlyReports").alias("pos", "_r")
    ).select(
        "doc_id", "ticker", "statement", F.col("pos").cast("int").alias("pos"),
        strict_date("_r.fiscalDateEnding").alias("fiscal_date"),
    )


def requested_statements(statements: str | list[str]) -> list[str]:
    """Statement names of a request: 'ALL' means all five; unknown names are skipped
    with a warning."""
    if isinstance(statements, str):
        statements = STATEMENTS if statements == "ALL" else [statements]
    valid = [s for s in dict.fromkeys(statements) if s in STATEMENTS]
    for s in statements:
        if s not in STATEMENTS:
            log.warning("unknown statement %r skipped", s)
    return valid


def src_fundamentals(
    spark: SparkSession,
    landing: str,
    tickers: list[str] | None = None,
    statements: str | list[str] = "ALL",
) -> DataFrame:
    """Match each (symbol, statement) request to its latest landed document.

    Requests are every symbol (default: every landed symbol) with every valid
    statement; each gets the document with the greatest fetch time, then doc id,
    whatever its status, or NULLs when none was landed.
    """
    names = requested_statements(statements)
    docs = _docs(spark, landing)
    if tickers is None:
        symbols = docs.select("ticker").distinct()
    else:
        symbols = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)], "ticker string")
    # Each symbol expands to one request per statement: a generator, not a join.
    requests = symbols.select("ticker", F.explode(F.array(*[F.lit(s) for s in names])).alias("statement"))
    latest = latest_per_key(
        docs.filter(F.col("statement").isin(names)).select(
            "ticker", "statement", "fetched_at", "doc_id", "http_status", "body"
        ),
        ["ticker", "statement"], ["fetched_at", "doc_id"],
    )
    return requests.join(latest, ["ticker", "statement"], "left").select(
        "ticker", "statement", "doc_id", "fetched_at", "http_status", "body"
    )
