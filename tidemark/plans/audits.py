"""Audits over the landed feeds: ingest counts and repeated natural keys.

Landed rows can repeat identically (a response landed twice); such copies count once.
Copies share their id, so deduplicating needs only the id, not whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import http_ok, london_date, parses_as_json
from tidemark.operators.quality import key_audit
from tidemark.sources.landing import read_landed

INGEST_SUMMARY_SQL = """
SELECT 'bars' AS feed, count(*) AS requested, count(*) FILTER (WHERE status = 'ok') AS successful,
       coalesce(sum(len(bars)) FILTER (WHERE status = 'ok'), 0) AS records
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id) AS _c FROM bar_batches) WHERE _c = 1)
UNION ALL
SELECT 'details', count(*), count(*) FILTER (WHERE status = 'ok'), count(*) FILTER (WHERE status = 'ok')
FROM (SELECT DISTINCT * FROM detail_responses)
UNION ALL
SELECT 'symbols', count(*), count(*) FILTER (WHERE status = 'ok'),
       coalesce(sum(json_array_length(body, '$.results')) FILTER (WHERE status = 'ok'), 0)
FROM (SELECT DISTINCT * FROM symbol_pages)
UNION ALL
SELECT 'statements', count(*), count(*) FILTER (WHERE http_status BETWEEN 200 AND 299),
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299 AND json_valid(body))
FROM (SELECT DISTINCT * FROM statement_docs)
"""

_AUDIT_SQL = """
SELECT '{name}' AS table_name, count(*) AS keys, count(*) FILTER (WHERE _n > 1) AS duplicated_keys,
       coalesce(sum(_n - 1), 0) AS extra_rows
FROM (SELECT {keys}, count(*) AS _n FROM {source} GROUP BY {keys})
"""

DUPLICATE_AUDIT_ALL_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _AUDIT_SQL.format(
            name="bar_batches", keys="ticker, ts",
            source="(SELECT ticker, b.timestamp AS ts FROM (SELECT ticker, UNNEST(bars) AS b FROM "
            "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id) AS _c FROM bar_batches) "
            "WHERE _c = 1 AND status = 'ok')))",
        ),
        _AUDIT_SQL.format(
            name="detail_responses", keys="request_ticker",
            source="(SELECT DISTINCT * FROM detail_responses WHERE status = 'ok')",
        ),
        _AUDIT_SQL.format(name="yield_records", keys="curve_id, date", source="(SELECT DISTINCT * FROM yield_records)"),
        _AUDIT_SQL.format(
            name="series_observations", keys="series_id, date",
            source="(SELECT DISTINCT * FROM series_observations)",
        ),
        _AUDIT_SQL.format(
            name="statement_docs", keys="ticker, statement, d",
            source="(SELECT ticker, statement, CAST(timezone('Europe/London', timezone('UTC', fetched_at)) AS DATE) AS d "
            "FROM (SELECT DISTINCT * FROM statement_docs))",
        ),
        _AUDIT_SQL.format(name="curve_catalog", keys="curve_id", source="(SELECT DISTINCT * FROM curve_catalog)"),
    ]
)


def _one_per_id(df: DataFrame, id_col: str, *cols: str) -> DataFrame:
    """Rows with distinct ids (copies share an id); only the named columns travel."""
    return df.select(id_col, *cols).dropDuplicates([id_col])


def ingest_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per feed: requested responses, successful ones, and records they carried."""
    bars = _one_per_id(
        read_landed(spark, landing, "bar_batches").select(
            "batch_id", "status", F.coalesce(F.size("bars"), F.lit(0)).alias("n")
        ),
        "batch_id", "status", "n",
    )
    bars_row = bars.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "ok").alias("successful"),
        F.sum(F.when(F.col("status") == "ok", F.col("n")).otherwise(0)).alias("records"),
    ).select(F.lit("bars").alias("feed"), "*")
    details = _one_per_id(read_landed(spark, landing, "detail_responses"), "response_id", "status")
    details_row = details.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "ok").alias("successful"),
    ).select(F.lit("details").alias("feed"), "requested", "successful", F.col("successful").alias("records"))
    # Records are counted before copies are dropped, so that no body is shuffled.
    n_records = F.json_array_length(F.get_json_object("body", "$.results"))
    pages = read_landed(spark, landing, "symbol_pages").withColumn("n", n_records)
    pages = _one_per_id(pages, "page_id", "status", "n")
    symbols_row = pages.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "ok").alias("successful"),
        F.sum(F.when(F.col("status") == "ok", F.col("n"))).alias("records"),
    ).select(F.lit("symbols").alias("feed"), "*")
    docs = read_landed(spark, landing, "statement_docs").withColumn("valid", parses_as_json("body"))
    docs = _one_per_id(docs, "doc_id", "http_status", "valid")
    statements_row = docs.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(http_ok("http_status")).alias("successful"),
        F.count_if(http_ok("http_status") & F.col("valid")).alias("records"),
    ).select(F.lit("statements").alias("feed"), "*")
    rows = reduce(DataFrame.unionByName, [bars_row, details_row, symbols_row, statements_row])
    return rows.select(
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("requested", "successful", "records")],
    )


def duplicate_audit_all_tables(spark: SparkSession, landing: str) -> DataFrame:
    """For every landed feed and its natural key: distinct keys, keys with more than
    one row, and rows beyond the first per key. Identical copies count once."""
    batches = read_landed(spark, landing, "bar_batches").filter(F.col("status") == "ok")
    # Copies of a batch carry the same bars, so copies are dropped per batch before the
    # bars are exploded: the shuffle carries one row (and only the bar times) per batch.
    bars = (
        batches.select("batch_id", "ticker", F.col("bars.timestamp").alias("times"))
        .dropDuplicates(["batch_id"])
        .select("ticker", F.explode("times").alias("ts"))
    )
    details = read_landed(spark, landing, "detail_responses").filter(F.col("status") == "ok")
    details = _one_per_id(details, "response_id", "request_ticker")
    yields = _one_per_id(read_landed(spark, landing, "yield_records"), "record_id", "curve_id", "date")
    obs = _one_per_id(read_landed(spark, landing, "series_observations"), "obs_id", "series_id", "date")
    docs = read_landed(spark, landing, "statement_docs").withColumn("day", london_date("fetched_at"))
    docs = _one_per_id(docs, "doc_id", "ticker", "statement", "day")
    catalog = _one_per_id(read_landed(spark, landing, "curve_catalog"), "load_id", "curve_id")
    audits = [
        key_audit(bars, "bar_batches", ["ticker", "ts"]),
        key_audit(details, "detail_responses", ["request_ticker"]),
        key_audit(yields, "yield_records", ["curve_id", "date"]),
        key_audit(obs, "series_observations", ["series_id", "date"]),
        key_audit(docs, "statement_docs", ["ticker", "statement", "day"]),
        key_audit(catalog, "curve_catalog", ["curve_id"]),
    ]
    return reduce(DataFrame.unionByName, audits)
