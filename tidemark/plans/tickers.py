"""Symbol lists: decode listing pages and maintain the ``tickers`` table.

A listing run lands its symbols in pages of up to 500 records; a symbol may close one
page and open the next, so per symbol the record of the greatest page id wins.
Symbols compare exactly (case-sensitive) and sort in binary order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_json_object
from tidemark.operators.merge import latest_per_key
from tidemark.schemas import TICKERS
from tidemark.session import new_folder
from tidemark.sources.files import write_csv_table
from tidemark.sources.landing import read_landed
from tidemark.sources.payloads import SYMBOL_PAGE, decode_symbol_pages
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_MARKET = "indices"
DEFAULT_CAP = 2500
_FIELDS = ["ticker", "name", "market", "locale", "active", "source_feed"]

_RECORDS_SQL = """
(SELECT page_id, run_id, p.market AS page_market, r.ticker AS ticker, r.name AS name, r.market AS market,
        r.locale AS locale, r.active AS active, r.source_feed AS source_feed
 FROM (SELECT page_id, run_id, market,
              UNNEST(from_json(body, '{"results": [{"ticker": "VARCHAR", "name": "VARCHAR", "market": "VARCHAR",
                     "locale": "VARCHAR", "active": "BOOLEAN", "source_feed": "VARCHAR"}]}').results) AS r
       FROM symbol_pages
       WHERE status = 'ok' AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT') AS p)
"""

SRC_TICKER_LIST_SQL = f"""
SELECT ticker, name, market, locale, active, source_feed FROM
  (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY page_id DESC) AS _k FROM {_RECORDS_SQL}
   WHERE page_market = '{DEFAULT_MARKET}' AND ticker IS NOT NULL
     AND run_id = (SELECT max(run_id) FROM symbol_pages WHERE market = '{DEFAULT_MARKET}'))
WHERE _k = 1 AND market = '{DEFAULT_MARKET}'
ORDER BY ticker LIMIT {DEFAULT_CAP}
"""

REFRESH_TICKER_LIST_SQL = SRC_TICKER_LIST_SQL
LIST_INDICES_SQL = SRC_TICKER_LIST_SQL

UPSERT_TICKERS_SQL = f"""
SELECT ticker, name, market, locale, active, source_feed FROM
  (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY page_id DESC) AS _k FROM {_RECORDS_SQL}
   WHERE ticker IS NOT NULL)
WHERE _k = 1
"""

ADD_INDEX_SQL = f"""
WITH listed AS ({SRC_TICKER_LIST_SQL}),
firsts AS (SELECT indice, min(post_id) AS first_post FROM index_posts GROUP BY indice)
SELECT p.post_id, p.indice,
       (p.post_id = f.first_post AND p.indice NOT IN (SELECT ticker FROM listed)) AS accepted
FROM index_posts AS p JOIN firsts AS f USING (indice)
"""


def symbol_records(spark: SparkSession, landing: str) -> DataFrame:
    """Symbol records of every ok listing page with a JSON body, with the page's ids
    and market (``page_market``); fields are read by name, absent ones are NULL."""
    pages = read_landed(spark, landing, "symbol_pages")
    ok = pages.filter((F.col("status") == "ok") & is_json_object("body"))
    return decode_symbol_pages(ok).filter(F.col("ticker").isNotNull())


def _latest_record(records: DataFrame) -> DataFrame:
    return latest_per_key(records.select("page_id", *_FIELDS), ["ticker"], ["page_id"]).select(*_FIELDS)


def latest_symbols(spark: SparkSession, landing: str) -> DataFrame:
    """The latest record of every symbol over all listing runs: the rows of ``tickers`` after an upsert of all."""
    return _latest_record(symbol_records(spark, landing))


def listing_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Symbols that a listing run of a market added, removed or altered against the run before.

    ``certain`` is false where a page of either run failed, so that symbols may only seem to be missing.
    """
    pages = read_landed(spark, landing, "symbol_pages")
    read = (F.col("status") == "ok") & F.coalesce(is_json_object("body"), F.lit(False))
    runs = pages.groupBy("market", "run_id").agg(F.min(F.coalesce(read, F.lit(False))).alias("whole"))
    in_order = Window.partitionBy("market").orderBy("run_id")  # a row per run
    runs = runs.select(
        "market", "run_id", F.lead("run_id").over(in_order).alias("next_run"), F.lag("run_id").over(in_order).alias("earlier_run"),
        (F.col("whole") & F.lag("whole").over(in_order)).alias("certain"),
    )
    parsed = pages.filter(read).select("market", "run_id", "page_id", F.from_json("body", SYMBOL_PAGE)["results"].alias("_r"))
    listed = parsed.select("market", "run_id", "page_id", F.posexplode("_r").alias("place", "_r"))
    values = ["name", "locale", "active", "source_feed"]
    listed = listed.select("market", "run_id", "page_id", "place", *[F.col(f"_r.{c}").alias(c) for c in ("ticker", *values)])
    state = latest_per_key(listed.filter("ticker is not null"), ["market", "run_id", "ticker"], ["page_id", "place"])
    state = state.select("market", "run_id", "ticker", F.struct(*values).alias("record")).join(runs, ["market", "run_id"])
    key = ["market", "run_id", "ticker"]
    new = state.filter("earlier_run is not null").select(*key, F.col("record").alias("new"))
    old = state.filter("next_run is not null").select("market", F.col("next_run").alias("run_id"), "ticker", F.col("record").alias("old"))
    differ = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = new.join(old, key, "full").withColumn("changed_fields", F.when(both, F.array_compact(F.array(*differ))))
    found = found.filter(~both | (F.size("changed_fields") > 0)).join(runs.select("market", "run_id", "certain"), ["market", "run_id"])
    return found.select(*key, change.alias("change"), "changed_fields", "certain")


def src_ticker_list(
    spark: SparkSession,
    landing: str,
    market: str = DEFAULT_MARKET,
    cap: int | None = DEFAULT_CAP,
    run_id: int | None = None,
) -> DataFrame:
    """Symbols of one market from one listing run (default the latest), ascending.

    Per symbol the record of the greatest page wins; records of another market are
    dropped; the ``cap`` smallest symbols are kept (None keeps all), in binary order.
    """
    records = symbol_records(spark, landing).filter(F.col("page_market") == market)
    if run_id is None:
        pages = read_landed(spark, landing, "symbol_pages").filter(F.col("market") == market)
        # A global aggregate: exactly one row, so broadcasting it is always safe.
        latest_run = pages.agg(F.max("run_id").alias("run_id"))
        records = records.join(F.broadcast(latest_run), "run_id", "left_semi")
    else:
        records = records.filter(F.col("run_id") == run_id)
    winners = _latest_record(records).filter(F.col("market") == market)
    ordered = winners.orderBy("ticker")
    return ordered if cap is None else ordered.limit(cap)


def refresh_ticker_list(
    spark: SparkSession,
    landing: str,
    market: str = DEFAULT_MARKET,
    cap: int | None = DEFAULT_CAP,
    warehouse: Warehouse | None = None,
    export: str | None = None,
) -> DataFrame:
    """Rebuild ``tickers`` wholly from the latest listing run of one market and export
    it as CSV with a header line.

    The new rows are staged before the old table is replaced, so a failed refresh
    leaves the old table; symbols absent from the run are gone afterwards.
    """
    wh = warehouse or Warehouse.fresh(spark, "tickers")
    table = wh.replace(TICKERS, src_ticker_list(spark, landing, market, cap))
    write_csv_table(table, export or new_folder(spark, "tickers-csv"))
    return table


def upsert_tickers(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert every listing run, in page order, into ``tickers``: new symbols are
    inserted, known ones take the attributes of their latest record (NULLs included);
    nothing is deleted and no cap applies."""
    wh = warehouse or Warehouse.fresh(spark, "tickers")
    return wh.merge(TICKERS, latest_symbols(spark, landing))


def list_indices(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every row of ``tickers``, whatever its market."""
    if warehouse is None:
        warehouse = Warehouse.fresh(spark, "tickers")
        refresh_ticker_list(spark, landing, warehouse=warehouse)
    return warehouse.read(TICKERS)


def add_index(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Insert manually posted index symbols into ``tickers`` in post order.

    A post is accepted when no stored symbol equals its symbol, counting symbols added
    by earlier accepted posts: so the first post of a new symbol is accepted and every
    other one rejected. Rejected posts are reported and change nothing. Returns one row
    per post with ``accepted``.
    """
    if warehouse is None:
        warehouse = Warehouse.fresh(spark, "tickers")
        refresh_ticker_list(spark, landing, warehouse=warehouse)
    posts = read_landed(spark, landing, "index_posts")
    stored = warehouse.read(TICKERS).select(F.col("ticker").alias("indice"), F.lit(True).alias("_stored"))
    first = posts.groupBy("indice").agg(F.min("post_id").alias("_first"))
    decided = (
        posts.join(first, "indice")
        .join(stored, "indice", "left")
        .withColumn("accepted", (F.col("post_id") == F.col("_first")) & F.col("_stored").isNull())
    )
    # The decisions read ``tickers``, which the append below changes: materialise them
    # in the shared checkpoint folder first so they are not recomputed afterwards.
    decided = decided.checkpoint(eager=True)
    accepted = decided.filter("accepted").select(
        F.col("indice").alias("ticker"), "name", "market", "locale", "active", "source_feed"
    )
    reason = F.format_string("symbol '%s' already exists", "indice").alias("error")
    warehouse.report("rejected_index_posts", decided.filter(~F.col("accepted")).select("post_id", "indice", reason))
    warehouse.append(TICKERS, accepted)
    return decided.select("post_id", "indice", "accepted")
