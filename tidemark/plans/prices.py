"""Daily bars: flatten landed bar batches, load ``price_data``, and query price history.

A bar batch is one landed response for one symbol and requested window. Windows
overlap, so the same (symbol, bar time) arrives in many batches; the bar of the
greatest ``batch_id`` (the vendor's latest statement of it) wins. ``price_data`` keeps
that batch id as a hidden version, so later loads, replays and streamed loads only
ever replace a bar with a newer one.

``price_data`` is partitioned by month and clustered by the upper-cased symbol: a
case-insensitive symbol lookup becomes a pushed-down equality, and date bounds prune
whole months.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    date_literal,
    epoch_ms_to_utc,
    epoch_ms_utc_date,
    round_to_long,
    utc_midnight,
)
from tidemark.operators.merge import latest_per_key
from tidemark.plans.tickers import latest_symbols
from tidemark.schemas import PRICE_DATA, PRICE_FETCH_PLAN, PRICE_REQUESTS
from tidemark.sources.landing import read_landed
from tidemark.sources.payloads import bar_rows, decode_symbol_pages
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

# The index listed in every indices run; the default symbol of the lookups.
DEFAULT_SYMBOL = "I:QMX100"
DEFAULT_START = "2024-01-02"
DEFAULT_END = "2025-12-31"
DEFAULT_DAY = "2024-06-03"
DEFAULT_RANGE = ("2024-03-01", "2024-06-28")

_DISTINCT_BATCHES = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id) AS _c FROM bar_batches) WHERE _c = 1)
"""

FLATTEN_BARS_SQL = f"""
SELECT batch_id, ticker, b.timestamp AS timestamp_ms, b.open AS open, b.high AS high, b.low AS low,
       b.close AS close, b.volume AS volume
FROM (SELECT batch_id, ticker, UNNEST(bars) AS b FROM {_DISTINCT_BATCHES})
"""

_OK_BARS = """
(SELECT batch_id, ticker, b.timestamp AS timestamp_ms, b.open AS open, b.high AS high, b.low AS low,
        b.close AS close, b.volume AS volume, b.vwap AS vwap, b.transactions AS transactions
 FROM (SELECT batch_id, ticker, UNNEST(bars) AS b FROM bar_batches WHERE status = 'ok'))
"""

LOAD_PRICE_HISTORY_SQL = f"""
SELECT ticker, epoch_ms(timestamp_ms) AS date, CAST(open AS FLOAT) AS open, CAST(high AS FLOAT) AS high,
       CAST(low AS FLOAT) AS low, CAST(close AS FLOAT) AS close,
       CAST(round_even(volume, 0) AS BIGINT) AS volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, timestamp_ms ORDER BY batch_id DESC) AS _k
      FROM {_OK_BARS} WHERE ticker IS NOT NULL AND timestamp_ms IS NOT NULL)
WHERE _k = 1
"""

PRICE_HISTORY_SQL = f"SELECT * FROM ({LOAD_PRICE_HISTORY_SQL}) WHERE upper(ticker) = upper('{DEFAULT_SYMBOL}')"

PRICE_HISTORY_RANGE_SQL = f"""
SELECT * FROM ({LOAD_PRICE_HISTORY_SQL})
WHERE upper(ticker) = upper('{DEFAULT_SYMBOL}')
  AND date >= TIMESTAMP '{DEFAULT_RANGE[0]} 00:00:00' AND date <= TIMESTAMP '{DEFAULT_RANGE[1]} 00:00:00'
"""

SRC_PRICE_RANGE_SQL = f"""
SELECT ticker, timestamp_ms, open, high, low, close, volume, vwap, transactions
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, timestamp_ms ORDER BY batch_id DESC) AS _k
      FROM {_OK_BARS}
      WHERE CAST(epoch_ms(timestamp_ms) AS DATE) BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}')
WHERE _k = 1
"""

SRC_PRICE_DAY_SQL = f"""
SELECT ticker, CAST(epoch_ms(timestamp_ms) AS DATE) AS date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, timestamp_ms ORDER BY batch_id DESC) AS _k
      FROM {_OK_BARS}
      WHERE CAST(epoch_ms(timestamp_ms) AS DATE) = DATE '{DEFAULT_DAY}')
WHERE _k = 1
"""

PENDING_SYMBOLS_SQL = f"""
WITH latest AS (SELECT market, max(run_id) AS run_id FROM symbol_pages GROUP BY market),
records AS (
  SELECT UNNEST(from_json(p.body, '{{"results": [{{"ticker": "VARCHAR"}}]}}').results) AS r
  FROM symbol_pages AS p JOIN latest USING (market, run_id)
  WHERE p.status = 'ok'),
requests AS (SELECT DISTINCT r.ticker AS ticker FROM records WHERE r.ticker IS NOT NULL)
SELECT ticker, DATE '{DEFAULT_START}' AS window_start, DATE '{DEFAULT_END}' AS window_end
FROM requests AS q
WHERE NOT EXISTS (
  SELECT 1 FROM bar_batches AS b
  WHERE b.ticker = q.ticker AND b.window_start = DATE '{DEFAULT_START}'
    AND b.window_end = DATE '{DEFAULT_END}' AND (b.status = 'ok' OR b.attempts >= 3))
"""


def _symbols(tickers: str | list[str] | None) -> list[str] | None:
    if tickers is None:
        return None
    return [tickers] if isinstance(tickers, str) else list(tickers)


def _ok_batches(spark: SparkSession, landing: str, tickers: list[str] | None = None) -> DataFrame:
    batches = read_landed(spark, landing, "bar_batches").filter(F.col("status") == "ok")
    if tickers is not None:
        # A caller's symbol list is pushed into the Parquet scan as an IN filter.
        batches = batches.filter(F.col("ticker").isin(tickers))
    return batches


def flatten_bars(spark: SparkSession, landing: str) -> DataFrame:
    """One row per bar of every distinct landed batch: batch id, symbol, millisecond
    timestamp and OHLCV as landed; vwap and transactions are dropped.

    A bar present in two batches gives two rows; copies of one batch count once.
    """
    batches = read_landed(spark, landing, "bar_batches").select("batch_id", "ticker", "bars")
    distinct = batches.dropDuplicates(["batch_id"])
    return bar_rows(distinct).select(
        "batch_id", "ticker", F.col("timestamp").alias("timestamp_ms"),
        "open", "high", "low", "close", "volume",
    )


def _price_columns() -> list[Column]:
    """The columns of ``price_data`` from the fields of a bar."""
    prices = [F.col(c).cast("float").alias(c) for c in ("open", "high", "low", "close")]
    return [F.col("ticker"), epoch_ms_to_utc("timestamp").alias("date"), *prices, round_to_long("volume").alias("volume")]


def price_candidates(batches: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Price rows of the bars of ok batches, before choosing a winner per key:
    ticker, bar time as zoneless UTC, OHLC as float, volume rounded half to even,
    and the batch id as version. Bars without symbol or time are left out (see
    ``rejected_bars``); with an ``observation``, the pass that reads the bars also
    counts them (``bars``) and the ones left out (``rejected``)."""
    bars = bar_rows(batches.filter((F.col("status") == "ok") & F.col("bars").isNotNull()))
    unkeyed = F.col("ticker").isNull() | F.col("timestamp").isNull()
    if observation is not None:
        bars = bars.observe(
            observation, F.count(F.lit(1)).alias("bars"), F.count_if(unkeyed).alias("rejected")
        )
    return bars.filter(~unkeyed).select(*_price_columns(), "batch_id")


def rejected_bars(batches: DataFrame) -> DataFrame:
    """Bars of ok batches that cannot be keyed: NULL symbol or NULL timestamp."""
    bars = bar_rows(batches.filter(F.col("status") == "ok"))
    return bars.filter(F.col("ticker").isNull() | F.col("timestamp").isNull()).select(
        "batch_id", "ticker", "timestamp"
    )


def merge_bars(wh: Warehouse, batches: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Upsert the bars of landed batches into ``price_data``; a stored bar is only
    replaced by one from a greater batch id. Returns the table."""
    # The versioned merge keeps, per key, the greatest batch id among stored and new
    # rows, so the bars need no winner chosen first (one shuffle, not two).
    return wh.merge(PRICE_DATA, price_candidates(batches, observation), version="batch_id")


def load_price_history(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None, report: bool = True
) -> DataFrame:
    """Flatten the landed bar batches and upsert ``price_data``.

    One row per (symbol as given, bar time): the bar of the greatest batch id wins with
    all its values; bars outside the requested window are kept; stored rows of other
    keys are kept. Bars without a symbol or time are not loaded; with ``report`` their
    number is logged, counted in the same pass that loads the bars.
    """
    wh = warehouse or Warehouse.fresh(spark, "prices")
    batches = read_landed(spark, landing, "bar_batches")
    observation = Observation("price_load") if report else None
    table = merge_bars(wh, batches, observation)
    if observation is not None:
        counts = observation.get
        log.info("price load: %d bars read", counts["bars"])
        if counts["rejected"]:
            log.warning("price load: %d bars without symbol or timestamp not loaded", counts["rejected"])
    return table


def _symbol_rows(spark: SparkSession, landing: str, ticker: str, warehouse: Warehouse | None) -> DataFrame:
    """The symbol's rows of ``price_data``; without a warehouse, what a load of its own landed batches gives."""
    of_symbol = F.upper("ticker") == F.upper(F.lit(ticker))
    if warehouse is not None:
        return warehouse.scan(PRICE_DATA).filter(F.col("ticker_key") == F.upper(F.lit(ticker)))
    bars = PRICE_DATA.conform(price_candidates(read_landed(spark, landing, "bar_batches").filter(of_symbol)))
    return latest_per_key(bars, PRICE_DATA.keys, ["batch_id"])


def _public(df: DataFrame, required: bool, what: str) -> DataFrame:
    out = df.select(*PRICE_DATA.columns)
    if required and out.isEmpty():
        raise LookupError(f"no prices for {what}")
    return out


def price_history(
    spark: SparkSession,
    landing: str,
    ticker: str = DEFAULT_SYMBOL,
    required: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Every stored bar of a symbol, matched ignoring case, in no set order."""
    return _public(_symbol_rows(spark, landing, ticker, warehouse), required, repr(ticker))


def _month(day: dt.date) -> int:
    """The ``yyyymm`` partition value of a day."""
    return day.year * 100 + day.month


def price_history_range(
    spark: SparkSession,
    landing: str,
    ticker: str = DEFAULT_SYMBOL,
    start_date: str | None = DEFAULT_RANGE[0],
    end_date: str | None = DEFAULT_RANGE[1],
    whole_end_day: bool = False,
    required: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stored bars of a symbol (ignoring case) within optional date bounds.

    Bounds are independent; None or '' means no bound. ``date >= start 00:00`` and
    ``date <= end 00:00``, so a bar stamped 05:00 on the end day is left out unless
    ``whole_end_day``. Bounds also prune whole month partitions.
    """
    rows = _symbol_rows(spark, landing, ticker, warehouse)
    if start_date:
        start = dt.date.fromisoformat(start_date)
        rows = rows.filter((F.col("month") >= _month(start)) & (F.col("date") >= utc_midnight(start)))
    if end_date:
        end = dt.date.fromisoformat(end_date)
        if whole_end_day:
            rows = rows.filter(F.col("date") < utc_midnight(end + dt.timedelta(days=1)))
        else:
            rows = rows.filter(F.col("date") <= utc_midnight(end))
        rows = rows.filter(F.col("month") <= _month(end))
    return _public(rows, required, f"{ticker!r} in range")


def _winning_bars(batches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    day = epoch_ms_utc_date("timestamp")
    bars = bar_rows(batches).filter(day.between(date_literal(first_day), date_literal(last_day)))
    return latest_per_key(bars, ["ticker", "timestamp"], ["batch_id"])


def src_price_range(
    spark: SparkSession,
    landing: str,
    tickers: str | list[str] | None = None,
    start_date: str = DEFAULT_START,
    end_date: str = DEFAULT_END,
) -> DataFrame:
    """Daily bars of one or more symbols (default all) between two inclusive dates.

    A bar qualifies by the UTC date of its time, whatever window its batch requested;
    per (symbol, time) the bar of the greatest batch id wins; values as landed.
    """
    bars = _winning_bars(_ok_batches(spark, landing, _symbols(tickers)), start_date, end_date)
    return bars.select(
        "ticker", F.col("timestamp").alias("timestamp_ms"),
        "open", "high", "low", "close", "volume", "vwap", "transactions",
    )


def src_price_day(
    spark: SparkSession,
    landing: str,
    tickers: list[str] | None = None,
    date: str = DEFAULT_DAY,
) -> DataFrame:
    """Open, high, low, close and volume per symbol for one UTC trading day; symbols
    without a bar that day are skipped."""
    bars = _winning_bars(_ok_batches(spark, landing, _symbols(tickers)), date, date)
    return bars.select("ticker", epoch_ms_utc_date("timestamp").alias("date"), "open", "high", "low", "close", "volume")


def listed_symbols(spark: SparkSession, landing: str) -> DataFrame:
    """Distinct symbols of the ok pages of each market's latest listing run."""
    pages = read_landed(spark, landing, "symbol_pages")
    latest = pages.groupBy("market").agg(F.max("run_id").alias("run_id"))
    ok = pages.filter(F.col("status") == "ok").join(latest, ["market", "run_id"], "left_semi")
    records = decode_symbol_pages(ok)
    return records.select("ticker").filter(F.col("ticker").isNotNull()).distinct()


def price_requests_run(
    spark: SparkSession, landing: str, run_id: int | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the planned price requests of a run, or of all runs, in ``price_requests``.

    ``processed`` is true if a landed batch has exactly the symbol and window and either
    succeeded or used all 3 attempts.
    """
    wh = warehouse or Warehouse.fresh(spark, "requests")
    planned = read_landed(spark, landing, "price_requests")
    if run_id is not None:
        planned = planned.filter(F.col("run_id") == run_id)
    request = ["ticker", "window_start", "window_end"]
    planned = planned.groupBy("run_id", *request).agg(F.min("planned_at").alias("planned_at"))
    done = read_landed(spark, landing, "bar_batches").filter((F.col("status") == "ok") | (F.col("attempts") >= 3))
    done = done.select(*request).distinct().withColumn("processed", F.lit(True))
    marked = planned.join(done, request, "left").withColumn("processed", F.coalesce("processed", F.lit(False)))
    return wh.merge(PRICE_REQUESTS, marked)


def stored_prices(spark: SparkSession, landing: str) -> DataFrame:
    """The rows of ``price_data`` after a load of all landed batches, without writing the table."""
    bars = price_candidates(read_landed(spark, landing, "bar_batches"))
    # Month and search key follow from the key, so they are added to the winners only and not shuffled.
    return PRICE_DATA.conform(latest_per_key(bars, PRICE_DATA.keys, ["batch_id"]))


def price_coverage_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """Runs of trading days without a bar of a symbol between its first and last bar.

    A trading day is one on which any symbol has a bar.
    """
    bars = price_candidates(read_landed(spark, landing, "bar_batches"))
    days = bars.select("ticker", F.to_date("date").alias("day")).distinct()
    # One row per trading day, some hundreds a year, so one task can number them.
    calendar = days.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("number"))
    gaps = days.join(calendar, "day").withColumn("before", before).filter(F.col("number") - F.col("before") > 1)
    first = calendar.select(F.col("day").alias("gap_start"), (F.col("number") - 1).alias("before"))
    last = calendar.select(F.col("day").alias("gap_end"), (F.col("number") + 1).alias("number"))
    return gaps.join(first, "before").join(last, "number").select(
        "ticker", "gap_start", "gap_end", (F.col("number") - F.col("before") - 1).cast("bigint").alias("missing_days")
    )


def pending_symbols(
    spark: SparkSession,
    landing: str,
    window_start: str = DEFAULT_START,
    window_end: str = DEFAULT_END,
) -> DataFrame:
    """Price requests of a planned run that still need fetching.

    Requests are the listed symbols paired with the window. A request is done when a
    landed batch has exactly its symbol and window and either succeeded or used all 3
    attempts; progress is keyed on the whole request.
    """
    ws, we = date_literal(window_start), date_literal(window_end)
    requests = listed_symbols(spark, landing).select(
        "ticker", ws.alias("window_start"), we.alias("window_end")
    )
    done = read_landed(spark, landing, "bar_batches").filter(
        (F.col("window_start") == ws) & (F.col("window_end") == we)
        & ((F.col("status") == "ok") | (F.col("attempts") >= 3))
    ).select("ticker", "window_start", "window_end").distinct()
    return requests.join(done, ["ticker", "window_start", "window_end"], "left_anti")


def price_restatements(spark: SparkSession, landing: str) -> DataFrame:
    """Every bar whose prices or volume differ from the bar of the same symbol and time in the batch before.

    ``price_data`` keeps the newest bar only; this lists what the vendor changed, and when. Of a bar time that a
    batch lists twice the last bar counts.
    """
    batches = read_landed(spark, landing, "bar_batches").filter((F.col("status") == "ok") & F.col("bars").isNotNull())
    placed = batches.withColumn("bars", F.transform("bars", lambda bar, place: bar.withField("place", place)))
    bars = bar_rows(placed, "fetched_at").filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    bars = bars.select(*_price_columns(), "batch_id", "fetched_at", "place")
    landed = latest_per_key(bars, ["ticker", "date", "batch_id"], ["place"])
    # A window holds the batches that brought one bar, a handful.
    in_order = Window.partitionBy("ticker", "date").orderBy("batch_id")
    values = F.struct("open", "high", "low", "close", "volume")
    compared = landed.withColumn("old", F.lag(values).over(in_order))
    return compared.filter(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(values)).select(
        "ticker", "date", "batch_id", "fetched_at", F.col("old.close").alias("old_close"), F.col("close").alias("new_close"),
        F.col("old.volume").alias("old_volume"), F.col("volume").alias("new_volume"),
    )


def _weekday_number(day: Column, last: int) -> Column:
    """Number of a Monday to Friday, counted without gaps; a weekend counts as the weekday ``last`` (4: before, 5: after)."""
    days = F.datediff(day, F.lit(dt.date(1970, 1, 5)))  # a Monday
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(last))


def _weekday(number: Column) -> Column:
    days = F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))
    return F.date_add(F.lit(dt.date(1970, 1, 5)), days.cast("int"))


def plan_price_fetch(
    spark: SparkSession, landing: str, as_of: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Plan the next fetch: for each active stock the windows of the last two years that no successful batch covers.

    Days are Mondays to Fridays up to ``as_of`` (default: the last day any batch asked for). Windows only separated by
    fetched weekends are one. The plan replaces the table ``price_fetch_plan``.
    """
    wh = warehouse or Warehouse.fresh(spark, "plan")
    batches = read_landed(spark, landing, "bar_batches")
    as_of = as_of or batches.agg(F.max("window_end")).first()[0]
    end = F.lit(as_of).cast("date")
    first, last = _weekday_number(F.add_months(end, -24), 5), _weekday_number(end, 4)
    stocks = latest_symbols(spark, landing).filter((F.col("market") == "stocks") & F.col("active")).select("ticker")
    fetched = batches.filter(F.col("status") == "ok").join(stocks, "ticker", "left_semi").select(
        "ticker", F.greatest(_weekday_number(F.col("window_start"), 5), first).alias("start"),
        F.least(_weekday_number(F.col("window_end"), 4), last).alias("end"),
    ).filter("start <= end").distinct()
    # Each period is closed by a day before and a day after it, between which the gaps lie.
    edges = F.array(first - 1, last + 1)
    covered = fetched.union(stocks.select("ticker", F.explode(edges).alias("start")).select("ticker", "start", "start"))
    before = Window.partitionBy("ticker").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.withColumn("before", F.max("end").over(before)).withColumn("days", F.col("start") - F.col("before") - 1)
    plan = gaps.filter("days > 0").select(
        "ticker", _weekday(F.col("before") + 1).alias("window_start"), _weekday(F.col("start") - 1).alias("window_end"), "days"
    )
    return wh.replace(PRICE_FETCH_PLAN, plan)
