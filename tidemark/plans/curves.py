"""Treasury curves from daily series observations.

The observation feed lands one row per (series, date) observation fetched; fetches
overlap, so per (series, date) the observation with the greatest ``obs_id`` wins. The
wide curve table ``treasury_curves`` has one row per date and one float column per
constant-maturity series. Curve queries read that table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_literal, observation_value, strict_date
from tidemark.operators.merge import latest_per_key
from tidemark.schemas import ALL_SERIES, CURVE_CELLS, CURVE_SERIES, TREASURY_CURVES
from tidemark.sources.landing import read_landed
from tidemark.warehouse import Warehouse

DEFAULT_CURVE_DATE = "2016-02-16"

_SERIES_LIST = ", ".join(f"'{s}'" for s in CURVE_SERIES)
_ALL_SERIES_LIST = ", ".join(f"'{s}'" for s in ALL_SERIES)


def _latest_obs_sql(series_list: str) -> str:
    return f"""
(SELECT series_id, date, value FROM
   (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY obs_id DESC) AS _k
    FROM series_observations WHERE series_id IN ({series_list}))
 WHERE _k = 1)
"""


_VALUE_SQL = "CASE WHEN value = '.' THEN NULL ELSE CAST(value AS DOUBLE) END"
_DATE_SQL = "CAST(strptime(date, '%Y-%m-%d') AS DATE)"

CLEAN_OBSERVATIONS_SQL = f"""
SELECT DISTINCT obs_id, series_id, {_DATE_SQL} AS date, {_VALUE_SQL} AS value FROM series_observations
"""

LOAD_TREASURY_CURVES_SQL = f"""
SELECT date, {", ".join(f"max(value) FILTER (WHERE series_id = '{s}') AS {s}" for s in CURVE_SERIES)}
FROM (SELECT series_id, {_DATE_SQL} AS date, CAST({_VALUE_SQL} AS FLOAT) AS value
      FROM {_latest_obs_sql(_SERIES_LIST)})
GROUP BY date
"""

PIVOT_CURVE_SQL = f"""
SELECT date, {", ".join(f"max(value) FILTER (WHERE series_id = '{s}') AS {s}" for s in ALL_SERIES)}
FROM (SELECT series_id, {_DATE_SQL} AS date, {_VALUE_SQL} AS value
      FROM {_latest_obs_sql(_ALL_SERIES_LIST)})
GROUP BY date ORDER BY date
"""

SRC_SERIES_OBSERVATIONS_SQL = f"""
SELECT series_id, date, value FROM
  (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY {_DATE_SQL}) AS _n
   FROM {_latest_obs_sql(_SERIES_LIST)})
WHERE _n <= 100000
"""

CURVE_HISTORY_SQL = f"SELECT * FROM ({LOAD_TREASURY_CURVES_SQL}) ORDER BY date DESC"
CURVE_ON_DATE_SQL = f"SELECT * FROM ({LOAD_TREASURY_CURVES_SQL}) WHERE date = DATE '{DEFAULT_CURVE_DATE}'"
CURVE_LATEST_SQL = f"SELECT * FROM ({LOAD_TREASURY_CURVES_SQL}) ORDER BY date DESC LIMIT 1"
CURVE_PAGE_SQL = CURVE_HISTORY_SQL
CURVE_PAGE_COUNTS_SQL = f"""
SELECT count(*) AS count, count(*) AS total_count, CAST(0 AS BIGINT) AS "offset"
FROM ({LOAD_TREASURY_CURVES_SQL})
"""
CURVE_LAST_N_SQL = f"""
SELECT * FROM (SELECT * FROM ({LOAD_TREASURY_CURVES_SQL}) ORDER BY date DESC LIMIT 10) ORDER BY date
"""


# --- observations -------------------------------------------------------------------


def _observations(spark: SparkSession, landing: str, series: list[str] | None = None) -> DataFrame:
    obs = read_landed(spark, landing, "series_observations")
    if series is not None:
        obs = obs.filter(F.col("series_id").isin(series))
    return obs


def latest_observations(obs: DataFrame) -> DataFrame:
    """Per (series, date text) the observation with the greatest ``obs_id``; identical
    copies of a row collapse into one."""
    narrow = obs.select("series_id", "date", "obs_id", "value")
    return latest_per_key(narrow, ["series_id", "date"], ["obs_id"])


def clean_observations(spark: SparkSession, landing: str) -> DataFrame:
    """Typed observations, one per distinct landed row: strict ISO dates and numeric
    values, with exactly '.' as NULL; bad text raises; no row is dropped."""
    obs = _observations(spark, landing).dropDuplicates(["obs_id"])
    return obs.select(
        "obs_id", "series_id", strict_date("date").alias("date"), observation_value("value").alias("value")
    )


def src_series_observations(
    spark: SparkSession,
    landing: str,
    series_ids: str | list[str] | None = None,
    observation_start: str | None = None,
    observation_end: str | None = None,
    limit: int | None = 100_000,
) -> DataFrame:
    """Text observations of one or many series (default the eight curve series).

    Per (series, date) the latest observation; optional inclusive date bounds; per
    series the ``limit`` earliest dates (None: all). Values are the landed text, '.' included.
    """
    ids = CURVE_SERIES if series_ids is None else ([series_ids] if isinstance(series_ids, str) else list(series_ids))
    if not ids:
        raise ValueError("no series requested")
    latest = latest_observations(_observations(spark, landing, ids)).withColumn("_day", strict_date("date"))
    if observation_start:
        latest = latest.filter(F.col("_day") >= date_literal(observation_start))
    if observation_end:
        latest = latest.filter(F.col("_day") <= date_literal(observation_end))
    if limit is None:
        return latest.select("series_id", "date", "value")
    # A rank filter: Spark applies it per partition before the shuffle (a group limit),
    # so no series ships more than ``limit`` rows from any task.
    rank = F.row_number().over(Window.partitionBy("series_id").orderBy("_day"))
    return latest.withColumn("_n", rank).filter(F.col("_n") <= limit).select("series_id", "date", "value")


def _wide(latest: DataFrame, series: list[str], value_type: str) -> DataFrame:
    typed = latest.select(
        "series_id", strict_date("date").alias("date"), observation_value("value").cast(value_type).alias("value")
    )
    one_per_cell: Column = F.when(
        F.count(F.lit(1)) > 1, F.raise_error(F.lit("repeated (date, series) observation"))
    ).otherwise(F.max("value"))
    return typed.groupBy("date").pivot("series_id", series).agg(one_per_cell).select("date", *series)


def pivot_curve(spark: SparkSession, landing: str) -> DataFrame:
    """Long observations of the eleven Treasury series to one row per date (ascending)
    and one double column per series; NULL where a series has no value."""
    latest = latest_observations(_observations(spark, landing, ALL_SERIES))
    return _wide(latest, ALL_SERIES, "double").orderBy("date")


def curve_rows(observations: DataFrame) -> DataFrame:
    """Wide ``treasury_curves`` rows from landed observations of any series."""
    latest = latest_observations(observations.filter(F.col("series_id").isin(CURVE_SERIES)))
    return _wide(latest, CURVE_SERIES, "float")


def load_treasury_curves(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None, table_name: str = TREASURY_CURVES.name
) -> DataFrame:
    """Load the eight curve series into ``treasury_curves`` or another named table, one row per date.

    A date with a winning observation in any series gets a row (all-NULL rows stay);
    the load upserts by date and a NULL overwrites a stored value.
    """
    wh = warehouse or Warehouse.fresh(spark, "curves")
    observations = _observations(spark, landing)
    if warehouse is not None and table_name == TREASURY_CURVES.name:
        wh.merge(CURVE_CELLS, curve_cells(observations))
    return wh.merge(replace(TREASURY_CURVES, name=table_name), curve_rows(observations))


def load_named_treasury_curves(spark: SparkSession, landing: str, table_name: str = "treasury_curves_copy") -> DataFrame:
    """The same load into a table of the caller's choice; ``treasury_curves`` is left as it is."""
    return load_treasury_curves(spark, landing, table_name=table_name)


def observed_cells(observations: DataFrame) -> DataFrame:
    """The typed value of each curve series and date among landed observations; the greatest ``obs_id`` wins."""
    latest = latest_observations(observations.filter(F.col("series_id").isin(CURVE_SERIES)))
    return latest.select(
        "series_id", strict_date("date").alias("date"), "obs_id", observation_value("value").cast("float").alias("value")
    )


def curve_cells(observations: DataFrame) -> DataFrame:
    """One cell per loaded date and curve series, from which streamed loads rebuild the wide rows.

    A series without an observation on a loaded date has a NULL cell that any later
    observation replaces.
    """
    latest = observed_cells(observations)
    every = latest.select("date").distinct().select(
        F.explode(F.array(*map(F.lit, CURVE_SERIES))).alias("series_id"), "date"
    )
    return every.join(latest, ["series_id", "date"], "left").select(
        "series_id", "date", F.coalesce("obs_id", F.lit(-1).cast("bigint")).alias("obs_id"), "value"
    )


# --- curve queries ------------------------------------------------------------------


def _curves(spark: SparkSession, landing: str, warehouse: Warehouse | None) -> DataFrame:
    if warehouse is None:
        return TREASURY_CURVES.conform(curve_rows(_observations(spark, landing))).select(*TREASURY_CURVES.columns)
    return warehouse.read(TREASURY_CURVES)


def _required(df: DataFrame, required: bool, what: str) -> DataFrame:
    if required and df.isEmpty():
        raise LookupError(f"no curve rows for {what}")
    return df


def curve_on_date(
    spark: SparkSession,
    landing: str,
    date: str = DEFAULT_CURVE_DATE,
    required: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The curve row of exactly that date (0 or 1 rows); never an earlier day."""
    rows = _curves(spark, landing, warehouse).filter(F.col("date") == date_literal(date))
    return _required(rows, required, date)


def curve_latest(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The row with the greatest date, even if all its yields are NULL."""
    return _curves(spark, landing, warehouse).orderBy(F.col("date").desc()).limit(1)


def curve_history(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole curve table, newest date first."""
    return _curves(spark, landing, warehouse).orderBy(F.col("date").desc())


def curve_last_n(
    spark: SparkSession,
    landing: str,
    n: int = 10,
    ascending: bool = True,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The ``n`` newest curve rows, in ascending (tail) or descending (head) order."""
    newest = _curves(spark, landing, warehouse).orderBy(F.col("date").desc()).limit(n)
    return newest.orderBy("date") if ascending else newest


def curve_page(
    spark: SparkSession,
    landing: str,
    date: str | None = None,
    limit: int | None = None,
    offset: int = 0,
    latest_only: bool = False,
    required: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """One curve request; the first matching mode wins:

    ``date``: that date's row (limit and latest_only not applied); ``latest_only``: the
    newest row, no paging; ``limit``: a page of rows by date descending after skipping
    ``offset``; otherwise all rows by date descending (offset ignored).
    """
    table = _curves(spark, landing, warehouse)
    newest_first = table.orderBy(F.col("date").desc())
    if date is not None:
        rows = table.filter(F.col("date") == date_literal(date))
    elif latest_only:
        rows = newest_first.limit(1)
    elif limit is not None:
        rows = newest_first.offset(offset).limit(limit)
    else:
        rows = newest_first
    return _required(rows, required, "the request")


def curve_page_counts(
    spark: SparkSession,
    landing: str,
    date: str | None = None,
    limit: int | None = None,
    offset: int = 0,
    latest_only: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """``count``, ``total_count`` and the reported ``offset`` of a curve request.

    All three follow from one aggregation over the table: the row count and, in date
    mode, the rows of that date; a page's size is ``clamp(total - offset, 0, limit)``.
    """
    table = _curves(spark, landing, warehouse)
    matched = F.count_if(F.col("date") == date_literal(date)) if date is not None else F.lit(0)
    stats = table.agg(F.count(F.lit(1)).alias("total"), matched.alias("matched"))
    total = F.col("total")
    if date is not None:
        count = F.col("matched")
    elif latest_only:
        count = F.least(total, F.lit(1))
    elif limit is not None:
        count = F.greatest(F.least(total - F.lit(offset), F.lit(limit)), F.lit(0))
    else:
        count = total
    total_count = total if (limit is not None and date is None) else count
    reported = offset if limit is not None else 0
    return stats.select(
        count.cast("bigint").alias("count"),
        total_count.cast("bigint").alias("total_count"),
        F.lit(reported).cast("bigint").alias("offset"),
    )
