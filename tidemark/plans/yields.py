"""Yield curves in long form: curve metadata, wide yield records and their checks.

Wide yield records (one row per curve and date, one column per maturity) are
unpivoted to ``treasury_yields`` rows keyed by (curve, date, maturity). Records of
curves not in the curve catalogue are reported and not loaded, and loads with a
missing required value are rejected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_literal, strict_date
from tidemark.operators.merge import first_per_key, latest_per_key
from tidemark.operators.quality import missing_required, unknown_keys
from tidemark.schemas import CURVES, TREASURY_YIELDS, YIELD_COLUMNS, YIELD_LABELS
from tidemark.sources.landing import read_landed
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

US_TREASURY_CURVE = 1
DEFAULT_YIELD_DATE = "2021-07-06"

_DATE_SQL = "CAST(strptime(date, '%Y-%m-%d') AS DATE)"
_KNOWN_SQL = "(SELECT DISTINCT curve_id FROM curve_catalog WHERE name IS NOT NULL AND currency IS NOT NULL)"

UNPIVOT_YIELDS_SQL = f"""
SELECT record_id, curve_id, {_DATE_SQL} AS date, maturity, yield FROM (
  SELECT record_id, curve_id, date, {", ".join(f'{c} AS "{m}"' for c, m in YIELD_LABELS)}
  FROM yield_records)
UNPIVOT (yield FOR maturity IN ({", ".join(f'"{m}"' for _, m in YIELD_LABELS)}))
"""

LOAD_TREASURY_YIELDS_SQL = f"""
SELECT CAST(curve_id AS INTEGER) AS curve_id, date, maturity, CAST(yield AS FLOAT) AS yield FROM
  (SELECT *, row_number() OVER (PARTITION BY curve_id, date, maturity ORDER BY record_id DESC) AS _k
   FROM ({UNPIVOT_YIELDS_SQL}) WHERE curve_id IN {_KNOWN_SQL})
WHERE _k = 1
"""

CHECK_FOREIGN_KEY_SQL = f"""
SELECT record_id, curve_id, date FROM yield_records
WHERE curve_id IS NULL OR curve_id NOT IN {_KNOWN_SQL}
"""

CHECK_REQUIRED_SQL = """
SELECT 'curve_catalog' AS source, load_id AS row_id, 'curve_id' AS column_name FROM curve_catalog WHERE curve_id IS NULL
UNION ALL SELECT 'curve_catalog', load_id, 'name' FROM curve_catalog WHERE name IS NULL
UNION ALL SELECT 'curve_catalog', load_id, 'currency' FROM curve_catalog WHERE currency IS NULL
UNION ALL SELECT 'yield_records', record_id, 'curve_id' FROM yield_records WHERE curve_id IS NULL
UNION ALL SELECT 'yield_records', record_id, 'date' FROM yield_records WHERE date IS NULL
"""

LOAD_CURVE_METADATA_SQL = """
WITH accepted AS (SELECT * FROM curve_catalog
                  WHERE curve_id IS NOT NULL AND name IS NOT NULL AND currency IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY curve_id ORDER BY load_id DESC) AS _k
                          FROM accepted) WHERE _k = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY curve_id ORDER BY load_id) AS _k
                         FROM accepted) WHERE _k = 1)
SELECT CAST(latest.curve_id AS INTEGER) AS curve_id, latest.name, latest.currency, latest.country,
       latest.description, first.loaded_at AS created_at
FROM latest JOIN first USING (curve_id)
"""

_YIELD_SELECT = f"{_DATE_SQL} AS date, {', '.join(YIELD_COLUMNS)}"

SRC_YIELDS_ON_DATE_SQL = f"""
SELECT {_YIELD_SELECT} FROM yield_records
WHERE curve_id = {US_TREASURY_CURVE} AND date = '{DEFAULT_YIELD_DATE}'
ORDER BY record_id DESC LIMIT 1
"""

SRC_YIELDS_RANGE_SQL = f"""
SELECT {_YIELD_SELECT} FROM
  (SELECT *, row_number() OVER (PARTITION BY {_DATE_SQL} ORDER BY record_id DESC) AS _k
   FROM yield_records WHERE curve_id = {US_TREASURY_CURVE})
WHERE _k = 1 ORDER BY date DESC
"""


def known_curves(spark: SparkSession, landing: str) -> DataFrame:
    """Curve ids with at least one catalogue load naming both name and currency."""
    catalog = read_landed(spark, landing, "curve_catalog")
    return (
        catalog.filter(F.col("name").isNotNull() & F.col("currency").isNotNull())
        .select("curve_id").distinct()
    )


def unpivot_records(records: DataFrame) -> DataFrame:
    """Wide yield records to long rows: one per record and non-NULL maturity, labelled
    1M to 30Y; 0.0 and negative yields are kept."""
    labelled = records.select(
        "record_id", "curve_id", strict_date("date").alias("date"),
        *[F.col(c).alias(label) for c, label in YIELD_LABELS],
    )
    long = labelled.unpivot(
        ["record_id", "curve_id", "date"], [label for _, label in YIELD_LABELS], "maturity", "yield"
    )
    return long.filter(F.col("yield").isNotNull())


def unpivot_yields(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed yield record in long form, neither deduplicated nor checked."""
    return unpivot_records(read_landed(spark, landing, "yield_records"))


def check_foreign_key(spark: SparkSession, landing: str) -> DataFrame:
    """Yield records whose curve is not a known curve (record id, curve id, date text)."""
    records = read_landed(spark, landing, "yield_records").select("record_id", "curve_id", "date")
    unknown = unknown_keys(records, known_curves(spark, landing), "curve_id")
    return unknown.select("record_id", "curve_id", "date")


def check_required(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of the curve and yield batches with a NULL key or required column."""
    catalog = read_landed(spark, landing, "curve_catalog")
    records = read_landed(spark, landing, "yield_records")
    return missing_required(catalog, "curve_catalog", "load_id", CURVES.required).unionByName(
        missing_required(records, "yield_records", "record_id", ["curve_id", "date"])
    )


def load_treasury_yields(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Unpivot yield records, check their curves, and upsert ``treasury_yields``.

    Records of unknown curves or without a date are reported and not loaded; per (curve, date, maturity)
    the yield of the greatest record id wins, so a later NULL never erases a yield.
    """
    wh = warehouse or Warehouse.fresh(spark, "yields")
    known = known_curves(spark, landing).withColumn("_known", F.lit(True))
    records = read_landed(spark, landing, "yield_records")
    # Records of unknown curves are counted in the pass that loads the others.
    observation = Observation("yield_load")
    checked = records.join(known, "curve_id", "left").observe(
        observation,
        F.count_if(F.col("_known").isNull()).alias("unknown"),
        F.count_if(F.col("date").isNull()).alias("undated"),
    )
    long = unpivot_records(checked.filter(F.col("_known") & F.col("date").isNotNull()).drop("_known"))
    candidates = long.select(
        F.col("curve_id").cast("int").alias("curve_id"), "date", "maturity",
        F.col("yield").cast("float").alias("yield"), "record_id",
    )
    # The versioned merge picks the greatest record id per key among stored and new rows.
    table = wh.merge(TREASURY_YIELDS, candidates, version="record_id")
    counts = observation.get
    if counts["unknown"] or counts["undated"]:
        log.warning("yield load: %(unknown)d records of unknown curves, %(undated)d without a date not loaded", counts)
    return table


def load_curve_metadata(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert curve catalogue loads into ``curves`` in load order.

    Loads missing curve_id, name or currency are rejected (reported with the missing
    column). Per curve the latest accepted load sets the attributes, NULLs included;
    ``created_at`` is the time of the curve's first accepted load and never changes.
    """
    wh = warehouse or Warehouse.fresh(spark, "curve-metadata")
    loads = read_landed(spark, landing, "curve_catalog")
    rejected = missing_required(loads, "curve_catalog", "load_id", CURVES.required)
    wh.report("rejected_curve_loads", rejected)
    accepted = loads.filter(
        F.col("curve_id").isNotNull() & F.col("name").isNotNull() & F.col("currency").isNotNull()
    )
    latest = latest_per_key(
        accepted.select("curve_id", "load_id", "name", "currency", "country", "description"),
        ["curve_id"], ["load_id"],
    )
    first = first_per_key(accepted.select("curve_id", "load_id", "loaded_at"), ["curve_id"], ["load_id"])
    stored = wh.scan(CURVES).select(
        F.col("curve_id").cast("bigint").alias("curve_id"), F.col("created_at").alias("stored_created_at")
    )
    rows = (
        latest.join(first.select("curve_id", F.col("loaded_at").alias("first_loaded_at")), "curve_id")
        .join(stored, "curve_id", "left")
        .select(
            F.col("curve_id").cast("int").alias("curve_id"), "name", "currency", "country", "description",
            F.coalesce("stored_created_at", "first_loaded_at").alias("created_at"), "load_id",
        )
    )
    return wh.merge(CURVES, rows, version="load_id")


def _curve_records(spark: SparkSession, landing: str, curve_id: int) -> DataFrame:
    return read_landed(spark, landing, "yield_records").filter(F.col("curve_id") == curve_id)


def _wide_yields(records: DataFrame) -> DataFrame:
    return records.select(strict_date("date").alias("date"), *YIELD_COLUMNS)


def src_yields_on_date(
    spark: SparkSession, landing: str, date: str = DEFAULT_YIELD_DATE, curve_id: int = US_TREASURY_CURVE
) -> DataFrame:
    """The wide 11-maturity record of a curve for one date (the latest record of that
    date); no record gives no rows."""
    rows = _curve_records(spark, landing, curve_id).filter(F.col("date") == date)
    return _wide_yields(rows.orderBy(F.col("record_id").desc()).limit(1))


def src_yields_range(
    spark: SparkSession,
    landing: str,
    curve_id: int = US_TREASURY_CURVE,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Yield records of a curve within optional inclusive bounds, one per date (the
    latest record), newest first."""
    rows = _curve_records(spark, landing, curve_id).withColumn("_day", strict_date("date"))
    if start_date:
        rows = rows.filter(F.col("_day") >= date_literal(start_date))
    if end_date:
        rows = rows.filter(F.col("_day") <= date_literal(end_date))
    latest = latest_per_key(rows.select("_day", "record_id", "date", *YIELD_COLUMNS), ["_day"], ["record_id"])
    return _wide_yields(latest).orderBy(F.col("date").desc())
