"""Industry classification tables: NAICS codes, SIC codes and the SIC-to-NAICS crosswalk.

Each load rebuilds its own table from a code list and touches no other table. Where a
code repeats in a list, the first row in the list's order wins (its landing order:
file, then position in the file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import first_per_key
from tidemark.schemas import NAICS_CODES, SIC_CODES, SIC_TO_NAICS
from tidemark.sources.files import scan_parquet
from tidemark.sources.landing import landed_path, read_landed
from tidemark.warehouse import Warehouse

# Row order of a list as DuckDB sees it: the scan order of the one file.
_ORDERED = "(SELECT *, row_number() OVER () AS _rn FROM {table})"

LOAD_NAICS_CODES_SQL = f"""
SELECT CAST(naics_code AS INTEGER) AS naics_code, naics_title AS description
FROM (SELECT *, row_number() OVER (PARTITION BY naics_code ORDER BY _rn) AS _k
      FROM {_ORDERED.format(table="naics_list")})
WHERE _k = 1
"""

LOAD_SIC_CODES_SQL = f"""
SELECT CAST(sic_code AS INTEGER) AS sic_code, office, industry
FROM (SELECT *, row_number() OVER (PARTITION BY sic_code ORDER BY _rn) AS _k
      FROM {_ORDERED.format(table="sic_list")})
WHERE _k = 1
"""

LOAD_CROSSWALK_SQL = f"""
SELECT CAST(sic_code AS INTEGER) AS sic_code, sic_description,
       CAST(naics_code AS INTEGER) AS naics_code, naics_description
FROM (SELECT *, row_number() OVER (PARTITION BY sic_code, naics_code ORDER BY _rn) AS _k
      FROM {_ORDERED.format(table="sic_naics_map")})
WHERE _k = 1
"""


def _first_rows(spark: SparkSession, landing: str, feed: str, keys: list[str], cols: list) -> DataFrame:
    rows = read_landed(spark, landing, feed, file_order=True)
    typed = rows.select(*[F.col(k).cast("int").alias(k) for k in keys], *cols, "_file", "_row")
    return first_per_key(typed, keys, ["_file", "_row"]).drop("_file", "_row")


def load_naics_codes(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild ``naics_codes`` from the NAICS list; the first row per code wins.

    Titles are kept exactly (leading spaces, trailing letters, NULL).
    """
    wh = warehouse or Warehouse.fresh(spark, "naics")
    first = _first_rows(spark, landing, "naics_list", ["naics_code"], [F.col("naics_title").alias("description")])
    return wh.replace(NAICS_CODES, first)


def load_sic_codes(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild ``sic_codes`` from the SIC list; a code already loaded wins over later rows."""
    wh = warehouse or Warehouse.fresh(spark, "sic")
    first = _first_rows(spark, landing, "sic_list", ["sic_code"], ["office", "industry"])
    return wh.replace(SIC_CODES, first)


def load_crosswalk(spark: SparkSession, landing: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild ``sic_to_naics`` from the crosswalk; the first row per code pair wins.

    A SIC code may map to several NAICS codes; NAICS codes missing from the NAICS list
    are kept.
    """
    wh = warehouse or Warehouse.fresh(spark, "crosswalk")
    first = _first_rows(
        spark, landing, "sic_naics_map", ["sic_code", "naics_code"], ["sic_description", "naics_description"]
    )
    return wh.replace(SIC_TO_NAICS, first)


SCAN_CROSSWALK_SQL = "SELECT sic_code, sic_description, naics_code, naics_description FROM sic_naics_map"


def scan_crosswalk(spark: SparkSession, landing: str) -> DataFrame:
    """The landed crosswalk file as stored: every row, repeats included, with its
    column names and values unchanged."""
    return scan_parquet(spark, landed_path(landing, "sic_naics_map"))
