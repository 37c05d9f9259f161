"""Queries that bring several feeds together: industry returns, and two sources of Treasury yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.classification import load_crosswalk, load_naics_codes
from tidemark.plans.companies import project_company
from tidemark.plans.curves import curve_history
from tidemark.plans.prices import stored_prices
from tidemark.plans.yields import US_TREASURY_CURVE, load_treasury_yields
from tidemark.operators.merge import latest_per_key
from tidemark.schemas import COMPANY_DETAILS, NAICS_CODES, SIC_TO_NAICS
from tidemark.warehouse import Warehouse

# Maturities that both feeds have, with the series of the observations feed.
SHARED_MATURITIES = {
    "1M": "DGS1MO", "3M": "DGS3MO", "6M": "DGS6MO", "1Y": "DGS1",
    "2Y": "DGS2", "5Y": "DGS5", "10Y": "DGS10", "30Y": "DGS30",
}


def industry_monthly_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Mean monthly share-price return of each NAICS industry over the companies mapped to it.

    A company's return is its last positive close of the month over its first, less 1. It counts fully in
    each of its industries, and in a NULL one if its SIC code is NULL or not mapped.
    """
    codes = Warehouse.fresh(spark, "codes")
    load_crosswalk(spark, landing, codes)
    load_naics_codes(spark, landing, codes)
    close = F.col("close").cast("double")
    bars = stored_prices(spark, landing).filter((close > 0) & (close < float("inf")))
    returns = bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        (F.max_by(close, "date") / F.min_by(close, "date") - 1).alias("change")
    )
    companies = latest_per_key(project_company(spark, landing), ["ticker"], ["seq"])
    companies = COMPANY_DETAILS.conform(companies).select("ticker", "sic_code")
    mapped = codes.read(SIC_TO_NAICS).select("sic_code", "naics_code").distinct()
    found = returns.join(companies, "ticker").join(mapped, "sic_code", "left").groupBy("naics_code", "month")
    found = found.agg(F.count("*").alias("companies"), F.avg("change").alias("avg_return"))
    return found.join(codes.read(NAICS_CODES), "naics_code", "left").select(
        "naics_code", "description", "month", "companies", "avg_return"
    )


def reconcile_treasury_feeds(spark: SparkSession, landing: str, curve_id: int = US_TREASURY_CURVE) -> DataFrame:
    """The yields of both Treasury feeds side by side, per date and shared maturity, with their difference."""
    records = load_treasury_yields(spark, landing).filter(
        (F.col("curve_id") == curve_id) & F.col("maturity").isin(*SHARED_MATURITIES)
    )
    records = records.select("date", "maturity", F.col("yield").alias("record_yield"))
    wide = curve_history(spark, landing).select("date", *(F.col(s).alias(m) for m, s in SHARED_MATURITIES.items()))
    series = wide.unpivot(["date"], list(SHARED_MATURITIES), "maturity", "series_yield").filter("series_yield is not null")
    difference = F.col("record_yield").cast("double") - F.col("series_yield").cast("double")
    return records.join(series, ["date", "maturity"], "full").select(
        "date", "maturity", "record_yield", "series_yield", difference.alias("difference")
    )
