"""Figures for investment research from the stored prices, reports and company details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import latest_per_key
from tidemark.plans.companies import project_company
from tidemark.plans.prices import stored_prices
from tidemark.plans.statements import load_financial_reports

DEFAULT_INDEX = "I:QMX100"

STOCK_BETAS_SQL = f"""
WITH bars AS (SELECT b.ticker, b.bar.timestamp AS ms, b.bar.close::FLOAT::DOUBLE AS close, batch_id
              FROM (SELECT ticker, batch_id, UNNEST(bars) AS bar FROM bar_batches WHERE status = 'ok') AS b),
prices AS (SELECT ticker, ms, close FROM (SELECT *, row_number() OVER (PARTITION BY ticker, ms ORDER BY batch_id DESC) AS _k FROM bars)
           WHERE _k = 1 AND close > 0 AND isfinite(close)),
matched AS (SELECT s.ticker, s.ms, s.close, i.close AS index_close FROM prices AS s JOIN prices AS i USING (ms)
            WHERE i.ticker = '{DEFAULT_INDEX}' AND s.ticker <> '{DEFAULT_INDEX}'),
returns AS (SELECT ticker, close / lag(close) OVER w - 1 AS own, index_close / lag(index_close) OVER w - 1 AS market
            FROM matched WINDOW w AS (PARTITION BY ticker ORDER BY ms))
SELECT ticker, count(own) AS returns,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM returns GROUP BY ticker HAVING count(own) > 0
"""


def stock_betas(spark: SparkSession, landing: str, index_ticker: str = DEFAULT_INDEX) -> DataFrame:
    """How strongly each symbol moves with an index: beta and correlation of their returns between common dates."""
    close = F.col("close").cast("double")
    prices = stored_prices(spark, landing).select("ticker", "date", close.alias("close"))
    prices = prices.filter((F.col("close") > 0) & (F.col("close") < float("inf")))
    index = prices.filter(F.col("ticker") == index_ticker).select("date", F.col("close").alias("index_close"))
    matched = prices.filter(F.col("ticker") != index_ticker).join(index, "date")
    in_order = Window.partitionBy("ticker").orderBy("date")

    def change(column: str) -> Column:
        return F.col(column) / F.lag(column).over(in_order) - 1

    returns = matched.select("ticker", change("close").alias("own"), change("index_close").alias("market"))
    moves, own_moves = F.min("market") < F.max("market"), F.min("own") < F.max("own")
    found = returns.filter("own is not null").groupBy("ticker").agg(
        F.count("*").alias("returns"),
        F.when(moves, F.when(own_moves, F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))).otherwise(0.0)).alias("beta"),
        # F.corr divides by zero for a symbol that does not move.
        F.when(moves & own_moves, F.try_divide(F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"),
    )
    return found.select("ticker", "returns", "beta", "correlation")


def company_valuation(spark: SparkSession, landing: str) -> DataFrame:
    """Margin, price-earnings and price-book ratio of each company over its latest four quarters.

    The sums are NULL unless four reports in one currency cover a year. Ratios need a divisor above 0, and those with the
    market value also its currency.
    """
    figures = load_financial_reports(spark, landing).filter("period = 'quarterly'")

    def item(name: str) -> Column:
        return F.max(F.when(F.col("item") == name, F.col("value")))

    quarters = figures.filter("statement = 'INCOME_STATEMENT'").groupBy("ticker", "fiscal_date").agg(
        F.max("currency").alias("currency"), item("totalRevenue").alias("revenue"), item("netIncome").alias("income")
    )
    # A row per quarter, so a company has a few hundred at most.
    recent = F.slice(F.sort_array(F.collect_list(F.struct("fiscal_date", "currency", "revenue", "income")), asc=False), 1, 4)
    latest = quarters.groupBy("ticker").agg(recent.alias("q")).withColumn("last", F.col("q")[0])
    same = F.forall("q", lambda q: F.coalesce(q["currency"] == F.col("last.currency"), F.lit(False)))
    year = (F.size("q") == 4) & (F.datediff(F.col("last.fiscal_date"), F.element_at("q", -1)["fiscal_date"]) <= 300) & same

    def total(name: str) -> Column:
        return F.when(year, F.aggregate("q", F.lit(0.0), lambda sum_, q: sum_ + q[name]))

    sums = latest.select(
        "ticker", F.col("last.fiscal_date").alias("fiscal_date"), F.col("last.currency").alias("currency"),
        total("revenue").alias("revenue"), total("income").alias("net_income"),
    )
    equity = figures.filter("statement = 'BALANCE_SHEET' and item = 'totalShareholderEquity'")
    equity = equity.select("ticker", "fiscal_date", "currency", F.col("value").alias("equity"))
    companies = latest_per_key(project_company(spark, landing), ["ticker"], ["seq"]).select("ticker", "name", "market_cap", "base_currency")
    found = sums.join(equity, ["ticker", "fiscal_date", "currency"], "left").join(companies, "ticker", "left")

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    priced = F.lower("base_currency") == F.lower("currency")
    return found.select(
        "ticker", "name", "fiscal_date", "currency", "revenue", "net_income", "equity", "market_cap",
        ratio("net_income", "revenue").alias("net_margin"), F.when(priced, ratio("market_cap", "net_income")).alias("price_earnings"),
        F.when(priced, ratio("market_cap", "equity")).alias("price_book"),
    )


def momentum_portfolios(spark: SparkSession, landing: str, months: int = 6) -> DataFrame:
    """Group stocks each month by their return over the last ``months``, and measure the next month's mean return.

    Portfolio 1 holds the lowest tenth. Stocks without a price ``months`` earlier are left out of a month.
    """
    close = F.col("close").cast("double")
    prices = stored_prices(spark, landing).filter(~F.col("ticker").startswith("I:") & (close > 0) & (close < float("inf")))
    ends = prices.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.max_by(close, "date").alias("close"))

    # One row per month of a stock: a window is as long as its history in months.
    by_month = Window.partitionBy("ticker").orderBy(F.year("month") * 12 + F.month("month"))

    def close_after(by: int) -> Column:
        return F.max("close").over(by_month.rangeBetween(by, by))

    ranked = ends.withColumns({"before": close_after(-months), "after": close_after(1)}).filter("before is not null")
    # One row per stock in a month: a window is as long as the list of stocks.
    order = Window.partitionBy("month").orderBy(F.col("close") / F.col("before"), "ticker")
    dealt = ranked.withColumn("portfolio", F.ntile(10).over(order))
    return dealt.groupBy("month", "portfolio").agg(
        F.count("*").alias("stocks"), F.avg(F.col("after") / F.col("close") - 1).alias("avg_return")
    )
