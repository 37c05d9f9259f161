"""Plan shape: the crosswalk is broadcast, price lookups prune and push down, and no
job evaluates Python per row."""

import pytest

from test_parity import JOBS, ORDERED
from tidemark.plans import companies, prices
from tidemark.warehouse import Warehouse


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_company_industry_broadcasts_the_crosswalk(spark, tiny):
    plan = plan_of(companies.company_industry(spark, tiny))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_price_range_prunes_months_and_pushes_the_symbol(spark, tiny):
    wh = Warehouse.fresh(spark, "test-plan-prices")
    prices.load_price_history(spark, tiny, wh)
    df = prices.price_history_range(spark, tiny, start_date="2024-03-01", end_date="2024-06-28", warehouse=wh)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(month" in plan
    assert ">= 202403)" in plan and "<= 202406)]" in plan
    assert "EqualTo(ticker_key,I:QMX100)" in plan
    assert "GreaterThanOrEqual(date,2024-03-01T00:00)" in plan


@pytest.mark.parametrize("job", [job for job, _ in JOBS + ORDERED], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
