"""Plan-level invariants: marts partition silver's revenue, and jobs stay in the JVM."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from retailflow.plans import deliveries, gold, reports
from retailflow.plans.silver import silver

REVENUE_MARTS = {
    "daily_sales_summary": "total_revenue",
    "product_performance": "total_revenue",
    "monthly_trends": "revenue",
    "payment_analysis": "total_revenue",
    "category_analysis": "total_revenue",
    "location_analysis": "total_revenue",
    "discount_analysis": "total_revenue",
    "customer_analysis": "total_revenue",
    "ml_features": "daily_revenue",
}


def test_every_mart_partitions_silver_revenue(spark, odd):
    total = silver(spark, odd).agg(F.sum("total_spent")).first()[0]
    for name, col in REVENUE_MARTS.items():
        got = getattr(gold, name)(spark, odd).agg(F.sum(col)).first()[0]
        assert got == pytest.approx(total, rel=1e-9), name


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_summary_reads_only_its_columns(spark, sf001):
    plan = _plan_text(gold.daily_sales_summary(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        for unused in ("category", "item", "payment_method", "location", "discount_applied", "price_per_unit"):
            assert f"{unused}:" not in line


def test_landed_row_audit_reads_no_text_it_does_not_judge(spark, sf001):
    plan = _plan_text(deliveries.landed_row_audit(spark, sf001))
    assert "total_spent" in plan
    for unused in ("customer_id", "category", "item", "payment_method", "location"):
        assert f"{unused}:" not in plan


@pytest.mark.parametrize("job", [reports.executive_kpis, gold.monthly_trends, gold.daily_sales_summary], ids=lambda j: j.__name__)
def test_distinct_counts_repeat_no_rows(spark, sf001, job):
    # An Expand would repeat every sale for each distinct count and keep all measures for each value.
    assert "Expand" not in _plan_text(job(spark, sf001))
