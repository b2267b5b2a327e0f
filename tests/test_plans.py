"""Plan checks: native expressions but for the catalog parser, and no single-task exchange over raw rows."""

import re

import pytest

from shelfwise.plans import analytics_jobs as A
from shelfwise.plans import jobs as J

QUERIES = {
    "clean_sales": J.clean_sales_job, "upsert_sales": J.upsert_sales_job, "quality_metrics": J.quality_metrics,
    "mart_daily_sales": J.mart_daily_sales, "mart_store_sales": J.mart_store_sales,
    "mart_product_sales": J.mart_product_sales, "mart_average_check": J.mart_average_check,
    "mart_top_products": J.mart_top_products, "mart_inventory_balance": J.mart_inventory_balance,
    "payment_mix_daily": A.payment_mix_daily, "monthly_sales_summary": A.monthly_sales_summary,
    "revenue_rollup": A.revenue_rollup, "late_rows_report": A.late_rows_report,
    "store_missing_days": A.store_missing_days, "customer_rfm": A.customer_rfm,
}
# These need costs or catalog rows, whose documents are parsed in Python.
PARSE_CATALOG = {"upsert_sales", "quality_metrics", "revenue_rollup"}
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_native_and_reduces_before_single_task_exchanges(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    steps = set(re.findall(r"\w*EvalPython \[(\w+)", plan))
    assert steps == ({"_all_records"} if name in PARSE_CATALOG else set())
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if re.search(r"Exchange SinglePartition", line):
            depth = len(line) - len(line.lstrip(" :+-"))
            subtree = []
            for below in lines[i + 1:]:
                if len(below) - len(below.lstrip(" :+-")) <= depth:
                    break
                subtree.append(below)
            first_agg = next((j for j, b in enumerate(subtree) if any(a in b for a in AGGREGATES)), None)
            # Tables pinned by a checkpoint ("ExistingRDD") hold totals already.
            first_scan = next((j for j, b in enumerate(subtree) if "Scan" in b and "ExistingRDD" not in b), None)
            # Rows reaching one task have been aggregated on every path from a scan.
            assert first_scan is None or (first_agg is not None and first_agg < first_scan), \
                (name, "\n".join(lines[i:i + 6]))


def test_checkpoint_filter_reaches_the_crm_scan(spark, small_dir):
    plan = _plan(J.scan_crm_customers_job(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(updated_at", plan)
