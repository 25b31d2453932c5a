"""Plan shape: reports stay on built-in expressions and read only the columns they use."""

import pytest

from retailforge.plans import batches, change_feed, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    reports.revenue_by_store_status, reports.revenue_by_state_month, reports.daily_order_totals,
    reports.top_stores_by_revenue, reports.customer_order_summary, reports.orders_before_signup,
    reports.store_revenue_7day, reports.monthly_active_customers, reports.customer_rfm,
    reports.customer_signup_cohorts, quality.verify_retail_integrity, quality.duplicate_customer_emails,
    quality.inactive_customers, quality.email_domain_counts, change_feed.latest_change_per_order,
    change_feed.late_changes, batches.order_batch_report, batches.conform_order_batch,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(reports.revenue_by_store_status(spark, sf0001))
    assert "ReadSchema: struct<id_loja:bigint,valor_total:decimal(10,2),status:string>" in plan


def test_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(reports.daily_order_totals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(data_pedido)]" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.revenue_by_store_status(spark, sf0001))
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")


def test_command_line_lists_jobs():
    from retailforge.__main__ import jobs
    names = set(jobs())
    assert {"revenue_by_store_status", "daily_retail_load", "apply_order_changes", "stream_order_batches"} <= names
