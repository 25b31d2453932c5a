import pytest

from retailforge.plans import reports as R

from .oracle import assert_same, duck

CASES = [
    (R.revenue_by_store_status, R.REVENUE_BY_STORE_STATUS_SQL),
    (R.revenue_by_state_month, R.REVENUE_BY_STATE_MONTH_SQL),
    (R.daily_order_totals, R.DAILY_ORDER_TOTALS_SQL),
    (R.top_stores_by_revenue, R.TOP_STORES_BY_REVENUE_SQL),
    (R.customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL),
    (R.orders_before_signup, R.ORDERS_BEFORE_SIGNUP_SQL),
    (R.status_share_check, R.STATUS_SHARE_CHECK_SQL),
    (R.amount_profile, R.AMOUNT_PROFILE_SQL),
    (R.store_revenue_7day, R.STORE_REVENUE_7DAY_SQL),
    (R.monthly_active_customers, R.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (R.cancellation_rate_by_month, R.CANCELLATION_RATE_BY_MONTH_SQL),
    (R.amount_histogram, R.AMOUNT_HISTOGRAM_SQL),
    (R.customer_rfm, R.CUSTOMER_RFM_SQL),
    (R.customer_signup_cohorts, R.CUSTOMER_SIGNUP_COHORTS_SQL),
    (R.first_order_delay, R.FIRST_ORDER_DELAY_SQL),
    (R.orders_per_customer_histogram, R.ORDERS_PER_CUSTOMER_HISTOGRAM_SQL),
    (R.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
    (R.order_amount_outliers, R.ORDER_AMOUNT_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
