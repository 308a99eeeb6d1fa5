"""Retail reports agree with their reference SQL run in DuckDB on the sample tables."""

import pytest

from tallyho.jobs import retail as jobs
from tallyho.plans import retail as plans

from tests.sqlcheck import assert_same, duck_connection

CASES = [
    (jobs.daily_revenue, plans.DAILY_REVENUE_SQL),
    (jobs.department_daily_revenue, plans.DEPARTMENT_DAILY_REVENUE_SQL),
    (jobs.monthly_department_revenue, plans.MONTHLY_DEPARTMENT_REVENUE_SQL),
    (jobs.category_daily_revenue, plans.CATEGORY_DAILY_REVENUE_SQL),
    (jobs.cumulative_daily_revenue, plans.CUMULATIVE_DAILY_REVENUE_SQL),
    (jobs.average_order_value_daily, plans.AVERAGE_ORDER_VALUE_DAILY_SQL),
    (jobs.top_priced_products_by_category, plans.TOP_PRICED_PRODUCTS_BY_CATEGORY_SQL),
    (jobs.top_selling_products_by_category, plans.TOP_SELLING_PRODUCTS_BY_CATEGORY_SQL),
    (jobs.customer_revenue_totals, plans.CUSTOMER_REVENUE_TOTALS_SQL),
    (jobs.top_customers_by_revenue, plans.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (jobs.order_status_daily_counts, plans.ORDER_STATUS_DAILY_COUNTS_SQL),
    (jobs.customer_order_counts, plans.CUSTOMER_ORDER_COUNTS_SQL),
    (jobs.repeated_order_rows, plans.REPEATED_ORDER_ROWS_SQL),
    (jobs.order_item_subtotal_mismatches, plans.ORDER_ITEM_SUBTOTAL_MISMATCHES_SQL),
    (jobs.orphan_order_items, plans.ORPHAN_ORDER_ITEMS_SQL),
    (jobs.products_never_ordered, plans.PRODUCTS_NEVER_ORDERED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    n = assert_same(job(spark, source), duck_connection(source), sql)
    if job is not jobs.products_never_ordered:
        assert n > 0
