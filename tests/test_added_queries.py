"""Added reports agree with their reference SQL run in DuckDB."""

import pytest

from tallyho.jobs import retail as retail_jobs
from tallyho.jobs import stocks as stock_jobs
from tallyho.jobs import text as text_jobs
from tallyho.jobs import weblogs as weblog_jobs
from tallyho.plans import retail as retail_plans
from tallyho.plans import stocks as stock_plans
from tallyho.plans import text as text_plans
from tallyho.plans import weblogs as weblog_plans

from tests.sqlcheck import assert_same, duck_connection

CASES = [
    (stock_jobs.stock_price_history, stock_plans.STOCK_PRICE_HISTORY_SQL),
    (retail_jobs.customer_rfm_scores, retail_plans.CUSTOMER_RFM_SCORES_SQL),
    (retail_jobs.sales_fact_table, retail_plans.SALES_FACT_TABLE_SQL),
    (text_jobs.document_keywords, text_plans.DOCUMENT_KEYWORDS_SQL),
    (stock_jobs.stock_daily_returns, stock_plans.STOCK_DAILY_RETURNS_SQL),
    (weblog_jobs.session_duration_by_hour, weblog_plans.SESSION_DURATION_BY_HOUR_SQL),
    (weblog_jobs.product_conversion_funnel, weblog_plans.PRODUCT_CONVERSION_FUNNEL_SQL),
    (weblog_jobs.client_share_per_hour, weblog_plans.CLIENT_SHARE_PER_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert assert_same(job(spark, source), duck_connection(source), sql) > 0
