"""Physical plans: ranking is limited per task before the shuffle, batch reports stay in
the JVM (no Python UDF), and filters and column pruning reach the scans."""

import pytest

from tallyho.jobs import posts, retail, stocks, text, weblogs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [retail.top_priced_products_by_category,
                                 stocks.top_stocks_by_day, stocks.top_stocks_by_month,
                                 retail.top_customers_by_revenue, weblogs.top_clients_per_hour])
def test_ranking_uses_group_limit(spark, sf001, job):
    assert "WindowGroupLimit" in _plan(job(spark, sf001))


@pytest.mark.parametrize("job", [retail.department_daily_revenue, stocks.load_stock_quotes,
                                 text.remove_stop_words, weblogs.top_urls,
                                 weblogs.clickstream_sessions, posts.post_length_stats])
def test_batch_reports_have_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan \
        and "BatchEvalPython" not in plan


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(retail.daily_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,COMPLETE)" in plan \
        or "EqualTo(order_status,COMPLETE)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:string,order_status:string>" in plan


def test_log_lines_are_split_once(spark, sf001):
    plan = _plan(weblogs.parse_access_log(spark, sf001))
    assert plan.count("split(") == 1


def test_only_product_ids_are_cast(spark, sf001):
    plan = _plan(weblogs.top_viewed_products(spark, sf001))
    assert "else isnotnull(try_cast(regexp_extract(" in plan
    assert "AND isnotnull(try_cast(regexp_extract(" not in plan
