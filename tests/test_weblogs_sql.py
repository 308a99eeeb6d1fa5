"""Web-log jobs agree with their reference SQL run in DuckDB."""

import pytest
from pyspark.sql import functions as F

from tallyho.jobs import weblogs as jobs
from tallyho.plans import weblogs as plans

from tests.sqlcheck import assert_same, duck_connection

CASES = [
    (jobs.parse_access_log, plans.PARSE_ACCESS_LOG_SQL),
    (jobs.unmatched_log_lines, plans.UNMATCHED_LOG_LINES_SQL),
    (jobs.department_traffic, plans.DEPARTMENT_TRAFFIC_SQL),
    (jobs.department_traffic_sliding, plans.DEPARTMENT_TRAFFIC_SLIDING_SQL),
    (jobs.top_user_agents, plans.TOP_USER_AGENTS_SQL),
    (jobs.top_urls, plans.TOP_URLS_SQL),
    (jobs.error_rate_alarm, plans.ERROR_RATE_ALARM_SQL),
    (jobs.error_alarm_by_log_time, plans.ERROR_ALARM_BY_LOG_TIME_SQL),
    (jobs.batch_agent_counts, plans.BATCH_AGENT_COUNTS_SQL),
    (jobs.clickstream_sessions, plans.CLICKSTREAM_SESSIONS_SQL),
    (jobs.open_sessions_snapshot, plans.OPEN_SESSIONS_SNAPSHOT_SQL),
    (jobs.sessions_per_client, plans.SESSIONS_PER_CLIENT_SQL),
    (jobs.top_landing_pages, plans.TOP_LANDING_PAGES_SQL),
    (jobs.status_counts_per_minute, plans.STATUS_COUNTS_PER_MINUTE_SQL),
    (jobs.top_failing_urls, plans.TOP_FAILING_URLS_SQL),
    (jobs.top_clients_per_hour, plans.TOP_CLIENTS_PER_HOUR_SQL),
    (jobs.unique_clients_per_hour, plans.UNIQUE_CLIENTS_PER_HOUR_SQL),
    (jobs.late_log_lines, plans.LATE_LOG_LINES_SQL),
    (jobs.top_viewed_products, plans.TOP_VIEWED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert assert_same(job(spark, source), duck_connection(source), sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_clients_within_five_percent(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = jobs.unique_clients_per_hour(spark, source)
    approx = jobs.approx_unique_clients_per_hour(spark, source).withColumnRenamed("clients", "est")
    rows = exact.join(approx, "hour_start", "full").collect()
    assert rows
    for r in rows:
        assert r.clients is not None and r.est is not None
        assert abs(r.est - r.clients) <= 0.05 * r.clients


def test_sliding_department_law(spark, sf001):
    """Hits over all five-minute windows equal five times the department rows."""
    sliding = jobs.department_traffic_sliding(spark, sf001).agg(F.sum("hits")).first()[0]
    tumbling = jobs.department_traffic(spark, sf001).agg(F.sum("hits")).first()[0]
    assert sliding == 5 * tumbling
