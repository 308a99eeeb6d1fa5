"""Web-log jobs over the ``access_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import weblogs
from tallyho.sources.tables import read_table, read_tables


def _logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "access_log")


def parse_access_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.parsed_log(_logs(spark, source_dir))


def unmatched_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.unmatched_log_lines(_logs(spark, source_dir))


def department_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.department_traffic(_logs(spark, source_dir))


def department_traffic_sliding(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.department_traffic_sliding(_logs(spark, source_dir))


def top_user_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_user_agents(_logs(spark, source_dir))


def top_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_urls(_logs(spark, source_dir))


def error_rate_alarm(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.error_rate_alarm(_logs(spark, source_dir))


def error_alarm_by_log_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.error_alarm_by_log_time(_logs(spark, source_dir))


def batch_agent_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.batch_agent_counts(_logs(spark, source_dir))


def clickstream_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.clickstream_sessions(_logs(spark, source_dir))


def open_sessions_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.open_sessions_snapshot(_logs(spark, source_dir))


def sessions_per_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.sessions_per_client(_logs(spark, source_dir))


def top_landing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_landing_pages(_logs(spark, source_dir))


def status_counts_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.status_counts_per_minute(_logs(spark, source_dir))


def top_failing_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_failing_urls(_logs(spark, source_dir))


def top_clients_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_clients_per_hour(_logs(spark, source_dir))


def unique_clients_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.unique_clients_per_hour(_logs(spark, source_dir))


def approx_unique_clients_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.approx_unique_clients_per_hour(_logs(spark, source_dir))


def late_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.late_log_lines(_logs(spark, source_dir))


def top_viewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.top_viewed_products(_logs(spark, source_dir),
                                       read_table(spark, source_dir, "products"))


def product_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.product_conversion_funnel(
        _logs(spark, source_dir),
        *read_tables(spark, source_dir, "products", "recent_orders", "recent_order_items"))


def session_duration_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.session_duration_by_hour(_logs(spark, source_dir))


def client_share_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return weblogs.client_share_per_hour(_logs(spark, source_dir))
