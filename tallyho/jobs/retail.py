"""Retail jobs over ``shop_orders``, ``order_items``, ``products``, ``categories``,
``departments`` and ``customer_accounts``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans import retail
from tallyho.session import checkpoint_root
from tallyho.sources.tables import read_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.daily_revenue(_t(spark, source_dir, "shop_orders"),
                                _t(spark, source_dir, "order_items"))


def department_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.department_daily_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "products"), _t(spark, source_dir, "categories"),
        _t(spark, source_dir, "departments"))


def monthly_department_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.monthly_department_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "products"), _t(spark, source_dir, "categories"),
        _t(spark, source_dir, "departments"))


def category_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.category_daily_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "products"))


def cumulative_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.cumulative_daily_revenue(_t(spark, source_dir, "shop_orders"),
                                           _t(spark, source_dir, "order_items"))


def average_order_value_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.average_order_value_daily(_t(spark, source_dir, "shop_orders"),
                                            _t(spark, source_dir, "order_items"))


def top_priced_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.top_priced_products_by_category(_t(spark, source_dir, "products"))


def top_selling_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.top_selling_products_by_category(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "products"))


def customer_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.customer_revenue_totals(_t(spark, source_dir, "shop_orders"),
                                          _t(spark, source_dir, "order_items"))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.top_customers_by_revenue(
        _t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"),
        _t(spark, source_dir, "customer_accounts"))


def order_status_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.order_status_daily_counts(_t(spark, source_dir, "shop_orders"))


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.customer_order_counts(_t(spark, source_dir, "customer_accounts"),
                                        _t(spark, source_dir, "shop_orders"))


def repeated_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.repeated_order_rows(_t(spark, source_dir, "shop_orders"))


def order_item_subtotal_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.order_item_subtotal_mismatches(_t(spark, source_dir, "order_items"))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.orphan_order_items(_t(spark, source_dir, "order_items"),
                                     _t(spark, source_dir, "shop_orders"),
                                     _t(spark, source_dir, "products"))


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.products_never_ordered(_t(spark, source_dir, "products"),
                                         _t(spark, source_dir, "order_items"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.customer_rfm_scores(_t(spark, source_dir, "shop_orders"), _t(spark, source_dir, "order_items"))


def sales_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write sales and quarantine below the checkpoint folder; returns the sales."""
    path = f"{checkpoint_root(spark)}/sales_fact_table/{uuid.uuid4().hex}"
    placed = retail.placed_order_items(*(_t(spark, source_dir, name) for name in (
        "shop_orders", "order_items", "products", "categories", "departments")))
    retail.write_sales(placed, path)
    return spark.read.schema(placed.schema).option("basePath", path).parquet(path).where("table = 'sales'").drop("reason", "table")


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.product_recommendations(*(_t(spark, source_dir, name) for name in ("shop_orders", "order_items", "products")))
