"""Retail reporting over the shop's orders, order items and catalogue.

Conventions shared by every report:
- statuses are compared exactly as stored (case and blanks matter);
- orders and items are inner-joined on the order id, and repeated rows on either side
  multiply, exactly as a relational join does;
- money is summed as exact decimals and returned as double; a sum over only NULL
  subtotals is NULL unless a report says otherwise;
- ``order_day`` is the ``yyyy-MM-dd`` date in the first 10 characters of ``order_date``.

Scale notes: items are pre-aggregated on the join key (order id) or on the grouping key
(day, product) before any dimension join, so the skew of best-selling products collapses
in map-side partial aggregation instead of landing in one join partition. Dimension
tables are joined after aggregation and are broadcast by Spark only when their measured
size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.dates import day_prefix, month_start
from tallyho.operators.ranking import dense_top_n, rows_below
from tallyho.operators.recommend import recommend
from tallyho.session import stored

COMPLETE = ("COMPLETE",)
COMPLETE_OR_CLOSED = ("COMPLETE", "CLOSED")


# --------------------------------------------------------------------------- building blocks

def kept_orders(orders: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return orders.where(F.col("order_status").isin(list(statuses)))


def order_subtotals(items: DataFrame) -> DataFrame:
    """Per order id: the summed item subtotal (NULL when every subtotal is NULL)."""
    return (items.groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.sum("order_item_subtotal").alias("subtotal")))


def order_item_pairs(orders: DataFrame, items: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Order rows with the summed subtotal of their items; one row per order row that has
    at least one item. Summing ``subtotal`` over these rows equals summing item subtotals
    over all (order row, item row) pairs."""
    o = kept_orders(orders, statuses).select("order_id", "order_date", "order_customer_id")
    return o.join(order_subtotals(items), "order_id")


def revenue_by_day_product(orders: DataFrame, items: DataFrame,
                           statuses: Sequence[str]) -> DataFrame:
    """(order_day, product_id, revenue) over kept orders with a readable day."""
    o = (kept_orders(orders, statuses)
         .select("order_id", day_prefix(F.col("order_date")).alias("order_day"))
         .where(F.col("order_day").isNotNull()))
    i = items.select(F.col("order_item_order_id").alias("order_id"),
                     F.col("order_item_product_id").alias("product_id"),
                     "order_item_subtotal")
    return (o.join(i, "order_id")
            .groupBy("order_day", "product_id")
            .agg(F.sum("order_item_subtotal").alias("revenue")))


def product_departments(products: DataFrame, categories: DataFrame,
                        departments: DataFrame) -> DataFrame:
    """product_id -> department_name through its category; products missing a level drop."""
    return (products.select("product_id", "product_category_id")
            .join(categories.select("category_id", "category_department_id"),
                  F.col("product_category_id") == F.col("category_id"))
            .join(departments.select("department_id", "department_name"),
                  F.col("category_department_id") == F.col("department_id"))
            .select("product_id", "department_name"))


# --------------------------------------------------------------------------- reports

def daily_revenue(orders: DataFrame, items: DataFrame,
                  statuses: Sequence[str] = COMPLETE) -> DataFrame:
    """Revenue per ``order_date`` string as stored (not truncated; NULL is its own group),
    sorted by date."""
    return (order_item_pairs(orders, items, statuses)
            .groupBy("order_date")
            .agg(F.sum("subtotal").cast("double").alias("revenue"))
            .orderBy("order_date"))


def department_daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                             categories: DataFrame, departments: DataFrame,
                             statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Revenue per (order_day, department_name); departments sharing a name merge."""
    by_product = revenue_by_day_product(orders, items, statuses)
    return (by_product.join(product_departments(products, categories, departments), "product_id")
            .groupBy("order_day", "department_name")
            .agg(F.sum("revenue").cast("double").alias("revenue")))


def monthly_department_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                               categories: DataFrame, departments: DataFrame,
                               statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Revenue per (calendar month, department_name)."""
    by_product = revenue_by_day_product(orders, items, statuses)
    return (by_product.join(product_departments(products, categories, departments), "product_id")
            .groupBy(month_start(F.col("order_day")).alias("month"), "department_name")
            .agg(F.sum("revenue").cast("double").alias("revenue")))


def category_daily_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                           statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Revenue per (order_day, product category id); the category need not exist."""
    by_product = revenue_by_day_product(orders, items, statuses)
    cats = products.select("product_id", F.col("product_category_id").alias("category_id"))
    return (by_product.join(cats, "product_id")
            .groupBy("order_day", "category_id")
            .agg(F.sum("revenue").cast("double").alias("revenue")))


def daily_revenue_by_day(orders: DataFrame, items: DataFrame,
                         statuses: Sequence[str] = COMPLETE) -> DataFrame:
    """(order_day, orders, revenue) with revenue 0 when every subtotal is NULL."""
    pairs = (order_item_pairs(orders, items, statuses)
             .withColumn("order_day", day_prefix(F.col("order_date")))
             .where(F.col("order_day").isNotNull()))
    return (pairs.groupBy("order_day")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("subtotal"), F.lit(0)).alias("revenue_exact"))
            .withColumn("revenue", F.col("revenue_exact").cast("double")))


def cumulative_daily_revenue(orders: DataFrame, items: DataFrame,
                             statuses: Sequence[str] = COMPLETE) -> DataFrame:
    """Daily revenue and its running total in date order.

    The running sum is a window without a partition key, applied to the per-day table
    only, which has one row per calendar day whatever the data volume.
    """
    from pyspark.sql import Window
    daily = daily_revenue_by_day(orders, items, statuses)
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the running total is summed exactly, then converted once
    return daily.select("order_day", "revenue",
                        F.sum("revenue_exact").over(w).cast("double").alias("running_revenue"))


def average_order_value_daily(orders: DataFrame, items: DataFrame,
                              statuses: Sequence[str] = COMPLETE) -> DataFrame:
    """Per day: distinct orders with items, revenue and revenue per order."""
    return (daily_revenue_by_day(orders, items, statuses)
            .select("order_day", "orders", "revenue",
                    (F.col("revenue") / F.col("orders")).alias("avg_order_value")))


def top_priced_products_by_category(products: DataFrame, n: int = 5,
                                    exclude_ids: Sequence[int] = ()) -> DataFrame:
    """Per category, products at one of the ``n`` highest distinct prices (ties kept)."""
    p = products.where(F.col("product_price").isNotNull())
    if exclude_ids:
        p = p.where(~F.col("product_id").isin(list(exclude_ids)))
    p = p.select("product_category_id", "product_id", "product_name", "product_price")
    return dense_top_n(p, ["product_category_id"], [F.desc("product_price")], n)


def product_revenue(orders: DataFrame, items: DataFrame,
                    statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """(product_id, revenue) over kept orders; NULL revenue when all subtotals are NULL."""
    o = kept_orders(orders, statuses).select("order_id")
    i = items.select(F.col("order_item_order_id").alias("order_id"),
                     F.col("order_item_product_id").alias("product_id"), "order_item_subtotal")
    return (o.join(i, "order_id").groupBy("product_id")
            .agg(F.sum("order_item_subtotal").alias("revenue")))


def top_selling_products_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                                     n: int = 5,
                                     statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Per category, products whose revenue is among the ``n`` highest distinct values."""
    rev = product_revenue(orders, items, statuses).where(F.col("revenue").isNotNull())
    ranked = (rev.join(products.select("product_id", "product_category_id"), "product_id")
              .select("product_category_id", "product_id", "revenue"))
    out = dense_top_n(ranked, ["product_category_id"], [F.desc("revenue")], n)
    return out.select("product_category_id", "product_id",
                      F.col("revenue").cast("double").alias("revenue"), "rank")


def customer_revenue(orders: DataFrame, items: DataFrame,
                     statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Per customer id with at least one (order, item) pair: distinct orders and exact
    decimal revenue (NULL when every subtotal is NULL)."""
    pairs = order_item_pairs(orders, items, statuses)
    return (pairs.groupBy(F.col("order_customer_id").alias("cust_id"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("subtotal").alias("revenue")))


def customer_revenue_totals(orders: DataFrame, items: DataFrame,
                            statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Per customer id with at least one (order, item) pair: distinct orders and revenue."""
    return customer_revenue(orders, items, statuses) \
        .withColumn("revenue", F.col("revenue").cast("double"))


def customer_rfm_scores(orders: DataFrame, items: DataFrame, statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Recency, frequency and revenue of each buying customer, each scored from 1 to 5 by the
    share of customers who do worse. Equal values score alike; a missing one is the worst."""
    pairs = order_item_pairs(orders, items, statuses)
    customers = stored(pairs.groupBy(F.col("order_customer_id").alias("cust_id")).agg(
        F.unix_date(F.max(day_prefix(F.col("order_date")))).alias("day"), F.count_distinct("order_id").alias("orders"),
        F.sum("subtotal").alias("revenue")))
    latest, everyone = customers.agg(F.max("day"), F.count(F.lit(1))).first()
    scored = customers.withColumn("recency_days", F.lit(latest).cast("int") - F.col("day"))
    for value, score in (("day", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        below = rows_below(customers, value)
        scored = scored.join(below.withColumnRenamed("value", "of"), F.col(value) == F.col("of"), "left") \
            .withColumn(score, (1 + F.floor(5 * F.coalesce("below", F.lit(0)) / everyone)).cast("int")).drop("of", "below")
    return scored.select("cust_id", "recency_days", "orders", F.col("revenue").cast("double").alias("revenue"),
                         "recency_score", "frequency_score", "monetary_score")


def placed_order_items(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                       departments: DataFrame) -> DataFrame:
    """Every distinct order item with its order, product, category and department, and ``reason``:
    null, or the first of these that is missing. Rows that repeat an id count once."""
    one_item = items.dropDuplicates(["order_item_id"])
    one_order = orders.dropDuplicates(["order_id"]).select(
        "order_id", day_prefix(F.col("order_date")).alias("order_day"), F.upper(F.trim("order_status")).alias("order_status"),
        F.col("order_customer_id").alias("customer_id"))
    catalogue = products.select("product_id", "product_name", F.col("product_category_id").alias("category")) \
        .join(categories.select("category_id", "category_name", F.col("category_department_id").alias("department")),
              F.col("category") == F.col("category_id"), "left") \
        .join(departments.select("department_id", "department_name"), F.col("department") == F.col("department_id"), "left")
    placed = one_item.join(one_order, F.col("order_item_order_id") == F.col("order_id"), "left") \
        .join(catalogue, F.col("order_item_product_id") == F.col("product_id"), "left")
    reason = F.when(F.col("order_id").isNull(), "no such order").when(F.col("order_day").isNull(), "no order day") \
        .when(F.col("product_id").isNull(), "no such product").when(F.col("category_id").isNull(), "no such category") \
        .when(F.col("department_id").isNull(), "no such department")
    return placed.select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"), "order_day", "order_status", "customer_id",
        F.col("order_item_product_id").alias("product_id"), "product_name", "category_id", "category_name", "department_id",
        "department_name", F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"),
        reason.alias("reason"))


def write_sales(placed: DataFrame, path: str) -> None:
    """Write :func:`placed_order_items` in one pass: items that have all their parts to
    ``<path>/table=sales``, the others, with a reason, to ``<path>/table=quarantine``."""
    placed.withColumn("table", F.when(F.col("reason").isNull(), "sales").otherwise("quarantine")) \
        .write.partitionBy("table").parquet(path)


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``customer, product`` of every order item whose order and product exist, whatever its status."""
    return items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product")) \
        .join(orders.select("order_id", F.col("order_customer_id").alias("customer")), "order_id") \
        .join(products.select(F.col("product_id").alias("product")), "product", "left_semi").select("customer", "product")


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products for each customer that they haven't bought yet, best first."""
    return recommend(purchases(orders, items, products), k).select(
        F.col("customer").alias("cust_id"), "rank", F.col("product").alias("product_id"), "score")


def top_customers_by_revenue(orders: DataFrame, items: DataFrame, accounts: DataFrame,
                             n: int = 10,
                             statuses: Sequence[str] = COMPLETE_OR_CLOSED) -> DataFrame:
    """Customers whose revenue is among the ``n`` highest distinct values, with their name.

    The global dense rank runs after a partial per-task limit, so only candidate rows
    reach the single final ranking task.
    """
    totals = customer_revenue(orders, items, statuses).where(F.col("revenue").isNotNull())
    top = dense_top_n(totals.select("cust_id", "revenue"), [], [F.desc("revenue")], n)
    names = accounts.select("cust_id", "cust_name")
    return (top.join(names, "cust_id", "left")
            .select("cust_id", "cust_name", F.col("revenue").cast("double").alias("revenue"),
                    "rank"))


def order_status_daily_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per (order_day, order_status as stored)."""
    return (orders.select(day_prefix(F.col("order_date")).alias("order_day"),
                          "order_status", "order_id")
            .where(F.col("order_day").isNotNull())
            .groupBy("order_day", "order_status")
            .agg(F.count_distinct("order_id").alias("orders")))


def customer_order_counts(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account: distinct orders of any status and first and last readable order day."""
    per_customer = (orders.select("order_customer_id", "order_id",
                                  day_prefix(F.col("order_date")).alias("d"))
                    .groupBy("order_customer_id")
                    .agg(F.count_distinct("order_id").alias("orders"),
                         F.min("d").alias("first_order_day"),
                         F.max("d").alias("last_order_day")))
    return (accounts.select("cust_id", "cust_name")
            .join(per_customer, F.col("cust_id") == F.col("order_customer_id"), "left")
            .select("cust_id", "cust_name",
                    F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
                    "first_order_day", "last_order_day"))


def repeated_order_rows(orders: DataFrame) -> DataFrame:
    """Order ids stored in more than one row, with their number of rows."""
    return (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def order_item_subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Distinct items whose subtotal is NULL or differs from quantity x unit price."""
    expected = (F.col("order_item_quantity").cast("decimal(10,0)") * F.col("order_item_price"))
    return (items.select("order_item_id", "order_item_quantity", "order_item_price",
                         "order_item_subtotal", expected.alias("expected_subtotal"))
            .where(F.col("order_item_subtotal").isNull()
                   | (F.col("order_item_subtotal") != F.col("expected_subtotal")))
            .dropDuplicates(["order_item_id"]))


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items whose order or product is missing, with a flag for each."""
    order_ids = orders.select(F.col("order_id").alias("_oid")).distinct()
    product = F.col("order_item_product_id")
    # few products hold most items, so items meet only the ids that the catalogue lacks
    unknown = (items.select(product.alias("_pid")).distinct()
               .join(products, F.col("_pid") == F.col("product_id"), "left_anti"))
    flagged = (items.select("order_item_id", "order_item_order_id", "order_item_product_id")
               .join(order_ids, F.col("order_item_order_id") == F.col("_oid"), "left")
               .join(unknown, product == F.col("_pid"), "left")
               .select("order_item_id",
                       F.col("_oid").isNull().alias("missing_order"),
                       (product.isNull() | F.col("_pid").isNotNull()).alias("missing_product")))
    return (flagged.where(F.col("missing_order") | F.col("missing_product"))
            .dropDuplicates(["order_item_id"]))


def products_never_ordered(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue products that no order item refers to."""
    referenced = items.select(F.col("order_item_product_id").alias("product_id")).distinct()
    return (products.select("product_id", "product_category_id", "product_name")
            .join(referenced, "product_id", "left_anti"))


# --------------------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating the same results; used by the test suite (DuckDB).

_DAY = ("CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")
_ORDER_DAY = _DAY.format(c="o.order_date")

DAILY_REVENUE_SQL = """
SELECT o.order_date, CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status = 'COMPLETE'
GROUP BY o.order_date
"""

_DAY_PRODUCT_CTE = f"""
WITH dp AS (
  SELECT {_ORDER_DAY} AS order_day, i.order_item_product_id AS product_id,
         i.order_item_subtotal AS subtotal
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
)
"""

DEPARTMENT_DAILY_REVENUE_SQL = _DAY_PRODUCT_CTE + """
SELECT dp.order_day, d.department_name, CAST(sum(dp.subtotal) AS DOUBLE) AS revenue
FROM dp JOIN products p ON dp.product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
WHERE dp.order_day IS NOT NULL
GROUP BY dp.order_day, d.department_name
"""

MONTHLY_DEPARTMENT_REVENUE_SQL = _DAY_PRODUCT_CTE + """
SELECT CAST(date_trunc('month', dp.order_day) AS DATE) AS month, d.department_name,
       CAST(sum(dp.subtotal) AS DOUBLE) AS revenue
FROM dp JOIN products p ON dp.product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
WHERE dp.order_day IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_DAILY_REVENUE_SQL = _DAY_PRODUCT_CTE + """
SELECT dp.order_day, p.product_category_id AS category_id,
       CAST(sum(dp.subtotal) AS DOUBLE) AS revenue
FROM dp JOIN products p ON dp.product_id = p.product_id
WHERE dp.order_day IS NOT NULL
GROUP BY 1, 2
"""

_COMPLETE_DAILY_CTE = f"""
WITH daily AS (
  SELECT {_ORDER_DAY} AS order_day, count(DISTINCT o.order_id) AS orders,
         coalesce(sum(i.order_item_subtotal), 0) AS revenue_exact
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status = 'COMPLETE' AND {_ORDER_DAY} IS NOT NULL
  GROUP BY 1
)
"""

CUMULATIVE_DAILY_REVENUE_SQL = _COMPLETE_DAILY_CTE + """
SELECT order_day, CAST(revenue_exact AS DOUBLE) AS revenue,
       CAST(sum(revenue_exact) OVER (ORDER BY order_day
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_revenue
FROM daily
"""

AVERAGE_ORDER_VALUE_DAILY_SQL = _COMPLETE_DAILY_CTE + """
SELECT order_day, orders, CAST(revenue_exact AS DOUBLE) AS revenue,
       CAST(revenue_exact AS DOUBLE) / orders AS avg_order_value
FROM daily
"""

TOP_PRICED_PRODUCTS_BY_CATEGORY_SQL = """
SELECT * FROM (
  SELECT product_category_id, product_id, product_name, product_price,
         CAST(dense_rank() OVER (PARTITION BY product_category_id ORDER BY product_price DESC)
              AS INTEGER) AS rank
  FROM products WHERE product_price IS NOT NULL
) WHERE rank <= 5
"""

TOP_SELLING_PRODUCTS_BY_CATEGORY_SQL = """
WITH rev AS (
  SELECT i.order_item_product_id AS product_id, sum(i.order_item_subtotal) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  GROUP BY 1
)
SELECT product_category_id, product_id, CAST(revenue AS DOUBLE) AS revenue, rank FROM (
  SELECT p.product_category_id, r.product_id, r.revenue,
         CAST(dense_rank() OVER (PARTITION BY p.product_category_id ORDER BY r.revenue DESC)
              AS INTEGER) AS rank
  FROM rev r JOIN products p ON p.product_id = r.product_id
  WHERE r.revenue IS NOT NULL
) WHERE rank <= 5
"""

CUSTOMER_REVENUE_TOTALS_SQL = """
SELECT o.order_customer_id AS cust_id, count(DISTINCT o.order_id) AS orders,
       CAST(sum(i.order_item_subtotal) AS DOUBLE) AS revenue
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY 1
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT o.order_customer_id AS cust_id, count(DISTINCT o.order_id) AS orders,
         sum(i.order_item_subtotal) AS revenue, max({_ORDER_DAY}) AS d
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED') GROUP BY 1
)
SELECT cust_id, CAST((SELECT max(d) FROM c) - d AS INTEGER) AS recency_days, orders, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY d NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

SALES_FACT_TABLE_SQL = f"""
SELECT DISTINCT i.order_item_id, o.order_id, {_ORDER_DAY} AS order_day, upper(trim(o.order_status, ' ')) AS order_status,
       o.order_customer_id AS customer_id, p.product_id, p.product_name, c.category_id, c.category_name,
       d.department_id, d.department_name, i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM order_items i JOIN shop_orders o ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
WHERE {_ORDER_DAY} IS NOT NULL
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH t AS (
  SELECT o.order_customer_id AS cust_id, sum(i.order_item_subtotal) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  GROUP BY 1
), r AS (
  SELECT cust_id, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM t WHERE revenue IS NOT NULL
)
SELECT r.cust_id, a.cust_name, CAST(r.revenue AS DOUBLE) AS revenue, r.rank
FROM r LEFT JOIN customer_accounts a ON a.cust_id = r.cust_id
WHERE r.rank <= 10
"""

ORDER_STATUS_DAILY_COUNTS_SQL = f"""
SELECT {_ORDER_DAY} AS order_day, o.order_status, count(DISTINCT o.order_id) AS orders
FROM shop_orders o
WHERE {_ORDER_DAY} IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_ORDER_COUNTS_SQL = f"""
WITH per AS (
  SELECT o.order_customer_id, count(DISTINCT o.order_id) AS orders,
         min({_ORDER_DAY}) AS first_order_day, max({_ORDER_DAY}) AS last_order_day
  FROM shop_orders o GROUP BY 1
)
SELECT a.cust_id, a.cust_name, coalesce(per.orders, 0) AS orders,
       per.first_order_day, per.last_order_day
FROM customer_accounts a LEFT JOIN per ON per.order_customer_id = a.cust_id
"""

REPEATED_ORDER_ROWS_SQL = """
SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY 1 HAVING count(*) > 1
"""

ORDER_ITEM_SUBTOTAL_MISMATCHES_SQL = """
SELECT DISTINCT order_item_id, order_item_quantity, order_item_price, order_item_subtotal,
       CAST(order_item_quantity * order_item_price AS DECIMAL(23,2)) AS expected_subtotal
FROM order_items
WHERE order_item_subtotal IS NULL
   OR order_item_subtotal <> CAST(order_item_quantity * order_item_price AS DECIMAL(23,2))
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT i.order_item_id,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
         AS missing_order,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
         AS missing_product
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
"""

PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.product_id, p.product_category_id, p.product_name
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_product_id = p.product_id)
"""
