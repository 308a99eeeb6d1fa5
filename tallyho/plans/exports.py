"""Data interchange: keyed line exports and positional loads of the retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructField, StructType

from tallyho.sources.delimited import delimited_line

PRODUCT_LINE_COLUMNS = ("product_id", "product_category_id", "product_name",
                        "product_description", "product_price", "product_image")

# Positional layout of an order-item export line.
ORDER_ITEM_SCHEMA = StructType([
    StructField("order_item_id", LongType()),
    StructField("order_item_order_id", LongType()),
    StructField("order_item_product_id", LongType()),
    StructField("order_item_quantity", IntegerType()),
    StructField("order_item_subtotal", DecimalType(12, 2)),
    StructField("order_item_price", DecimalType(12, 2)),
])


def keyed_lines(df: DataFrame, key_col: str, columns: tuple[str, ...], sep: str = ","
                ) -> DataFrame:
    """``key, value``: the key column as bigint and the row rendered as one delimited
    line (NULLs as empty fields, no quoting, so text may hold the delimiter)."""
    return df.select(F.col(key_col).cast("bigint").alias("key"),
                     delimited_line(columns, sep).alias("value"))


def product_lines(products: DataFrame) -> DataFrame:
    """Products as (product_id, whole comma-joined line)."""
    return keyed_lines(products, "product_id", PRODUCT_LINE_COLUMNS)


# Reference SQL for the product export: one (key, line) pair per product.
PRODUCT_KEYED_EXPORT_SQL = """
SELECT product_id AS key,
       concat_ws(',', CAST(product_id AS VARCHAR), CAST(product_category_id AS VARCHAR),
                 coalesce(product_name, ''), coalesce(product_description, ''),
                 coalesce(CAST(product_price AS VARCHAR), ''),
                 coalesce(product_image, '')) AS value
FROM products
"""
