"""Shared report measures, defined over the columns of the sales fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwright.functions.money import sum_counts, sum_money


def revenue() -> Column:
    return sum_money("sls_sales").alias("revenue")


def units() -> Column:
    return sum_counts("sls_quantity").alias("units")


def line_count() -> Column:
    return F.count("*").alias("line_count")


def order_count() -> Column:
    return F.count_distinct("order_number").alias("order_count")


def customer_count() -> Column:
    return F.count_distinct("customer_key").alias("customer_count")


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.trunc("order_date", "month").alias("order_month")


def or_zero(column: str) -> Column:
    """Replace a null count or total with 0, for rows without matching sales."""
    return F.coalesce(column, F.lit(0)).alias(column)
