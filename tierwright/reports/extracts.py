"""Warehouse data extracts for downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.functions.dates import calendar_fields
from tierwright.plans.gold import FACT_COLUMNS

FLAT_CUSTOMER_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "gender",
    "country",
)
FLAT_PRODUCT_COLUMNS = ("prd_key", "product_name", "cat", "subcat", "prd_line")


def flat_sales(wide_sales: DataFrame) -> DataFrame:
    """Return the sales fact denormalised with the dimension columns that reporting tools need."""
    calendar = calendar_fields("order_date")
    return wide_sales.select(
        *FACT_COLUMNS,
        *FLAT_CUSTOMER_COLUMNS,
        *FLAT_PRODUCT_COLUMNS,
        "order_date",
        calendar["year"].alias("order_year"),
        calendar["quarter"].alias("order_quarter"),
        calendar["weekday_name"].alias("weekday_name"),
    )


def sample_by_customer(sales: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all Silver sales for approximately `fraction` of the customers.

    Sampling hashes the customer ID and the seed, so it is stable across reruns and as data grows.
    The filter is applied at the scan, before any shuffle.
    """
    normalised_hash = F.xxhash64(F.lit(seed), "sls_cust_id") / 2.0**64 + 0.5
    return sales.filter(normalised_hash < fraction)
