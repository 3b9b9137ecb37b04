"""Run each star schema join in isolation to see which rows it adds, fans out or drops."""

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tierwright.operators.joins import lookup_join
from tierwright.workspace import read_star_schema


def join_customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join Silver customers to all matching ERP birth dates and genders."""
    star = read_star_schema(spark, data_dir)
    return _join_lookup_table(
        star.silver(CUSTOMERS), "cst_key", star.silver(DEMOGRAPHICS), "left"
    )


def join_customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join Silver customers to all matching ERP countries."""
    star = read_star_schema(spark, data_dir)
    return _join_lookup_table(
        star.silver(CUSTOMERS), "cst_key", star.silver(LOCATIONS), "left"
    )


def join_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join Silver products to all category rows matching their category ID."""
    star = read_star_schema(spark, data_dir)
    return _join_lookup_table(
        star.silver(PRODUCTS), "cat_id", star.silver(CATEGORIES), "left"
    )


def join_sales_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join Silver sales to all matching customer surrogate keys, dropping unmatched sales."""
    star = read_star_schema(spark, data_dir)
    lookup_df = star.dim_customer.select("source_customer_id", "customer_key")
    return _join_lookup_table(star.silver(SALES), "sls_cust_id", lookup_df, "inner")


def join_sales_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join Silver sales to all matching product surrogate keys, dropping unmatched sales."""
    star = read_star_schema(spark, data_dir)
    lookup_df = star.dim_product.select("prd_key", "product_key")
    return _join_lookup_table(star.silver(SALES), "sls_prd_key", lookup_df, "inner")


def join_sales_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join Silver sales to the date dimension's key, which the fact table derives directly."""
    star = read_star_schema(spark, data_dir)
    lookup_df = star.dim_date.select("full_date", "date_key")
    return _join_lookup_table(star.silver(SALES), "sls_order_dt", lookup_df, "left")


def _join_lookup_table(
    df: DataFrame, join_key: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join `join_key` to the first column of `lookup_df` and append its remaining columns."""
    value_cols = lookup_df.columns[1:]
    return lookup_join(df, lookup_df.toDF(join_key, *value_cols), join_key, how).select(
        *df.columns, *value_cols
    )
