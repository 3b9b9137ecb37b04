"""Show the rows retained by each filtering, deduplication and row numbering step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, FEEDS, LOCATIONS, PRODUCTS, SALES
from tierwright.functions.codes import COUNTRIES
from tierwright.functions.keys import DEMOGRAPHIC_PREFIX
from tierwright.functions.money import expected_amount
from tierwright.functions.text import has_prefix
from tierwright.operators.joins import union_all
from tierwright.operators.ordering import numbered
from tierwright.operators.ranking import top_per_key
from tierwright.plans import silver
from tierwright.plans.checks import row_count
from tierwright.probes.effects import profile_expressions
from tierwright.workspace import read_raw, read_silver


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw customer number and marital status, using Silver's corrected column name."""
    status = F.col("cst_martial_status").alias("cst_marital_status")
    return read_raw(spark, data_dir, CUSTOMERS).select("cst_key", status)


def project_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw customer keys from all three sources, labelled with their source table."""
    key_cols = {CUSTOMERS: "cst_key", LOCATIONS: "cid", DEMOGRAPHICS: "cid"}
    return union_all(
        read_raw(spark, data_dir, feed)
        .select(F.lit(feed.table), key)
        .toDF("table_name", "raw_key")
        for feed, key in key_cols.items()
    )


def named_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's second-latest version, using Silver's deduplication order."""
    versions_df = silver.customer_versions(read_raw(spark, data_dir, CUSTOMERS))
    ranked_df = top_per_key(
        versions_df, ["cst_key"], silver.CUSTOMER.precedence(), 2, "place"
    )
    return ranked_df.filter(F.col("place") == 2).drop("place")


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales with the non-null order, product and customer keys that Silver requires."""
    return read_raw(spark, data_dir, SALES).filter(silver.has_key(SALES))


def predicate_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sales by the true, false or null results of the repair rules' comparisons."""
    comparisons_df = read_raw(spark, data_dir, SALES).select(
        (F.col("sls_order_dt") == 0).alias("date_is_zero"),
        (F.col("sls_sales") != _expected_amount()).alias("amount_differs"),
        (F.col("sls_sales") > 0).alias("amount_is_positive"),
        (F.col("sls_price") <= 0).alias("price_is_not_positive"),
    )
    return profile_expressions(comparisons_df, comparisons_df.columns)


def predicate_and_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales that have all required keys and a null or non-positive price."""
    is_invalid_price = F.isnull("sls_price") | (F.col("sls_price") <= 0)
    return read_raw(spark, data_dir, SALES).filter(
        silver.has_key(SALES) & is_invalid_price
    )


def predicate_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw locations whose country is a known code or blank."""
    return read_raw(spark, data_dir, LOCATIONS).filter(
        F.upper(F.trim("cntry")).isin(*COUNTRIES)
    )


def predicate_like_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw demographics whose ID starts with the ERP prefix."""
    has_erp_prefix = has_prefix(F.col("cid"), DEMOGRAPHIC_PREFIX)
    return read_raw(spark, data_dir, DEMOGRAPHICS).filter(has_erp_prefix)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw amounts by their first matching repair reason, or as `kept` if none applies."""
    amount = F.col("sls_sales")
    repair_reason = (
        F.when(amount.isNull(), "missing")
        .when(amount <= 0, "not_positive")
        .when(amount != _expected_amount(), "mismatch")
        .otherwise("kept")
    )
    return profile_expressions(
        read_raw(spark, data_dir, SALES).select(repair_reason.alias("verdict")),
        ["verdict"],
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six raw tables."""
    return union_all(
        row_count(read_raw(spark, data_dir, feed), table_name=feed.table)
        for feed in FEEDS.values()
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw sales, retaining rows that only match after cleaning."""
    return read_raw(spark, data_dir, SALES).distinct()


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and creation date of the latest version for each customer number."""
    latest_df = silver.CUSTOMER.newest(read_raw(spark, data_dir, CUSTOMERS))
    return latest_df.select("cst_key", "cst_id", "cst_create_date")


def latest_per_derived_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and start time of the latest version for each trimmed full product key."""
    latest_df = silver.PRODUCT.newest(read_raw(spark, data_dir, PRODUCTS))
    return latest_df.select("full_key", "prd_id", "prd_start_dt")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the surrogate key each customer would have without fan-out from the ERP joins."""
    customers_df = read_silver(spark, data_dir, CUSTOMERS)
    return numbered(customers_df.select("cst_id", "cst_key"), "customer_key")


def _expected_amount() -> Column:
    return expected_amount(F.col("sls_quantity"), F.col("sls_price"))
