"""Profile each cleaning rule, showing its output and the row count for each distinct input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from tierwright.functions import codes, dates, keys, money
from tierwright.probes.effects import profile_expressions
from tierwright.probes.joins import join_customer_demographics
from tierwright.workspace import TODAY, read_raw, read_silver

SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def decode_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each CRM gender code."""
    raw = read_raw(spark, data_dir, CUSTOMERS)
    return profile_expressions(
        raw, ["cst_gndr"], gender=codes.crm_gender(F.col("cst_gndr"))
    )


def decode_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each ERP gender value, whether abbreviated or spelled out."""
    raw = read_raw(spark, data_dir, DEMOGRAPHICS)
    return profile_expressions(raw, ["gen"], gender=codes.erp_gender(F.col("gen")))


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each product line code."""
    raw = read_raw(spark, data_dir, PRODUCTS)
    return profile_expressions(
        raw, ["prd_line"], line_name=codes.product_line(F.col("prd_line"))
    )


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each country code or spelling to a country name."""
    raw = read_raw(spark, data_dir, LOCATIONS)
    return profile_expressions(
        raw, ["cntry"], country=codes.country_name(F.col("cntry"))
    )


def split_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each full product key into its category ID and short key."""
    raw = read_raw(spark, data_dir, PRODUCTS)
    key = F.col("prd_key")
    return profile_expressions(
        raw,
        ["prd_key"],
        cat_id=keys.category_id(key),
        short_key=keys.short_product_key(key),
    )


def parse_int_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each integer order date, returning null if it is invalid."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, ["sls_order_dt"], order_date=dates.date_from_int(F.col("sls_order_dt"))
    )


def repair_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver amount for each combination of raw amount, quantity and price."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, SALES_MEASURES, amount=money.repair_amount(*map(F.col, SALES_MEASURES))
    )


def repair_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver price for each combination of raw amount, quantity and price."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, SALES_MEASURES, price=money.repair_price(*map(F.col, SALES_MEASURES))
    )


def strip_key_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip hyphens from each location ID to get the CRM customer number."""
    raw = read_raw(spark, data_dir, LOCATIONS)
    return profile_expressions(
        raw, ["cid"], customer_number=keys.without_separators(F.col("cid"))
    )


def strip_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the prefix from each demographic ID to get the CRM customer number."""
    raw = read_raw(spark, data_dir, DEMOGRAPHICS)
    return profile_expressions(
        raw, ["cid"], customer_number=keys.without_prefix(F.col("cid"))
    )


def null_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace future birth dates with null."""
    raw = read_raw(spark, data_dir, DEMOGRAPHICS)
    return profile_expressions(
        raw, ["bdate"], birthdate=dates.null_if_future(F.col("bdate"), TODAY)
    )


def resolve_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pair of CRM and ERP genders to the value reported in Gold."""
    joined_df = join_customer_demographics(spark, data_dir)
    return profile_expressions(
        joined_df, ["cst_gndr", "gen"], gender=codes.resolved_gender("cst_gndr", "gen")
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fact table's date key for each order date."""
    sales_df = read_silver(spark, data_dir, SALES)
    key = dates.calendar_fields("sls_order_dt")["date_key"]
    return profile_expressions(sales_df, ["sls_order_dt"], date_key=key)
