"""Profile the scalar operations used by the cleaning rules, each on the column it applies to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, Feed
from tierwright.functions import codes, dates, fields, keys, money
from tierwright.functions.text import printed_length
from tierwright.probes.effects import profile_expressions
from tierwright.probes.joins import join_customer_demographics
from tierwright.sources import delimited
from tierwright.sources.tables import read_archive
from tierwright.workspace import read_raw, read_silver


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from each first name. Tabs and non-breaking spaces are preserved."""
    raw = read_raw(spark, data_dir, CUSTOMERS)
    return profile_expressions(raw, ["cst_firstname"], trimmed=F.trim("cst_firstname"))


def str_ltrim_rtrim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ltrim, rtrim and trim to each last name to show which side is padded."""
    column = "cst_lastname"
    return profile_expressions(
        read_raw(spark, data_dir, CUSTOMERS),
        [column],
        left_trimmed=F.ltrim(column),
        right_trimmed=F.rtrim(column),
        trimmed=F.trim(column),
    )


def str_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ERP gender to uppercase, as used for code lookups."""
    return profile_expressions(
        read_raw(spark, data_dir, DEMOGRAPHICS), ["gen"], upper_case=F.upper("gen")
    )


def str_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product key at the category width, showing the separator that cleaning drops."""
    width = keys.CATEGORY_WIDTH
    return profile_expressions(
        read_raw(spark, data_dir, PRODUCTS),
        ["prd_key"],
        head=F.substring("prd_key", 1, width),
        separator=F.substring("prd_key", width + 1, 1),
        tail=F.substr("prd_key", F.lit(width + 2)),
    )


def str_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hyphens from each location ID, leaving padding for a later step to trim."""
    raw = read_raw(spark, data_dir, LOCATIONS)
    return profile_expressions(
        raw, ["cid"], replaced=F.replace("cid", F.lit("-"), F.lit(""))
    )


def str_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sales by the string lengths of the product key and the integer order date."""
    lengths_df = read_raw(spark, data_dir, SALES).select(
        printed_length(F.col("sls_prd_key")).alias("key_length"),
        printed_length(F.col("sls_order_dt")).alias("date_length"),
    )
    return profile_expressions(lengths_df, lengths_df.columns)


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null raw product costs with 0."""
    raw = read_raw(spark, data_dir, PRODUCTS)
    return profile_expressions(raw, ["prd_cost"], cost=F.coalesce("prd_cost", F.lit(0)))


def null_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default the ERP gender to 'n/a' for customers with no matching ERP row."""
    joined_df = join_customer_demographics(spark, data_dir)
    return profile_expressions(
        joined_df, ["gen"], erp_gender=F.coalesce("gen", F.lit(codes.UNKNOWN))
    )


def math_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute value of each raw price, as used when repairing amounts."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, ["sls_price"], absolute_price=F.abs(F.col("sls_price").cast("long"))
    )


def math_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each raw quantity by its price without 32-bit overflow."""
    line_value = money.line_value(F.col("sls_quantity"), F.col("sls_price"))
    return profile_expressions(
        read_raw(spark, data_dir, SALES),
        ["sls_quantity", "sls_price"],
        line_value=line_value,
    )


def math_int_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each raw amount by its quantity, truncating toward zero as the price repair does."""
    price = money.integer_divide(F.col("sls_sales"), F.col("sls_quantity"))
    return profile_expressions(
        read_raw(spark, data_dir, SALES), ["sls_sales", "sls_quantity"], per_unit=price
    )


def null_if_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw quantities of 0 with null to avoid division by zero."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, ["sls_quantity"], divisor=F.nullif("sls_quantity", F.lit(0))
    )


def cast_int_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each integer due date to the string used by the length check."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, ["sls_due_dt"], printed=F.col("sls_due_dt").cast("string")
    )


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each integer ship date and flag those that would fail a strict rebuild."""
    raw_date = F.col("sls_ship_dt")
    return profile_expressions(
        read_raw(spark, data_dir, SALES),
        ["sls_ship_dt"],
        ship_date=dates.date_from_int(raw_date),
        impossible=dates.is_impossible_date(raw_date),
    )


def cast_int_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw amount to Silver's monetary decimal type."""
    raw = read_raw(spark, data_dir, SALES)
    return profile_expressions(
        raw, ["sls_sales"], amount=F.col("sls_sales").cast(money.MONEY)
    )


def cast_string_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quantity string in the sales files, returning null if it is malformed."""
    return _profile_source_field(spark, data_dir, SALES, "sls_quantity")


def try_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each start timestamp in the product files, returning null if it is malformed."""
    return _profile_source_field(spark, data_dir, PRODUCTS, "prd_start_dt")


def date_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the future birth dates that a refresh started now would set to null."""
    raw = read_raw(spark, data_dir, DEMOGRAPHICS)
    return profile_expressions(
        raw, ["bdate"], in_future=F.col("bdate") > F.localtimestamp()
    )


def date_format_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order date as a yyyyMMdd string for lookups in the source systems."""
    date_str = dates.calendar_fields("sls_order_dt")["date_key"].cast("string")
    return profile_expressions(
        read_silver(spark, data_dir, SALES), ["sls_order_dt"], compact=date_str
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter, month and day of each order date."""
    return _profile_order_date_fields(
        spark, data_dir, "year", "quarter", "month", "day"
    )


def date_weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the week of each order date (1 = Sunday)."""
    return _profile_order_date_fields(spark, data_dir, "weekday_number")


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English month and weekday names of each order date."""
    return _profile_order_date_fields(spark, data_dir, "month_name", "weekday_name")


def _profile_order_date_fields(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    date_fields = dates.calendar_fields("sls_order_dt")
    sales_df = read_silver(spark, data_dir, SALES)
    return profile_expressions(
        sales_df, ["sls_order_dt"], **{name: date_fields[name] for name in names}
    )


def _profile_source_field(
    spark: SparkSession, data_dir: str, feed: Feed, column: str
) -> DataFrame:
    lines_df = delimited.validate_lines(read_archive(spark, data_dir, feed), [feed])
    raw_field = F.get(F.split("line_text", ","), feed.columns.index(column))
    text = F.col("written")
    data_type = feed.schema[column].dataType
    parsed_value = F.when(
        fields.is_parseable(text, data_type), fields.parse_field(text, data_type)
    )
    return profile_expressions(
        lines_df.select(raw_field.alias("written")),
        ["written"],
        **{column: parsed_value}
    )
