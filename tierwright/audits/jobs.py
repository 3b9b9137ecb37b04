"""Built-in data quality audit jobs for the ingested tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.audits import columns, deliveries, drift, matching, products, sales
from tierwright.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tierwright.functions import codes
from tierwright.operators.joins import union_all
from tierwright.operators.ranking import preview
from tierwright.plans.checks import row_count
from tierwright.sources.tables import read_archive
from tierwright.workspace import (
    read_delivered,
    read_raw,
    read_silver,
    read_star_schema,
    store,
)

# Raw code columns and the standardization rule that Silver applies to each.
CODED_COLUMNS = (
    (CUSTOMERS, "cst_gndr", codes.crm_gender),
    (CUSTOMERS, "cst_martial_status", F.trim),
    (PRODUCTS, "prd_line", codes.product_line),
    (LOCATIONS, "cntry", codes.country_name),
    (DEMOGRAPHICS, "gen", codes.erp_gender),
)


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw customer rows with a missing gender and those with a missing ID."""
    return columns.find_missing_values(
        read_raw(spark, data_dir, CUSTOMERS), ["cst_gndr", "cst_id"]
    )


def filter_contains_word(
    spark: SparkSession, data_dir: str, column: str = "cst_gndr", word: str = "M"
) -> DataFrame:
    """Search a text column of the raw customers for a whole word."""
    return columns.filter_by_word(read_raw(spark, data_dir, CUSTOMERS), column, word)


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw customer rows, excluding the latest record for each ID."""
    return columns.find_superseded_rows(
        read_raw(spark, data_dir, CUSTOMERS), "cst_id", "cst_create_date"
    )


def audit_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trimmed values of raw first names that have a leading space."""
    return columns.find_untrimmed_values(
        read_raw(spark, data_dir, CUSTOMERS), "cst_firstname"
    )


def repair_untrimmed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a copy of the raw customers with trimmed first names, leaving the source unchanged."""
    trimmed_df = columns.trim_column(
        read_raw(spark, data_dir, CUSTOMERS), "cst_firstname"
    )
    return store(trimmed_df, f"{CUSTOMERS.table}_trimmed", target)


def audit_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the three CRM tables in Bronze and Silver."""
    return union_all(
        row_count(read(spark, data_dir, feed), table_name=f"{layer}.{feed.table}")
        for feed in (CUSTOMERS, PRODUCTS, SALES)
        for layer, read in (("bronze", read_raw), ("silver", read_silver))
    )


def preview_rows(
    spark: SparkSession, data_dir: str, n: int = 10, table: str | None = None
) -> DataFrame:
    """Return a deterministic `n`-row preview of Silver sales or the named table or view."""
    return preview(
        spark.table(table) if table else read_silver(spark, data_dir, SALES), n
    )


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, blanks, padding and oversized strings."""
    return columns.profile_columns(
        {feed.table: read_raw(spark, data_dir, feed) for feed in FEEDS.values()}
    )


def audit_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw code with its standardized value to identify unmapped codes."""
    return union_all(
        columns.count_code_values(read_raw(spark, data_dir, feed), column, rule)
        for feed, column, rule in CODED_COLUMNS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot order, product and customer keys by their share of the raw sales rows."""
    raw_df = read_raw(spark, data_dir, SALES)
    return columns.find_frequent_values(
        raw_df, ["sls_ord_num", "sls_prd_key", "sls_cust_id"], share
    )


def audit_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys that fail to match only because of case or leading spaces."""
    tables = (
        read_silver(spark, data_dir, feed)
        for feed in (CUSTOMERS, LOCATIONS, DEMOGRAPHICS)
    )
    return matching.find_key_variants(*tables)


def audit_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and category keys that exist in only one source system."""
    return matching.find_unmatched_keys(read_star_schema(spark, data_dir))


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys and measure the fan-out they cause in dimensions and sales."""
    return matching.find_join_fanout(read_star_schema(spark, data_dir))


def audit_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers whose CRM and ERP genders match, conflict or are missing."""
    tables = (read_silver(spark, data_dir, feed) for feed in (CUSTOMERS, DEMOGRAPHICS))
    return matching.compare_gender_sources(*tables)


def audit_orphan_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine sales excluded from the fact table due to an unmatched customer or product."""
    sales_df, *lookup_dfs = (
        read_silver(spark, data_dir, feed) for feed in (SALES, CUSTOMERS, PRODUCTS)
    )
    candidates_df = matching.find_orphan_candidates(sales_df, *lookup_dfs)
    return store(
        matching.orphan_sales(candidates_df, *lookup_dfs), "orphan_sales", target
    )


def audit_misspelt_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the likely match and lost sales amount for each misspelt product key in sales."""
    tables = (read_silver(spark, data_dir, feed) for feed in (SALES, PRODUCTS))
    return matching.find_misspelt_product_keys(*tables)


def reconcile_sales_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between raw sales and the fact table."""
    raw_df = read_raw(spark, data_dir, SALES)
    return sales.reconcile_sales(
        raw_df, *read_star_schema(spark, data_dir).dimensions()
    )


def audit_sales_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often amounts and prices are repaired, and the impact on sales totals."""
    return sales.summarize_repairs(read_raw(spark, data_dir, SALES))


def audit_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order, ship and due dates that are missing, malformed or out of sequence."""
    return sales.summarize_date_quality(read_raw(spark, data_dir, SALES))


def audit_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have inconsistent customers or order dates."""
    return sales.find_inconsistent_orders(read_silver(spark, data_dir, SALES))


def audit_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3
) -> DataFrame:
    """Flag price outliers relative to the product median, which the repair rules cannot detect."""
    return sales.find_price_outliers(read_silver(spark, data_dir, SALES), factor)


def audit_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw product versions with inconsistent validity periods."""
    return products.find_version_issues(read_raw(spark, data_dir, PRODUCTS))


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect, reordered and repeated headers that a positional load would not detect."""
    return deliveries.find_header_issues(read_archive(spark, data_dir))


def audit_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that load twice because they were redelivered under another name or date."""
    return deliveries.find_duplicate_files(read_archive(spark, data_dir))


def audit_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between each delivery and all earlier data."""

    def read_all_rows(feed: Feed) -> DataFrame:
        delivered_df = read_delivered(spark, data_dir, feed, "delivered_on")
        return union_all([read_raw(spark, data_dir, feed), delivered_df])

    return drift.compute_delivery_drift(
        {feed: read_all_rows(feed) for feed in FEEDS.values()}
    )
