"""Erase the PII of long-inactive customers while preserving their sales for reporting."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tierwright.functions.dates import day_literal
from tierwright.functions.keys import DEMOGRAPHIC_PREFIX
from tierwright.functions.text import ascii_upper
from tierwright.operators.joins import lookup_join
from tierwright.plans.warehouse import SNAPSHOT, Warehouse

PERSONAL_COLUMNS = ["cst_firstname", "cst_lastname", "cst_martial_status", "cst_gndr"]


def customer_number(key_col: str) -> Column:
    """Normalize a CRM or ERP key by uppercasing it and removing spaces, hyphens and prefixes."""
    normalized = F.translate(ascii_upper(F.col(key_col)), " -", "")
    return F.nullif(
        F.regexp_replace(normalized, f"^({DEMOGRAPHIC_PREFIX})++", ""), F.lit("")
    )


def find_expired_customer_numbers(
    raw_customers: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    """Return each customer `number` whose latest version predates `cutoff`, with no sales since.

    Sales under any of the customer's IDs count. An undated sale might be recent, so it counts too.
    """
    cutoff_lit = day_literal(cutoff)
    recent_sales = sales.filter(
        F.coalesce(F.col("sls_order_dt") >= cutoff_lit, F.lit(True))
    )
    active_ids = recent_sales.select(
        F.col("sls_cust_id").alias("cst_id"), F.lit(True).alias("buys")
    )
    return (
        lookup_join(raw_customers, active_ids.distinct(), "cst_id", "left")
        .groupBy(customer_number("cst_key").alias("number"))
        .agg(
            ((F.max("cst_create_date") < cutoff_lit) & (F.count("buys") == 0)).alias(
                "expired"
            )
        )
        .filter(F.col("expired") & F.isnotnull("number"))
        .select("number")
    )


def with_erased_flag(
    df: DataFrame, key_col: str, customer_numbers: DataFrame
) -> DataFrame:
    """Add `erased`, true where the normalized `key_col` is in the distinct `customer_numbers`."""
    joined_df = df.join(
        customer_numbers, customer_number(key_col) == F.col("number"), "left"
    )
    return joined_df.withColumn("erased", F.isnotnull("number")).drop("number")


def erase_customers(
    warehouse: Warehouse, customer_numbers: DataFrame, run_time: datetime
) -> list[str]:
    """Null the given customers' CRM PII columns and delete their ERP rows in every layer.

    IDs, customer numbers, dates and the quarantine are retained. The operation is idempotent.

    Old rows are physically deleted only if this `warehouse` instance wrote them. Any other unused
    folders are returned, and the erasure is not complete until their owner has deleted them.
    """

    def find_unerased_rows(customers: DataFrame) -> DataFrame:
        pii_df = customers.dropna("all", subset=PERSONAL_COLUMNS)
        return with_erased_flag(pii_df, "cst_key", customer_numbers).filter("erased")

    def redact_pii(customers: DataFrame) -> DataFrame:
        redacted_cols = {
            name: F.when(~F.col("erased"), F.col(name)) for name in PERSONAL_COLUMNS
        }
        return with_erased_flag(customers, "cst_key", customer_numbers).withColumns(
            redacted_cols
        )

    def filter_erp_rows(df: DataFrame, erased: bool) -> DataFrame:
        return with_erased_flag(df, "cid", customer_numbers).filter(
            F.col("erased") == erased
        )

    erp_deletion = partial(filter_erp_rows, erased=True), partial(
        filter_erp_rows, erased=False
    )
    edits = {
        CUSTOMERS: (find_unerased_rows, redact_pii),
        LOCATIONS: erp_deletion,
        DEMOGRAPHICS: erp_deletion,
    }
    warehouse.correct_bronze(
        "erasure", {feed.table: edit for feed, edit in edits.items()}
    )
    warehouse.rebuild_silver(run_time, edits)
    if warehouse.gold.has(SNAPSHOT):
        warehouse.store_gold()
    warehouse.remove_own_unused()
    return warehouse.unused_paths()
