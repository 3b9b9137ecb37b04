"""Silver layer: the cleaning transformations for each raw table.

Each table takes one scan and one shuffle. Duplicates and superseded versions are dropped map-side
first, so a heavily duplicated row or skewed key does not overload a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    build_schema,
)
from tierwright.functions import codes, dates, keys, money
from tierwright.operators.ranking import first_per_key
from tierwright.session import built_once

LOAD_TIME = "dwh_create_date"
# Default values for columns omitted from an insert into a stored table.
DEFAULTS = {LOAD_TIME: "localtimestamp()"}
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Raw rows with a null in any of these key columns cannot be identified and are filtered out.
REQUIRED_COLUMNS = {
    CUSTOMERS: ["cst_key"],
    PRODUCTS: ["prd_key"],
    SALES: ["sls_ord_num", "sls_prd_key", "sls_cust_id"],
    LOCATIONS: ["cid"],
    DEMOGRAPHICS: ["cid"],
    CATEGORIES: ["id"],
}

SCHEMAS = {
    CUSTOMERS: build_schema(
        cst_id=LongType(),
        cst_key=StringType(),
        cst_firstname=StringType(),
        cst_lastname=StringType(),
        cst_marital_status=StringType(),
        cst_gndr=StringType(),
        cst_create_date=DateType(),
    ),
    PRODUCTS: build_schema(
        prd_id=LongType(),
        cat_id=StringType(),
        prd_key=StringType(),
        prd_nm=StringType(),
        prd_cost=IntegerType(),
        prd_line=StringType(),
        prd_start_dt=TimestampNTZType(),
        prd_end_dt=TimestampNTZType(),
    ),
    SALES: build_schema(
        sls_ord_num=StringType(),
        sls_prd_key=StringType(),
        sls_cust_id=LongType(),
        sls_order_dt=DateType(),
        sls_ship_dt=DateType(),
        sls_due_dt=DateType(),
        sls_sales=money.MONEY,
        sls_quantity=IntegerType(),
        sls_price=money.MONEY,
    ),
    LOCATIONS: LOCATIONS.schema,
    DEMOGRAPHICS: DEMOGRAPHICS.schema,
    CATEGORIES: CATEGORIES.schema,
}


def stored_schema(feed: Feed) -> StructType:
    """Return the schema of a stored Silver table: the cleaned columns, then the load timestamp."""
    return build_schema(SCHEMAS[feed], **{LOAD_TIME: TimestampNTZType()})


def table_name(feed: Feed) -> str:
    """Return the Silver table name, which matches the Bronze name except for locations."""
    return "erp_loc_a101" if feed == LOCATIONS else feed.table


@built_once
def has_key(feed: Feed) -> Column:
    """Return a predicate that checks all key columns are non-null. Blank strings pass."""
    condition = F.lit(True)
    for column in REQUIRED_COLUMNS[feed]:
        condition &= F.col(column).isNotNull()
    return condition


@dataclass(frozen=True)
class VersionedEntity:
    """Deduplication rules for an entity whose source emits a new version on every change."""

    feed: Feed
    versions: Callable[[DataFrame], DataFrame]
    schema: StructType
    key: str
    made_at: str
    source_id: str
    details: tuple[str, ...]

    def precedence(self) -> list[Column]:
        """Return a deterministic sort order: latest, highest ID, then `details` as tie-breakers."""
        return [F.desc(self.made_at), F.desc(self.source_id), *map(F.asc, self.details)]

    def rank(self) -> Column:
        """Encode `precedence` as a single sort key for aggregation. The minimum ranks first."""
        age = F.expr(f"DATE '1970-01-01' - {self.made_at}")
        inverted_id = F.bitwise_not(self.source_id)
        return F.struct(
            age.isNull(), age, inverted_id.isNull(), inverted_id, *self.details
        )

    def newest(self, raw: DataFrame) -> DataFrame:
        """Return the latest cleaned version for each key."""
        return first_per_key(self.versions(raw), [self.key], self.precedence())


def customer_versions(raw: DataFrame) -> DataFrame:
    """Return all customer rows with a non-null key, trimming strings and decoding gender."""
    return raw.filter(has_key(CUSTOMERS)).select(
        "cst_id",
        F.rtrim("cst_key").alias("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        F.trim("cst_martial_status").alias("cst_marital_status"),
        codes.crm_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
    )


def product_versions(raw: DataFrame) -> DataFrame:
    """Clean products with a non-null key: split the key, fill null costs, decode the product line.

    `full_key` identifies a product, because the short `prd_key` is not unique across categories.
    """
    raw_key = F.col("prd_key")
    return raw.filter(has_key(PRODUCTS)).select(
        F.trim(raw_key).alias("full_key"),
        "prd_id",
        keys.category_id(raw_key).alias("cat_id"),
        keys.short_product_key(raw_key).alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        F.coalesce("prd_cost", F.lit(0)).alias("prd_cost"),
        codes.product_line(F.col("prd_line")).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


CUSTOMER = VersionedEntity(
    CUSTOMERS,
    customer_versions,
    SCHEMAS[CUSTOMERS],
    key="cst_key",
    made_at="cst_create_date",
    source_id="cst_id",
    details=("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
)
PRODUCT = VersionedEntity(
    PRODUCTS,
    product_versions,
    build_schema(build_schema(full_key=StringType()), SCHEMAS[PRODUCTS]),
    key="full_key",
    made_at="prd_start_dt",
    source_id="prd_id",
    details=("cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"),
)


def customers(raw: DataFrame) -> DataFrame:
    """Return the latest version for each customer number. IDs may be null or duplicated."""
    return CUSTOMER.newest(raw)


def products(raw: DataFrame) -> DataFrame:
    """Return the latest version of each product. Validity dates are unchanged, even if inverted."""
    return PRODUCT.newest(raw).drop(PRODUCT.key)


@built_once
def sales_repairs() -> dict[str, Column]:
    """Return the sales cleaning expressions, keyed by the raw column they replace."""
    measures = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {
        "sls_ord_num": F.trim("sls_ord_num"),
        "sls_prd_key": F.trim("sls_prd_key"),
        **{column: dates.date_from_int(F.col(column)) for column in SALES_DATES},
        "sls_sales": money.repair_amount(*measures),
        "sls_price": money.repair_price(*measures),
    }


def repair_sales(raw: DataFrame) -> DataFrame:
    """Clean sales lines with non-null keys, leaving deduplication to the target table."""
    return raw.filter(has_key(SALES)).withColumns(sales_repairs()).select(SALES.columns)


def sales(raw: DataFrame) -> DataFrame:
    """Return deduplicated sales lines with parsed dates and repaired amounts and prices.

    The source has no line number, so lines that are identical after cleaning count as duplicates.
    """
    return repair_sales(raw).distinct()


def find_invalid_dates(raw_sales: DataFrame) -> DataFrame:
    """Return each invalid eight-character sales date with its row count and lowest order number."""
    invalid_date_cols = [
        F.when(dates.is_impossible_date(F.col(column)), F.col(column)).alias(column)
        for column in SALES_DATES
    ]
    return (
        raw_sales.filter(has_key(SALES))
        .select("sls_ord_num", *invalid_date_cols)
        .unpivot("sls_ord_num", list(SALES_DATES), "column_name", "raw_value")
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(F.trim("sls_ord_num")).alias("first_order_number"),
        )
    )


def locations(raw: DataFrame) -> DataFrame:
    """Return distinct (CRM customer number, country) pairs. A customer may have several."""
    cleaned_df = raw.filter(has_key(LOCATIONS)).select(
        keys.without_separators(F.col("cid")).alias("cid"),
        codes.country_name(F.col("cntry")).alias("cntry"),
    )
    return cleaned_df.distinct()


def demographics(raw: DataFrame, today: date) -> DataFrame:
    """Return distinct demographics by CRM customer number, nulling birth dates after `today`."""
    cleaned_df = raw.filter(has_key(DEMOGRAPHICS)).select(
        keys.without_prefix(F.col("cid")).alias("cid"),
        dates.null_if_future(F.col("bdate"), today).alias("bdate"),
        codes.erp_gender(F.col("gen")).alias("gen"),
    )
    return cleaned_df.distinct()


def categories(raw: DataFrame) -> DataFrame:
    """Trim and deduplicate categories. Conflicting rows for the same ID are all retained."""
    trimmed_cols = [F.trim(column).alias(column) for column in CATEGORIES.columns]
    return raw.filter(has_key(CATEGORIES)).select(trimmed_cols).distinct()


def clean(feed: Feed, raw: DataFrame, today: date) -> DataFrame:
    """Apply the Silver transformation for the given feed."""
    transforms = {
        CUSTOMERS: customers,
        PRODUCTS: products,
        SALES: sales,
        LOCATIONS: locations,
        DEMOGRAPHICS: lambda df: demographics(df, today),
        CATEGORIES: categories,
    }
    return transforms[feed](raw)


def stamped(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp column, set to `run_time`."""
    return df.withColumn(LOAD_TIME, dates.timestamp_ntz_literal(run_time))
