"""Join key audits across sources: unmatched keys, fan-out and near matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tierwright.functions.codes import UNKNOWN, resolved_gender
from tierwright.functions.keys import folded_key
from tierwright.functions.money import sum_money
from tierwright.operators.joins import lookup_join, bloom_prefilter, union_all
from tierwright.plans.gold import Star
from tierwright.session import map_concurrently
from tierwright.sources.scratch import stage

# The joins that build the dimensions, as ((CRM feed, join key), (ERP feed, join key)).
SOURCE_JOINS = {
    "demographics": ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "location": ((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
    "category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
}


def count_rows_by_key(**key_dfs: DataFrame) -> DataFrame:
    """Count rows per `key_value` in each single-column DataFrame, naming counts by keyword.

    Uses a single aggregation instead of a join, so keys duplicated on both sides do not fan out.
    Null keys never match and get counts of 0.
    """
    combined_df = union_all(df.toDF(name) for name, df in key_dfs.items())
    counts = [F.count(name).alias(name) for name in key_dfs]
    return combined_df.groupBy(F.coalesce(*key_dfs).alias("key_value")).agg(*counts)


def find_join_fanout(star: Star) -> DataFrame:
    """Return the star schema join keys with multiple matches and the extra rows each produces."""
    sales_df = star.silver(SALES)
    dim_customer, dim_product = star.dimensions()
    joins = _select_join_keys(star) | {
        "customer": (
            sales_df.select("sls_cust_id"),
            dim_customer.select("source_customer_id"),
        ),
        "product": (sales_df.select("sls_prd_key"), dim_product.select("prd_key")),
    }
    fanout_df = _count_join_keys(joins).filter("left_rows >= 1 AND right_rows >= 2")
    return fanout_df.withColumn("extra_rows", F.expr("left_rows * (right_rows - 1)"))


def find_unmatched_keys(star: Star) -> DataFrame:
    """Return the customer and category keys that exist only in the CRM or only in the ERP."""
    unmatched_df = _count_join_keys(_select_join_keys(star)).filter(
        "left_rows = 0 OR right_rows = 0"
    )
    return unmatched_df.select(
        "join_name",
        "key_value",
        F.when(F.col("left_rows") > 0, "crm").otherwise("erp").alias("found_in"),
        F.greatest("left_rows", "right_rows").alias("row_count"),
    )


def find_key_variants(
    customers_df: DataFrame, locations_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Return distinct customer keys that differ only in case or leading and trailing spaces."""
    variants_df = count_rows_by_key(
        crm_rows=customers_df.select("cst_key"),
        location_rows=locations_df.select("cid"),
        demographic_rows=demographics_df.select("cid"),
    ).withColumn("folded_key", F.upper(F.trim("key_value")))
    ambiguous_df = variants_df.groupBy("folded_key").count().filter(F.col("count") > 1)
    return lookup_join(variants_df, ambiguous_df, "folded_key").select(
        F.col("key_value").alias("spelling"),
        "folded_key",
        "crm_rows",
        "location_rows",
        "demographic_rows",
    )


def compare_gender_sources(
    customers_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Count customers per CRM and ERP gender pair, with the resolved gender that Gold reports."""
    erp_df = demographics_df.select(
        F.col("cid").alias("cst_key"), F.col("gen").alias("erp_gender")
    )
    crm_df = customers_df.select("cst_key", F.col("cst_gndr").alias("crm_gender"))
    pairs_df = (
        crm_df.join(erp_df.distinct(), "cst_key", "left")
        .groupBy("crm_gender", "erp_gender")
        .count()
    )
    known_crm, known_erp = (
        F.nullif(column, F.lit(UNKNOWN)) for column in ("crm_gender", "erp_gender")
    )
    return pairs_df.select(
        "crm_gender",
        "erp_gender",
        resolved_gender("crm_gender", "erp_gender").alias("resolved_gender"),
        F.coalesce(known_crm != known_erp, F.lit(False)).alias("is_conflict"),
        F.col("count").alias("customer_count"),
    )


def find_orphan_candidates(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return all sales with an unmatched customer or product, plus Bloom filter false positives.

    The result still needs an exact check. Unmatched keys are computed from the distinct keys, so
    full sales rows are not shuffled here.
    """
    lookup_dfs = {
        "sls_cust_id": customers_df.select("cst_id"),
        "sls_prd_key": products_df.select("prd_key"),
    }

    def stage_unmatched_keys(key: str) -> DataFrame:
        counts_df = count_rows_by_key(
            sold=sales_df.select(key).distinct(), known=lookup_dfs[key]
        )
        return stage(
            counts_df.filter(F.col("known") == 0).select("key_value").toDF(key),
            scratch_dir,
        )

    return bloom_prefilter(
        sales_df,
        *map_concurrently(sales_df.sparkSession, stage_unmatched_keys, lookup_dfs)
    )


def flag_missing_dimensions(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add a `missing` column ('customer', 'product', 'both' or null) without duplicating sales."""
    customer_ids_df = customers_df.select(
        F.col("cst_id").alias("sls_cust_id")
    ).distinct()
    product_keys_df = products_df.select(
        F.col("prd_key").alias("sls_prd_key")
    ).distinct()
    joined_df = lookup_join(
        sales_df,
        customer_ids_df.withColumn("_customer", F.lit(True)),
        "sls_cust_id",
        "left",
    )
    joined_df = lookup_join(
        joined_df,
        product_keys_df.withColumn("_product", F.lit(True)),
        "sls_prd_key",
        "left",
    )
    missing = (
        F.when(F.isnull("_customer") & F.isnull("_product"), "both")
        .when(F.isnull("_customer"), "customer")
        .when(F.isnull("_product"), "product")
    )
    return joined_df.select(*sales_df.columns, missing.alias("missing"))


def orphan_sales(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the sales excluded from the fact table, flagged with their missing dimensions."""
    return flag_missing_dimensions(sales_df, customers_df, products_df).filter(
        F.isnotnull("missing")
    )


def find_misspelt_product_keys(
    sales_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Find unmatched product keys that differ from a known key only in case, spacing or hyphens.

    `candidate_keys` counts the possible matches and `likely_key` is the first in sort order. Each
    row also reports the line count and sales amount excluded from the fact table.
    """
    sales_by_key_df = sales_df.groupBy("sls_prd_key").agg(
        F.count("*").alias("line_count"), sum_money("sls_sales").alias("lost_sales")
    )
    product_keys_df = products_df.select(
        F.col("prd_key").alias("sls_prd_key")
    ).distinct()
    normalized_key = folded_key(F.col("sls_prd_key")).alias("folded")
    candidates_df = product_keys_df.groupBy(normalized_key).agg(
        F.min("sls_prd_key").alias("likely_key"), F.count("*").alias("candidate_keys")
    )
    unmatched_df = sales_by_key_df.join(
        product_keys_df, "sls_prd_key", "left_anti"
    ).select("*", normalized_key)
    return lookup_join(unmatched_df, candidates_df, "folded").select(
        "sls_prd_key", "likely_key", "candidate_keys", "line_count", "lost_sales"
    )


def _select_join_keys(star: Star) -> dict[str, tuple[DataFrame, ...]]:
    return {
        name: tuple(star.silver(feed).select(key) for feed, key in sides)
        for name, sides in SOURCE_JOINS.items()
    }


def _count_join_keys(joins: dict[str, tuple[DataFrame, ...]]) -> DataFrame:
    return union_all(
        count_rows_by_key(left_rows=left_df, right_rows=right_df).select(
            F.lit(name).alias("join_name"),
            F.col("key_value").cast("string"),
            "left_rows",
            "right_rows",
        )
        for name, (left_df, right_df) in joins.items()
    )
