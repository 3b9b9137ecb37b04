"""Change history for customers and products, for which Silver keeps only the latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.money import MONEY_TOTAL, line_value
from tierwright.operators.joins import lookup_join, union_all
from tierwright.operators.ordering import distributed_window
from tierwright.operators.ranking import first_per_key
from tierwright.operators.series import as_of_join
from tierwright.plans.silver import CUSTOMER, PRODUCT, VersionedEntity


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history: one row per attribute change, valid until the next.

    Versions are first deduplicated to one per day, which bounds each customer's window partition.
    """
    tracked_cols = [CUSTOMER.source_id, *CUSTOMER.details]
    window = Window.partitionBy("cst_key").orderBy("cst_create_date")
    state = F.struct(*tracked_cols)
    return (
        _deduplicate_versions(CUSTOMER, raw)
        .withColumn("_unchanged", F.equal_null(state, F.lag(state).over(window)))
        .filter(~F.col("_unchanged"))
        .select(
            "cst_key",
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            F.col("cst_create_date").alias("valid_from"),
            F.lead("cst_create_date").over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def build_product_history(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history: one row per product and start date, valid until the next.

    The CRM's own end dates are often reversed or overlapping, so they are not used.
    """
    versions = _deduplicate_versions(PRODUCT, raw).withColumnRenamed(
        "prd_start_dt", "valid_from"
    )
    periods = distributed_window(
        versions,
        ["valid_from"],
        {"version_no": F.lit(1)},
        ["full_key"],
        next_as="valid_to",
    )
    return periods.select(
        "full_key",
        F.col("version_no").cast("int"),
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def compute_historical_margins(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return each Silver sale with its product cost as of the order date and its margin."""
    join_keys = ["sls_prd_key", "sls_order_dt"]
    versions = _deduplicate_versions(PRODUCT, raw_products).withColumns(
        {
            "sls_prd_key": F.col("prd_key"),
            "sls_order_dt": F.col("prd_start_dt").cast("date"),
        }
    )
    latest_first = [F.desc("prd_start_dt"), F.desc("prd_id"), "full_key"]
    latest_per_day = first_per_key(versions, join_keys, latest_first)
    costs = latest_per_day.select(
        *join_keys, "prd_id", F.col("prd_cost").alias("unit_cost")
    )
    margin = F.col("sls_sales") - line_value(F.col("sls_quantity"), F.col("unit_cost"))
    return as_of_join(sales, costs, *join_keys).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_quantity",
        "sls_sales",
        "prd_id",
        "unit_cost",
        margin.cast(MONEY_TOTAL).alias("margin"),
    )


def compute_dimension_changes(
    before: DataFrame, after: DataFrame, *natural_key: str
) -> DataFrame:
    """Compute the change data feed between two snapshots of a dimension.

    `change_type` is 'update_before' for a removed row. For an added row it is 'update_after' if its
    `natural_key` exists in `before`, and 'insert' otherwise. The first column, the surrogate key,
    is excluded because it is not stable across refreshes.
    """
    columns = before.columns[1:]
    tagged = [
        before.withColumn("_old", F.lit(True)),
        after.withColumn("_old", F.lit(False)),
    ]
    symmetric_diff = (
        union_all(tagged)
        .groupBy(columns)
        .agg(F.min("_old").alias("_only_old"), F.max("_old").alias("_any_old"))
        .filter(F.col("_only_old") == F.col("_any_old"))
    )
    existing_keys = (
        before.select(*natural_key).distinct().withColumn("_known", F.lit(True))
    )
    change_type = (
        F.when(F.col("_only_old"), "update_before")
        .when(F.col("_known"), "update_after")
        .otherwise("insert")
    )
    changes = lookup_join(symmetric_diff, existing_keys, list(natural_key), "left")
    return changes.select(change_type.alias("change_type"), *columns)


def _deduplicate_versions(entity: VersionedEntity, raw: DataFrame) -> DataFrame:
    return first_per_key(
        entity.versions(raw), [entity.key, entity.made_at], entity.precedence()
    )
