"""Approximate aggregates from small, fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.reports.measures import line_count, revenue
from tierwright.sources.scratch import stage

# 2^14 registers take 8 KiB per sketch and give a standard error of about 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts below this have at most 15 digits including cents, which a double preserves.
MAX_EXACT_DOUBLE_AMOUNT = 10**13


def buyer_sketches(dated_sales: DataFrame) -> DataFrame:
    """Build a line count and a storable HyperLogLog sketch of buyers per category and month."""
    return dated_sales.groupBy(
        "cat",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("month_number"),
    ).agg(line_count(), F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct buyers from sketches. Yearly rows have a null month."""
    year_cols = ["cat", "order_year"]
    month_cols = [*year_cols, "month_number"]
    return sketches.groupingSets([month_cols, year_cols], *month_cols).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def order_value_quantiles(
    wide_sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per country. Each result is the value of an actual order."""
    orders = stage(
        wide_sales.groupBy("order_number", "customer_key", "country").agg(revenue())
    )
    fractions = [percentile / 100 for percentile in percentiles]
    approx_values = F.percentile_approx("revenue", fractions, QUANTILE_ACCURACY)
    quantiles = (
        orders.groupBy("country")
        .agg(F.count("*").alias("order_count"), approx_values.alias("sketched"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "country", "order_count", F.inline(F.arrays_zip("percentile", "sketched"))
        )
    )
    # The sketch stores doubles. Join back to the orders to recover values beyond double precision.
    exceeds_precision = F.abs("revenue") >= MAX_EXACT_DOUBLE_AMOUNT
    large_orders = orders.filter(exceeds_precision).selectExpr(
        "country AS home", "revenue"
    )
    join_condition = F.expr("country <=> home AND double(sketched) = double(revenue)")
    return (
        quantiles.join(large_orders, join_condition, "left")
        .groupBy("country", "percentile", "order_count")
        .agg(F.min(F.coalesce("revenue", "sketched")).alias("order_value"))
    )
