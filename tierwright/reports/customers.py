"""Customer reports. A walk-in account can heavily skew the sales data, so each report pre-aggregates
or deduplicates a customer's rows across tasks before shuffling them to one partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.dates import age_in_years, month_index
from tierwright.functions.money import MONEY_TOTAL, sum_counts, sum_money, safe_divide
from tierwright.operators.ordering import distributed_window
from tierwright.reports.measures import (
    or_zero,
    order_count,
    order_month,
    revenue,
    units,
)
from tierwright.sources.scratch import stage

SCORE_LEVELS = 5


def lifetime_summary(wide_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Summarise each customer's orders, products, units, revenue and longest gap between orders.

    A single pass reduces sales to each customer's distinct orders, products and dates. Orders and
    products are then counted, so the window that computes gaps has at most one row per calendar day.
    """
    grouping_cols = ["order_number", "product_key", "order_date"]
    is_date_group = F.grouping("order_date") == 0
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    measures = ["order_count", "product_count", "units", "revenue"]
    customer_totals = (
        wide_sales.groupingSets(
            [("customer_key", c) for c in grouping_cols], "customer_key", *grouping_cols
        )
        .agg(
            F.when(is_date_group, units()).alias("units"),
            F.when(is_date_group, revenue()).alias("revenue"),
        )
        .groupBy("customer_key", "order_date")
        .agg(
            F.count("order_number").alias("order_count"),
            F.count("product_key").alias("product_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("gap", F.datediff("order_date", previous_order_date))
        .groupBy("customer_key")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        dim_customer.select("customer_key", "customer_number", "country")
        .join(customer_totals, "customer_key", "left")
        .withColumns({name: or_zero(name) for name in measures})
    )


def rfm_metrics(dated_sales: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's recency (days since last order), frequency (orders) and monetary value."""
    return dated_sales.groupBy("customer_key").agg(
        F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
        order_count().alias("frequency"),
        revenue().alias("monetary"),
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each of the `rfm_metrics` from 1 to 5 by the exact share of buyers who rank lower.

    To avoid sorting all buyers, cumulative counts over the distinct values give the lower bound of
    each score. Each buyer is then compared against those twelve thresholds.
    """
    metrics = stage(metrics)
    ranking_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    value_counts = (
        metrics.select(
            [expr.cast(MONEY_TOTAL).alias(name) for name, expr in ranking_exprs.items()]
        )
        .unpivot([], list(ranking_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    level = F.expr(
        f"{SCORE_LEVELS} * (no_better - count) div {max(metrics.count(), 1)}"
    )
    thresholds = (
        distributed_window(
            value_counts, ["merit"], {"no_better": F.col("count")}, groups=["score"]
        )
        .groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("merit"))
        .filter(F.col("level") > 0)
        .collect()
    )

    def build_score(name: str) -> Column:
        score = F.lit(1)
        for threshold in sorted(row for row in thresholds if row.score == name):
            score = F.when(
                ranking_exprs[name] >= threshold.merit, threshold.level + 1
            ).otherwise(score)
        return score

    return metrics.withColumns({name: build_score(name) for name in ranking_exprs})


def retention(dated_sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort and months since first purchase."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_key"))
    months_since = month_index(F.col("order_month")) - month_index(
        F.col("cohort_month")
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        dated_sales.groupBy("customer_key", order_month())
        .agg(revenue())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention"
            ),
            "revenue",
        )
    )


def segment_cube(wide_sales: DataFrame, today: date) -> DataFrame:
    """Build a cube of exact buyer counts, order counts and revenue by country, gender and age band.

    `totals_mask` is a bitmask of the rolled-up dimensions: 4 for country, 2 for gender, 1 for age band.

    A plain cube with two distinct counts would expand each sale to 24 rows. However, every customer
    and nearly every order belongs to a single segment, so those are counted once and summed. Only
    orders that span segments keep their order numbers for the cube's distinct count.
    """
    segment_cols = ["country", "gender", "age_band"]
    age_band = (F.floor(age_in_years(F.col("birthdate"), today) / 10) * 10).cast("int")
    key_cols = ["customer_key", "order_number"]
    spans_segments = F.count("*").over(Window.partitionBy(key_cols)) > 1
    return (
        wide_sales.withColumn("age_band", age_band)
        .groupingSets(
            [(*segment_cols, key) for key in key_cols], *segment_cols, *key_cols
        )
        .agg(F.when(F.grouping("customer_key") == 0, revenue()).alias("revenue"))
        .withColumn("shared_order", F.when(spans_segments, F.col("order_number")))
        .groupBy(*segment_cols, "shared_order")
        .agg(
            F.count("customer_key").alias("customers"),
            F.when(F.isnull("shared_order"), F.count("order_number")).alias(
                "own_orders"
            ),
            F.sum("revenue").alias("revenue"),
        )
        .cube(segment_cols)
        .agg(
            F.grouping_id().cast("int").alias("totals_mask"),
            F.sum("customers").alias("customer_count"),
            (sum_counts("own_orders") + F.count_distinct("shared_order")).alias(
                "order_count"
            ),
            sum_money("revenue").alias("revenue"),
        )
        .select(
            "totals_mask", *segment_cols, "customer_count", "order_count", "revenue"
        )
    )
