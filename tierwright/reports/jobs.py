"""Report and extract jobs over the landed tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import SALES
from tierwright.operators.sizing import small_tasks
from tierwright.reports import (
    baskets,
    bridge,
    customers,
    estimates,
    extracts,
    products,
    trends,
)
from tierwright.sources.scratch import stage
from tierwright.workspace import (
    TODAY,
    read_packed_sales,
    read_raw,
    read_silver,
    read_star_schema,
    store,
)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders, buyers and revenue, with year-to-date revenue and growth."""
    star = read_star_schema(spark, data_dir, ordered_customers=False)
    return _run_with_small_partitions(data_dir, trends.monthly_trend, star.dated_sales)


def yearly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's year-over-year revenue change by volume, price and assortment."""
    return bridge.revenue_bridge(
        read_star_schema(spark, data_dir, ordered_customers=False).dated_sales
    )


def daily_category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 28-day moving averages of category revenue, including days without sales."""
    return trends.category_moving_averages(
        read_star_schema(spark, data_dir).dated_sales
    )


def weekday_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product line's quarterly revenue by day of the week."""
    return trends.weekday_pivot(read_star_schema(spark, data_dir).dated_sales)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping times and late shipments by country and month."""
    return trends.shipping_times(read_star_schema(spark, data_dir).dated_sales)


def continuous_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous date dimension that covers all order, ship and due dates."""
    return trends.gapless_calendar(read_silver(spark, data_dir, SALES))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of unshipped order lines at the end of each trading day."""
    return trends.open_backlog(read_silver(spark, data_dir, SALES))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's lifetime purchases, with zeros for customers without orders."""
    star = read_star_schema(spark, data_dir)
    return _run_with_small_partitions(
        data_dir, customers.lifetime_summary, star.wide_sales, star.dim_customer
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    dated_sales = read_star_schema(spark, data_dir).dated_sales
    return customers.rfm_scores(customers.rfm_metrics(dated_sales, today))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by month of first purchase."""
    star = read_star_schema(spark, data_dir, ordered_customers=False)
    return customers.retention(star.dated_sales)


def customer_segment_cube(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate buyers, orders and revenue by country, gender and age band, with all subtotals."""
    star = read_star_schema(spark, data_dir, ordered_customers=False)
    return _run_with_small_partitions(
        data_dir, customers.segment_cube, star.wide_sales, today
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product's sales and category share, with zeros for unsold products."""
    star = read_star_schema(spark, data_dir, ordered_customers=False)
    return _run_with_small_partitions(
        data_dir, products.sales_summary, star.wide_sales, star.dim_product
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, cost and margin at each level of the product hierarchy."""
    return products.category_rollup(read_star_schema(spark, data_dir).wide_sales)


def top_products_per_country(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Rank the best-selling products for each country and year."""
    star = read_star_schema(spark, data_dir)
    return _run_with_small_partitions(
        data_dir, products.best_sellers, star.dated_sales, star.dim_product, n
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return products.abc_classes(read_star_schema(spark, data_dir).fact_sales)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are ordered together, for cross-selling."""
    sales = read_silver(spark, data_dir, SALES)
    return _run_with_small_partitions(
        data_dir, baskets.pair_affinity, sales, min_orders
    )


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find sets of three or more products that are ordered together, to sell as bundles."""
    sales = read_silver(spark, data_dir, SALES)
    return _run_with_small_partitions(data_dir, baskets.bundles, sales, min_orders)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store buyer sketches per category and month, and estimate monthly and yearly distinct buyers."""
    sketches = estimates.buyer_sketches(read_star_schema(spark, data_dir).dated_sales)
    return estimates.estimate_distinct_buyers(store(sketches, "buyer_sketches", target))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value in each country."""
    star = read_star_schema(spark, data_dir, ordered_customers=False)
    return estimates.order_value_quantiles(star.wide_sales)


def export_flat_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as one wide table partitioned by year, replacing the previous export.

    Each export is written to a new directory, so readers of the previous one are unaffected.
    `Journal(spark, target).parts("flat_sales")` identifies the current export.
    """
    wide_sales = read_star_schema(spark, data_dir).widened(
        read_packed_sales(spark, data_dir)
    )
    # Each task sorts its wide rows by year, which could spill at the default partition size.
    with small_tasks(spark, read_raw(spark, data_dir, SALES).count()):
        return store(
            extracts.flat_sales(wide_sales), "flat_sales", target, "order_year"
        )


def sample_customer_sales(
    spark: SparkSession, data_dir: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Store all sales for a deterministic sample of customers, as a small development dataset."""
    sample = extracts.sample_by_customer(read_silver(spark, data_dir, SALES), fraction)
    return store(sample, "sampled_sales", target)


def _run_with_small_partitions(
    data_dir: str, report_fn: Callable[..., DataFrame], sales: DataFrame, *args
) -> DataFrame:
    """Materialise a report whose intermediate aggregations have about one group per sales row."""
    spark = sales.sparkSession
    with small_tasks(spark, read_raw(spark, data_dir, SALES).count()):
        return stage(report_fn(sales, *args))
