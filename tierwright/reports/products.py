"""Product and category reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.money import MONEY_TOTAL, line_value, sum_money, safe_divide
from tierwright.operators.ordering import distributed_window
from tierwright.operators.ranking import top_per_key
from tierwright.reports.measures import (
    customer_count,
    line_count,
    or_zero,
    order_count,
    revenue,
    units,
)
from tierwright.sources.scratch import stage

# A product qualifies for a class if higher-ranked products earn less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def sales_summary(wide_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Summarise each product's orders, buyers, revenue, margin and share of category revenue."""
    product_totals = wide_sales.groupBy("product_key").agg(
        order_count(),
        customer_count(),
        units(),
        revenue(),
        F.max("order_date").alias("last_order_date"),
    )
    cost = or_zero("units").cast(MONEY_TOTAL) * F.col("prd_cost")
    products = stage(
        dim_product.join(product_totals, "product_key", "left").select(
            "product_key",
            "prd_key",
            "cat",
            *map(or_zero, ["order_count", "customer_count", "units", "revenue"]),
            (or_zero("revenue") - cost).alias("margin"),
            "last_order_date",
        )
    )
    # Aggregate and join, since a window would shuffle all products of a large category to one task.
    category_totals = products.groupBy(F.col("cat").alias("category")).agg(
        F.sum("revenue").alias("total")
    )
    return products.join(category_totals, F.equal_null("cat", "category")).select(
        *products.columns,
        safe_divide(F.col("revenue"), F.col("total")).alias("category_share"),
    )


def category_rollup(wide_sales: DataFrame) -> DataFrame:
    """Roll up sales by category, subcategory and product line. `depth` counts the grouped levels.

    A plain rollup would shuffle each order number four times for the distinct count. Instead, each
    order's groups are sorted once, and only the first under each hierarchy node counts the order.
    These counts are additive, so the rollup itself runs over one row per group.
    """
    levels = ["cat", "subcat", "prd_line"]
    cost = sum_money(line_value(F.col("sls_quantity"), F.col("prd_cost"))).alias("cost")
    order_window = Window.partitionBy("order_number").orderBy(levels)
    first_row_flags = {}
    for depth in range(len(levels) + 1):
        rollup_key = F.struct(F.lit(depth), *levels[:depth])
        is_first = ~F.equal_null(rollup_key, F.lag(rollup_key).over(order_window))
        first_row_flags[f"orders_{depth}"] = is_first.cast("int")
    measures = ["line_count", "units", "revenue", "cost"]
    sums = [F.sum(name).alias(name) for name in (*measures, *first_row_flags)]
    return (
        wide_sales.groupBy("order_number", *levels)
        .agg(line_count(), units(), revenue(), cost)
        .withColumns(first_row_flags)
        .groupBy(levels)
        .agg(*sums)
        .rollup(levels)
        .agg((len(levels) - F.bit_count(F.grouping_id())).alias("depth"), *sums)
        .withColumn("order_count", F.get(F.array(*first_row_flags), "depth"))
        .withColumn("margin", F.col("revenue") - F.col("cost"))
        .select(
            "depth",
            *levels,
            "line_count",
            "order_count",
            "units",
            "revenue",
            "cost",
            "margin",
        )
    )


def best_sellers(
    dated_sales: DataFrame, dim_product: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue for each country and year.

    Names are joined only for the top products. Grouping on the natural key would also make the
    aggregation depend on the join's partitioning, preventing Spark from splitting skewed partitions.
    """
    group_cols = ["country", "order_year"]
    product_totals = (
        dated_sales.withColumn("order_year", F.year("order_date"))
        .groupBy(*group_cols, "product_key")
        .agg(units(), revenue())
    )
    top_products = top_per_key(
        product_totals, group_cols, [F.desc("revenue"), "product_key"], n, "sales_rank"
    )
    return top_products.join(dim_product, "product_key").select(
        *group_cols,
        "sales_rank",
        "product_key",
        "prd_key",
        "product_name",
        "units",
        "revenue",
    )


def abc_classes(fact_sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative share."""
    product_revenue = (
        fact_sales.groupBy("product_key")
        .agg(revenue())
        .filter(F.col("revenue") > 0)
        .withColumn("descending", -F.col("revenue"))
    )
    ranked = distributed_window(
        product_revenue,
        ["descending", "product_key"],
        {"revenue_rank": F.lit(1), "cumulative_revenue": F.col("revenue")},
    )
    total = F.col("total")
    cumulative = F.col("cumulative_revenue")
    scaled_preceding_revenue = (cumulative - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return (
        ranked.withColumn("total", ranked.select(F.sum("revenue")).scalar())
        .withColumns(
            {"cumulative_share": safe_divide(cumulative, total), "abc_class": abc_class}
        )
        .drop("descending", "total")
    )
