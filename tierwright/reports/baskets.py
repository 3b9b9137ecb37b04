"""Market basket analysis. A basket is the set of distinct products for one order number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.itemsets import frequent_itemsets
from tierwright.operators.joins import lookup_join
from tierwright.sources.scratch import stage


def pair_affinity(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_orders` baskets, with confidence and lift."""
    basket_items = _stage_basket_items(sales)
    pairs = frequent_itemsets(basket_items, min_orders, max_items=2).select(
        F.get("items", 0).alias("product_a"),
        F.get("items", 1).alias("product_b"),
        F.col("baskets").alias("pair_orders"),
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    total_orders = basket_items.select(F.count_distinct("basket")).scalar()
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        pair_orders,
        orders_a,
        orders_b,
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a * total_orders / orders_b).alias("lift"),
    )


def bundles(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return all sets of three or more products found in at least `min_orders` baskets."""
    itemsets = frequent_itemsets(_stage_basket_items(sales), min_orders)
    return itemsets.filter(F.size("items") >= 3).select(
        F.col("items").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("order_count"),
    )


def _stage_basket_items(sales: DataFrame) -> DataFrame:
    return stage(
        sales.select("sls_ord_num", "sls_prd_key").toDF("basket", "item").distinct()
    )
