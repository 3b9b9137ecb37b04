"""Recommend products to each customer from the purchases of customers in the same cluster.

Clusters (the `taste` column) are found by label propagation between customers and products. Every
purchase is used, and each step is a join and a count, so the cost is linear in the number of
purchases regardless of skew.

A product's score for a customer is the share of their cluster that bought it, plus a small
popularity bonus. The top n by that score are exact: for a customer who bought k products, they are
among the top n + k of either the cluster ranking or the global ranking.

Purchases are grouped into baskets, one row per customer, and recommendations are selected within
that row. Only large accounts, which span several baskets, are ranked with one row per candidate.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.operators.joins import lookup_join, repartition_for_fanout, union_all
from tierwright.operators.ordering import numbered, distributed_window
from tierwright.operators.ranking import top_per_key
from tierwright.sources.scratch import COMPRESSION_CODEC, stage

ROUNDS = 3
# Added to a group's size when computing a share, to down-weight noise from small groups.
SHRINKAGE = 10
# Popularity breaks ties and backfills short lists. A product's bonus is this divided by its rank.
POPULARITY_WEIGHT = 0.02
# Candidates are generated in chunks of this size, to spread a very large account across tasks.
PLACES_PER_ROW = 10_000
# Accounts with more products than this are large and are split into baskets of about this size.
BASKET_SIZE = 256
# Products with more buyers than this are hot keys and are aggregated across several tasks.
MAX_BUYERS_PER_TASK = 50_000
# Votes are fixed-point integers at this scale, so their sum does not depend on row order.
_FIXED_POINT_SCALE = 10**6


def recommendations(sales: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Return each customer's top `n` unpurchased products, using only sales before `cutoff`."""
    past_sales = sales.filter(F.col("sls_order_dt") < cutoff)
    pair_counts = past_sales.groupBy("sls_prd_key", "sls_cust_id").count()
    staged_counts = _stage_compressed(pair_counts.sortWithinPartitions("sls_prd_key"))
    buyer_counts = staged_counts.groupBy("sls_prd_key").count()
    # From here on, products are identified by their popularity rank.
    ranks = numbered(
        buyer_counts.selectExpr("-count AS fewer", "sls_prd_key"), "product"
    )
    products = stage(ranks.withColumn("product", F.col("product").cast("int")))
    purchases = _stage_compressed(
        staged_counts.join(products, "sls_prd_key").select(
            "sls_cust_id", "product", "count"
        )
    )

    # Initialize each customer's cluster label to their most frequently purchased product.
    initial_cluster = F.min_by("product", F.struct(-F.col("count"), "product")).alias(
        "taste"
    )
    customers = _stage_compressed(
        purchases.groupBy("sls_cust_id").agg(
            initial_cluster, F.count("*").alias("owns")
        )
    )
    baskets = _stage_compressed(_build_baskets(customers, purchases))
    hot_product_count = products.filter(-F.col("fewer") > MAX_BUYERS_PER_TASK).count()
    for _ in range(ROUNDS):
        customers = _stage_compressed(
            _reassign_clusters(customers, baskets, hot_product_count)
        )

    negated_score = -F.col("count") / F.col("members") - _popularity_score(
        F.col("product")
    )
    cluster_counts = _count_cluster_purchases(
        _purchases_with_cluster(customers, baskets)
    )
    scores = cluster_counts.select("taste", "product", negated_score.alias("loss"))
    rankings = distributed_window(
        scores, ["loss", "product"], {"place": F.lit(1)}, ["taste"]
    )
    inputs = customers, baskets, _stage_compressed(rankings), n, products.count()
    top_n = _stage_compressed(
        union_all(
            [
                _recommend_for_single_basket(*inputs),
                _recommend_for_large_accounts(*inputs),
            ]
        )
    )
    return top_n.join(products, "product").select(
        "sls_cust_id", "choice_no", "sls_prd_key", "score"
    )


def _stage_compressed(rows: DataFrame) -> DataFrame:
    return stage(rows, compression=COMPRESSION_CODEC)


def _popularity_score(product: Column) -> Column:
    return POPULARITY_WEIGHT / product


def _build_baskets(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Collect each customer's products into a `basket` array.

    Large accounts are hash-bucketed into several baskets by `part`, which is null for all others.
    """
    bucket_count = F.ceil(F.col("owns") / BASKET_SIZE).alias("parts")
    large_accounts = stage(
        customers.filter(F.col("owns") > BASKET_SIZE).select(
            "sls_cust_id", bucket_count
        )
    )
    bucket = F.pmod(F.xxhash64("product"), "parts").alias("part")
    return (
        purchases.join(large_accounts, "sls_cust_id", "left")
        .select(bucket, "sls_cust_id", "product")
        .repartition("sls_cust_id", "part")
        .groupBy("sls_cust_id", "part")
        .agg(F.sort_array(F.collect_list("product")).alias("basket"))
    )


def _explode_baskets(baskets: DataFrame, *columns: str) -> DataFrame:
    return baskets.select(*columns, F.explode("basket").alias("product"))


def _purchases_with_cluster(customers: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each purchased product with its buyer's cluster and smoothed cluster size (`members`)."""
    cluster_sizes = customers.groupBy("taste").agg(
        (F.count("*") + SHRINKAGE).alias("members")
    )
    customer_clusters = lookup_join(customers, cluster_sizes, "taste")
    return _explode_baskets(
        baskets.join(customer_clusters, "sls_cust_id"), "taste", "members"
    )


def _count_cluster_purchases(bought: DataFrame) -> DataFrame:
    return bought.groupBy("taste", "members", "product").count()


def _aggregate_with_skew(
    rows: DataFrame,
    key: str,
    is_hot_key: Column,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a two-level aggregation per `key`, shuffling twice for hot keys and once for the rest."""
    regular_rows = rows.filter(~is_hot_key).repartition(key)
    return union_all([aggregate(regular_rows), aggregate(rows.filter(is_hot_key))])


def _reassign_clusters(
    customers: DataFrame, baskets: DataFrame, hot_product_count: int
) -> DataFrame:
    """Assign each product to its most similar cluster, then reassign customers by product vote."""
    purchases = _purchases_with_cluster(customers, baskets)
    product_clusters = stage(
        _aggregate_with_skew(
            purchases,
            "product",
            F.col("product") <= hot_product_count,
            _assign_product_clusters,
        )
    )
    votes = _explode_baskets(baskets, "part", "sls_cust_id").join(
        product_clusters, "product"
    )
    return _aggregate_with_skew(
        votes, "sls_cust_id", F.isnotnull("part"), _pick_cluster_by_vote
    )


def _assign_product_clusters(bought: DataFrame) -> DataFrame:
    """Return each product's most similar cluster and its vote weight.

    Dividing by the square root of the cluster size, as in cosine similarity, keeps the largest
    cluster from dominating.
    """
    similarity = F.struct(
        (F.col("count") / F.sqrt("members")).alias("likeness"), "taste", "count"
    )
    vote = F.floor(
        _FIXED_POINT_SCALE * F.col("best.count") / (F.col("buyers") + SHRINKAGE)
    )
    return (
        _count_cluster_purchases(bought)
        .groupBy("product")
        .agg(F.max(similarity).alias("best"), F.sum("count").alias("buyers"))
        .select("product", "best.taste", vote.alias("vote"))
    )


def _pick_cluster_by_vote(votes: DataFrame) -> DataFrame:
    return (
        votes.groupBy("sls_cust_id", "taste")
        .agg(F.sum("vote").alias("votes"), F.count("*").alias("owns"))
        .groupBy("sls_cust_id")
        .agg(
            F.max(F.struct("votes", "taste"))["taste"].alias("taste"),
            F.sum("owns").alias("owns"),
        )
    )


def _recommend_for_single_basket(
    customers: DataFrame,
    baskets: DataFrame,
    rankings: DataFrame,
    n: int,
    all_products: int,
) -> DataFrame:
    """Recommend products to single-basket customers from the top of their cluster's ranking."""
    top_by_cluster = (
        rankings.filter(F.col("place") <= BASKET_SIZE + n)
        .groupBy("taste")
        .agg(F.sort_array(F.collect_list(F.struct("loss", "product"))).alias("head"))
    )
    single_baskets = baskets.filter(F.isnull("part")).join(customers, "sls_cust_id")
    max_rank = F.least(F.size("basket") + n, F.lit(all_products))
    candidates = lookup_join(single_baskets, top_by_cluster, "taste").withColumn(
        "head", F.slice("head", 1, max_rank)
    )

    def score_by_popularity(product: Column) -> Column:
        return F.struct(
            (-_popularity_score(product)).alias("loss"), product.alias("product")
        )

    cluster_candidates = F.filter(
        "head", lambda candidate: ~F.array_contains("basket", candidate["product"])
    )
    fallbacks = F.array_except(
        F.sequence(F.lit(1), max_rank), F.concat("basket", "head.product")
    )
    ranked = F.sort_array(
        F.concat(
            cluster_candidates,
            F.transform(F.slice(fallbacks, 1, n), score_by_popularity),
        )
    )
    top_n = candidates.select("sls_cust_id", F.posexplode(F.slice(ranked, 1, n)))
    return top_n.selectExpr(
        "sls_cust_id", "col.product", "-col.loss AS score", "pos + 1 AS choice_no"
    )


def _recommend_for_large_accounts(
    customers: DataFrame,
    baskets: DataFrame,
    rankings: DataFrame,
    n: int,
    all_products: int,
) -> DataFrame:
    """Recommend products to multi-basket customers, distributing their candidates across tasks."""
    large_accounts = stage(customers.filter(F.col("owns") > BASKET_SIZE))
    candidate_ranks = _places(large_accounts, n, all_products)
    max_ranks = large_accounts.groupBy("taste").agg((F.max("owns") + n).alias("depth"))
    top_ranked = rankings.join(stage(max_ranks), "taste").filter(
        F.col("place") <= F.col("depth")
    )
    candidate_sources = [
        lookup_join(candidate_ranks, top_ranked, ["taste", "place"]).withColumn(
            "score", -F.col("loss")
        ),
        candidate_ranks.withColumns(
            {"product": F.col("place"), "score": _popularity_score(F.col("place"))}
        ),
    ]
    purchases = _explode_baskets(
        baskets.filter(F.isnotnull("part")), "sls_cust_id", "part"
    )
    candidates = (
        union_all([*candidate_sources, purchases])
        .groupBy("sls_cust_id", "product")
        .agg(F.max("score").alias("score"), F.max("part").alias("bought"))
        .filter(F.isnull("bought"))
        .drop("bought")
    )
    return top_per_key(
        candidates, ["sls_cust_id"], [F.desc("score"), "product"], n, "choice_no"
    )


def _places(customers: DataFrame, n: int, all_products: int) -> DataFrame:
    """Generate one row per rank (`place`) from 1 to n + k for a customer who bought k products."""
    max_rank = F.least(F.col("owns") + n, F.lit(all_products))
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(PLACES_PER_ROW)))
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + PLACES_PER_ROW - 1, max_rank)
    )
    repartitioned = repartition_for_fanout(
        customers.withColumn("start", chunk_starts), ["sls_cust_id", "start"]
    )
    return repartitioned.select(
        "sls_cust_id", "taste", F.explode(chunk_ranks).alias("place")
    )
