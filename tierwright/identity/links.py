"""Deterministic, rule-based matching of customer numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.components import connected_components
from tierwright.operators.joins import lookup_join, tiled_join, union_all
from tierwright.operators.similarity import find_similar_pairs
from tierwright.plans import silver
from tierwright.sources.scratch import stage


def find_likely_duplicates(dim_customer: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and country and names within edit distance 2."""
    blocking_cols = ["birthdate", "country"]
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    customers = stage(
        dim_customer.filter((F.col("first_name") != "") & (F.col("last_name") != ""))
        .select(*blocking_cols, name.alias("name"), "customer_number")
        .dropna()
        .distinct()
    )
    # Match each distinct name only once, then join back to get the customer numbers.
    join_keys = [*blocking_cols, "text_b"]
    left, right = customers.toDF(*blocking_cols, "text_a", "a"), customers.toDF(
        *join_keys, "b"
    )
    name_counts = (
        right.groupBy(join_keys)
        .agg(F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    exact_pairs = name_counts.selectExpr(
        *join_keys, "text_b AS text_a", "0 AS distance"
    )
    name_pairs = union_all(
        [find_similar_pairs(customers, blocking_cols, "name"), exact_pairs]
    )
    name_pairs, right = (
        lookup_join(df, name_counts, join_keys, "left").fillna({"bearers": 1})
        for df in (name_pairs, right)
    )
    pairs = tiled_join(
        name_pairs.join(left, [*blocking_cols, "text_a"]), right, join_keys, "bearers"
    )
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .groupBy(
            F.least("a", "b").alias("number_a"), F.greatest("a", "b").alias("number_b")
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def cluster_by_shared_ids(raw_customers: DataFrame) -> DataFrame:
    """Cluster the customer numbers that are transitively connected by shared CRM IDs.

    Numbers that share an ID are linked to the smallest of them rather than pairwise, so an ID
    shared by n numbers produces n edges.
    """
    key_ids = (
        silver.customer_versions(raw_customers).select("cst_key", "cst_id").distinct()
    )
    min_keys = key_ids.dropna().groupBy("cst_id").agg(F.min("cst_key").alias("owner"))
    edges = stage(
        lookup_join(key_ids, min_keys, "cst_id", "left").select("cst_key", "owner")
    )
    nodes = (
        edges.groupBy("cst_key")
        .agg(F.count_if(F.col("owner") == F.col("cst_key")).alias("owned_ids"))
        .join(
            connected_components(edges).toDF("cst_key", "component"), "cst_key", "left"
        )
    )
    clusters = (
        nodes.filter(F.isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("cst_key").alias("first"),
            F.count("*").alias("keys"),
            F.sum("owned_ids").alias("ids"),
        )
    )
    linked = lookup_join(nodes, clusters, "component").select(
        "cst_key", "first", "keys", "ids"
    )
    singletons = nodes.filter(F.isnull("component")).select(
        "cst_key", "cst_key", F.lit(1), "owned_ids"
    )
    return linked.union(singletons).toDF(
        "cst_key", "cluster_key", "key_count", "id_count"
    )
