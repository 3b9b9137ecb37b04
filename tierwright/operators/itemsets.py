"""Exact frequent itemset mining for baskets of any size.

Itemsets grow one item at a time, as in Eclat (Zaki, 2000): two frequent itemsets that differ only
in their last item and occur in the same basket form a candidate one item larger. Infrequent
candidates are pruned before the next level.

A regular basket is collected into a short array, which bounds the number of pairs it generates. An
oversized basket, such as a catch-all order number, is never collected and is generally not
self-joined. Instead, it is joined to the candidates to find those it contains.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.joins import lookup_join, tiled_join, union_all
from tierwright.operators.ranking import top_per_key
from tierwright.sources.scratch import create_scratch_folder, stage, temporary_folder

MAX_REGULAR_BASKET_ITEMS = 256

# A candidate itemset: the common prefix of its two parents, then the last item of each.
_CANDIDATE_COLUMNS = ["prefix", "first", "second"]


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_items: int | None = None,
    ordinary_items: int = MAX_REGULAR_BASKET_ITEMS,
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_baskets` baskets.

    The result has the sorted `items` and their support count, `baskets`. `basket_items` must have
    distinct, non-null (`basket`, `item`) rows, and is read several times.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    results_folder = create_scratch_folder(basket_items.sparkSession)
    levels = []
    with temporary_folder(basket_items.sparkSession) as scratch:
        miner = _ItemsetMiner(min_baskets, ordinary_items, scratch)
        itemsets = miner.single_items(basket_items)
        while True:
            candidates = miner.candidates(itemsets)
            levels.append(stage(miner.frequent(candidates), results_folder))
            if len(levels) + 1 == max_items or levels[-1].isEmpty():
                break
            itemsets = miner.survivors(candidates, levels[-1])
    items = F.concat("prefix", F.array("first", "second"))
    return union_all(levels).select(items.alias("items"), "baskets")


class _Occurrences(NamedTuple):
    """One row per itemset and `basket` containing it. Oversized baskets also have a `size` column."""

    ordinary: DataFrame
    oversized: DataFrame | None


@dataclass(frozen=True)
class _ItemsetMiner:
    """Level-wise mining steps. A frequent itemset is stored as a `prefix` and a last `item`."""

    min_baskets: int
    ordinary_items: int
    scratch: str

    def single_items(self, df: DataFrame) -> _Occurrences:
        frequent_items = (
            df.groupBy("item").count().filter(F.col("count") >= self.min_baskets)
        )
        empty_prefix = F.slice(F.array("item"), 1, 0)
        itemsets = lookup_join(df, frequent_items.select("item"), "item").withColumn(
            "prefix", empty_prefix
        )
        basket_sizes = df.groupBy("basket").agg(F.count("*").alias("size"))
        oversized = stage(
            basket_sizes.filter(F.col("size") > self.ordinary_items), self.scratch
        )
        if oversized.isEmpty():
            return _Occurrences(itemsets, None)
        return _Occurrences(
            itemsets.join(oversized, "basket", "left_anti"),
            itemsets.join(oversized, "basket"),
        )

    def candidates(self, itemsets: _Occurrences) -> _Occurrences:
        """Generate the next level's candidates and return their occurrences."""
        item_arrays = (
            itemsets.ordinary.groupBy("basket", "prefix")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter(F.size("items") > 1)
        )
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        regular = (
            stage(item_arrays, self.scratch)
            .select("*", F.posexplode("items").alias("position", "first"))
            .select("prefix", "first", F.explode(later_items).alias("second"), "basket")
        )
        if itemsets.oversized is None:
            return _Occurrences(regular, None)
        oversized = stage(itemsets.oversized, self.scratch)
        all_candidates = (
            union_all([regular, self._only_in(oversized)])
            .select(_CANDIDATE_COLUMNS)
            .distinct()
        )
        return _Occurrences(
            regular,
            stage(_match_oversized_baskets(oversized, all_candidates), self.scratch),
        )

    def frequent(self, candidates: _Occurrences) -> DataFrame:
        occurrences = union_all(df for df in candidates if df is not None)
        support_counts = occurrences.groupBy(_CANDIDATE_COLUMNS).agg(
            F.count("*").alias("baskets")
        )
        return support_counts.filter(F.col("baskets") >= self.min_baskets)

    def survivors(self, candidates: _Occurrences, frequent: DataFrame) -> _Occurrences:
        """Return the occurrences of the candidates that meet the minimum support."""

        def prune(df: DataFrame) -> DataFrame:
            return (
                df.join(frequent, _CANDIDATE_COLUMNS, "left_semi")
                .withColumn("prefix", F.array_append("prefix", F.col("first")))
                .withColumnRenamed("second", "item")
                .drop("first")
            )

        return _Occurrences(*(None if df is None else prune(df) for df in candidates))

    def _only_in(self, oversized: DataFrame) -> DataFrame:
        """Return the candidates that could meet the minimum support in oversized baskets alone.

        Both parents of such a candidate share `min_baskets` oversized baskets, so the smallest
        shared one is not among either parent's `min_baskets - 1` largest. Pruning those removes the
        largest baskets from the self-join entirely.
        """
        parent_key = ["prefix", "item"]
        order = [F.desc("size"), "basket"]
        largest = top_per_key(
            oversized, parent_key, order, self.min_baskets - 1, "rank"
        )
        remaining = oversized.join(largest, [*parent_key, "basket"], "left_anti")
        left, right = (
            remaining.withColumnRenamed("item", side) for side in ("first", "second")
        )
        pairs = tiled_join(
            left, right, ["prefix", "basket"], "size", self.ordinary_items
        )
        return pairs.filter(F.col("first") < F.col("second"))


def _match_oversized_baskets(oversized: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the oversized baskets containing each candidate, joining on its rarer parent first."""
    parent_counts = oversized.groupBy("prefix", "item").count()
    for side in ("first", "second"):
        candidates = lookup_join(
            candidates,
            parent_counts.toDF("prefix", side, f"{side}_in"),
            ["prefix", side],
        )
    first_is_rarer = F.col("first_in") <= F.col("second_in")
    rarer_item = F.when(first_is_rarer, F.col("first")).otherwise(F.col("second"))
    other_item = F.when(first_is_rarer, F.col("second")).otherwise(F.col("first"))
    return (
        candidates.withColumn("item", rarer_item)
        .join(oversized, ["prefix", "item"])
        .withColumn("item", other_item)
        .join(oversized, ["prefix", "item", "basket"], "left_semi")
        .select(*_CANDIDATE_COLUMNS, "basket", "size")
    )
