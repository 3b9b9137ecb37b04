"""Shard documents by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Each group of identical texts is a vector of bytes, tokens and rows, normalized by the per-shard
target. Groups are assigned largest first to the shard whose remaining capacity has the highest dot
product with them. Shards that need rows thus get short texts, and those that need bytes long ones.

The heuristic is sequential, so it runs on buckets of bounded size, called lanes. The few heavy
groups form the first lane. The rest are hash-partitioned into lanes that run in parallel, each
filling its share of the capacity left by the heavy groups.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.llm.documents import (
    nest_columns,
    unnest_columns,
    text_or_empty,
    word_count,
)
from tierwright.llm.shuffles import SlicedGroups, materialize
from tierwright.sources.scratch import temporary_folder

ROW_OVERHEAD_BYTES = 8
# Dimensions to balance and their dot-product weights. Bytes take priority when they conflict.
DIMENSIONS = {"size": 64.0, "tokens": 1.0, "rows": 1.0}
# Approximate groups per shard in each lane. Its reciprocal is the threshold for a heavy group.
GROUPS_PER_SHARD = 256
MAX_GROUP_SHARDS = 2


def add_size_metrics(docs: DataFrame) -> DataFrame:
    """Add the columns `assign_shards` needs: `text_digest`, `size` (bytes) and `tokens` (words).

    Null text is treated as empty. To balance on model token counts instead, overwrite `tokens`.
    """
    text = text_or_empty()
    return docs.withColumns(
        {
            "text_digest": F.unhex(F.sha2(text, 256)),
            "size": F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES,
            "tokens": word_count(text),
        }
    )


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the row's shuffled index in it, contiguous from 0.

    Rows with the same `text_digest` are co-located in one shard. The exception is a text with more
    copies than there are shards and a total size above `MAX_GROUP_SHARDS` shards. No packing could
    balance such a group, so it is split by `doc_id`.

    Every row is returned with its own slot, including duplicates and rows with null IDs. Null
    token counts are treated as zero. The result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    nested = nest_columns(
        docs,
        doc_id=F.col("doc_id").cast("long"),
        group=F.col("text_digest"),
        size=F.col("size"),
        tokens=F.coalesce("tokens", F.lit(0)),
        rows=F.lit(1),
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in DIMENSIONS]
    with temporary_folder(docs.sparkSession) as scratch_dir:
        groups = materialize(nested.groupBy("group").agg(*sums), scratch_dir)
        targets = {
            name: max(n, 1) / num_shards
            for name, n in groups.agg(*sums).first().asDict().items()
        }
        is_oversized = (F.col("size") > MAX_GROUP_SHARDS * targets["size"]) & (
            F.col("rows") > num_shards
        )
        if skewed_keys := [row.group for row in groups.filter(is_oversized).collect()]:
            salted_key = F.concat(
                "group", F.format_string("%d", "doc_id").cast("binary")
            )
            group_key = F.when(F.col("group").isin(skewed_keys), salted_key).otherwise(
                F.col("group")
            )
            nested = nested.withColumn("group", group_key)
            groups = materialize(nested.groupBy("group").agg(*sums), scratch_dir)
        vectors = groups.select(
            "group", *((F.col(d) / targets[d]).alias(d) for d in DIMENSIONS)
        )
        assignments = materialize(
            _assign_groups_to_shards(vectors, num_shards, scratch_dir)
        )

    sort_keys = [F.xxhash64("doc_id", "group"), F.col("doc_id"), F.col("group")]
    by_shard = SlicedGroups(
        nested.join(assignments, "group"), "shard", sort_keys, F.lit(1)
    )
    return unnest_columns(by_shard.with_total_before("slot"), ["shard", "slot"])


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents as Parquet partitioned by shard, with each shard's files in slot order."""
    sharded = assign_shards(add_size_metrics(docs), num_shards).drop("text_digest")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _assign_groups_to_shards(
    vectors: DataFrame, num_shards: int, scratch_dir: str
) -> DataFrame:
    """Map groups to shards. Each dimension sums to `num_shards`, bounding the heavy group count."""
    is_heavy = F.greatest(*DIMENSIONS) > 1 / GROUPS_PER_SHARD
    loads = np.zeros((num_shards, len(DIMENSIONS)))
    heavy = materialize(
        _pack_lanes(vectors.filter(is_heavy), 1, loads + 1), scratch_dir
    )
    for shard, *load in heavy.groupBy("shard").sum(*DIMENSIONS).collect():
        loads[shard] = np.round(load, 9)
    light = vectors.filter(~is_heavy)
    num_lanes = max(1, math.ceil(light.count() / (GROUPS_PER_SHARD * num_shards)))
    return heavy.unionByName(
        _pack_lanes(light, num_lanes, _remaining_capacity(loads))
    ).select("group", "shard")


def _remaining_capacity(loads: np.ndarray) -> np.ndarray:
    """Return each shard's capacity up to the common fill level of all non-overloaded shards."""
    num_shards = len(loads)
    shard_counts = np.arange(1, num_shards + 1)[:, None]
    fill_level = (
        (num_shards - loads.sum(0) + np.sort(loads, 0).cumsum(0)) / shard_counts
    ).min(0)
    return np.maximum(fill_level - loads, 0)


def _pack_lanes(vectors: DataFrame, num_lanes: int, capacity: np.ndarray) -> DataFrame:
    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("group")
        items = np.column_stack([lane[name].to_numpy() for name in DIMENSIONS])
        # Rotate the tie-breaking order per lane so that no shard gets every lane's largest group.
        shard_order = np.roll(np.arange(len(capacity)), key[0].as_py())
        lane_capacity = (
            capacity[shard_order] * items.sum(0) / np.maximum(capacity.sum(0), 1e-12)
        )
        return lane.append_column(
            "shard",
            pa.array(
                shard_order[assign_best_fit_bins(items, lane_capacity)], pa.int32()
            ),
        )

    by_lane = vectors.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(num_lanes)))
    # Repartition explicitly, or AQE would coalesce these small lanes into a single task.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = by_lane.repartition(min(num_lanes, num_partitions), "lane").groupBy(
        "lane"
    )
    return grouped.applyInArrow(pack_lane, f"{vectors.schema.toDDL()}, shard int")


def assign_best_fit_bins(items: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each item's bin index. A bin ignores dimensions where it has no initial capacity."""
    weighted = items * np.array(list(DIMENSIONS.values()))
    capacity, active_dims = capacity.copy(), capacity > 0
    bins = np.empty(len(items), np.int64)
    for index in np.argsort(-weighted.sum(1), kind="stable"):
        bins[index] = best_bin = (capacity @ weighted[index]).argmax()
        capacity[best_bin] -= items[index] * active_dims[best_bin]
    return bins
