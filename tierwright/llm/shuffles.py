"""Scalable, skew-tolerant helpers for materialization, joins and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierwright.sources.scratch import stage

MAX_BROADCAST_ROWS = 500_000
SLICES_PER_PARTITION = 8
_STAGING_SETTINGS = {
    # The shuffle files are never reused, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch live off-heap, where Spark cannot track or spill them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def materialize(rows: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Stage rows in shared storage, with temporary settings that reduce disk and memory usage."""
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STAGING_SETTINGS}
    try:
        for name, value in _STAGING_SETTINGS.items():
            conf.set(name, value)
        return stage(rows, staging_dir)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow, fixed-width rows if it is small.

    Without the hint, Spark would shuffle the text on the other side of the join before learning
    this table's size. Larger tables are returned unchanged and use a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


class SlicedGroups:
    """Compute running totals of `value` per `group`, for groups of any size.

    `order[0]` must be a 64-bit hash. Its leading bits split each group into even slices that are
    summed independently, and only the slice totals are combined. Results do not depend on the
    number of slices. Rows that tie on all of `order` share a slice and are ordered arbitrarily.
    The constructor eagerly scans the rows once.
    """

    def __init__(
        self, rows: DataFrame, group: str, order: Sequence[Column], value: Column
    ):
        """Materialize the slice totals. The `group` column must not contain nulls."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slice_bits = (num_partitions * SLICES_PER_PARTITION).bit_length()
        self.group = group
        self.order = order
        self.value = value
        self.sliced = rows.withColumn("_slice", F.shiftright(order[0], 64 - slice_bits))
        self.slices = materialize(
            self.sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_total"))
        )

    def totals(self, output_col: str) -> DataFrame:
        """Return one row per group with its total in `output_col`."""
        return self.slices.groupBy(self.group).agg(F.sum("_total").alias(output_col))

    def with_total_before(self, output_col: str) -> DataFrame:
        """Add `output_col` with the sum over all preceding rows in the same group."""

        def sum_preceding(column: Column, window: WindowSpec) -> Column:
            return (
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
                - column
            )

        slice_keys = [self.group, "_slice"]
        slice_offset = sum_preceding(
            F.col("_total"), Window.partitionBy(self.group).orderBy("_slice")
        )
        local_sum = sum_preceding(
            self.value, Window.partitionBy(slice_keys).orderBy(*self.order)
        )
        offsets = self.slices.select(*slice_keys, slice_offset.alias("_carried")).hint(
            "shuffle_hash"
        )
        joined = self.sliced.join(offsets, slice_keys)
        return joined.withColumn(output_col, F.col("_carried") + local_sum).drop(
            "_slice", "_carried"
        )
