"""Detect data drift by comparing each delivery with a baseline of all earlier data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tierwright.feeds import Feed
from tierwright.functions.money import sum_counts, safe_divide
from tierwright.operators.joins import union_all
from tierwright.operators.ordering import distributed_window
from tierwright.sources.scratch import stage

_COLUMN_KEYS = ["feed", "column_name"]
_BATCH_KEYS = [*_COLUMN_KEYS, "delivered_on"]


def compute_delivery_drift(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute row, null and new-value counts and a drift distance per feed, day and column.

    Each table holds raw rows with `delivered_on`, which is null for the initial load. The distance
    ranges from 0 to 1: total variation distance for strings, and the Kolmogorov-Smirnov statistic
    for other types. Both are computed exactly from counts per distinct value.
    """
    unpivoted_df = union_all(
        df.select(
            "delivered_on",
            F.inline(F.array(*(_encode_value(feed, f) for f in feed.schema))),
        )
        for feed, df in tables.items()
    )
    counts_df = stage(unpivoted_df.groupBy(*_BATCH_KEYS, "value").count())

    def sum_preceding(column: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("delivered_on")
        return F.sum(column).over(window) - F.col(column)

    null_count = sum_counts(F.when(F.isnull("value"), F.col("count")))
    sizes_df = stage(
        counts_df.groupBy(_BATCH_KEYS)
        .agg(F.sum("count").alias("batch_rows"), null_count.alias("batch_nulls"))
        .withColumns(
            {
                f"baseline_{n}": sum_preceding(f"batch_{n}", *_COLUMN_KEYS)
                for n in ("rows", "nulls")
            }
        )
        .dropna(subset="delivered_on")
    )
    values_df = counts_df.dropna(subset="value")
    frequencies_df = values_df.withColumn(
        "before", sum_preceding("count", *_COLUMN_KEYS, "value")
    ).select(
        *_BATCH_KEYS,
        (F.col("before") == 0).alias("is_new"),
        F.when(F.isnotnull("value.text"), F.col("count")).alias("in_batch"),
        F.col("before").alias("in_baseline"),
    )

    batch_size, baseline_size = (
        (F.col(f"{side}_rows") - F.col(f"{side}_nulls")).cast("decimal(18,0)")
        for side in ("batch", "baseline")
    )
    # Scale the difference in proportions by both sample sizes so that it stays an integer.
    scaled_diff = F.col("in_batch") * baseline_size - F.col("in_baseline") * batch_size
    scaled_tvd = F.sum(
        F.when(F.isnotnull("is_new"), (scaled_diff > 0).cast("int") * scaled_diff)
    )
    scaled_ks = F.max(F.when(F.isnull("is_new"), F.abs(scaled_diff)))
    metric_cols = ["batch_rows", "baseline_rows", "batch_nulls", "baseline_nulls"]
    return (
        union_all(
            [
                frequencies_df,
                _compute_cumulative_counts(values_df, sizes_df),
                sizes_df.select(_BATCH_KEYS),
            ]
        )
        .join(sizes_df, _BATCH_KEYS)
        .groupBy("feed", "delivered_on", "column_name", *metric_cols)
        .agg(
            F.count_if("is_new").alias("new_values"),
            safe_divide(
                F.coalesce(scaled_tvd, scaled_ks), batch_size * baseline_size
            ).alias("distance"),
        )
    )


def _encode_value(feed: Feed, field: StructField) -> Column:
    """Encode a column's value in an order-preserving struct with one schema for all columns."""
    is_text, is_number = (
        isinstance(field.dataType, dtype) for dtype in (StringType, IntegralType)
    )
    target_field = "text" if is_text else "number" if is_number else "moment"
    value_fields = [
        (F.col(field.name) if name == target_field else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in (
            ("number", "long"),
            ("moment", "timestamp_ntz"),
            ("text", "string"),
        )
    ]
    return F.struct(
        F.lit(feed.name).alias("feed"),
        F.lit(field.name).alias("column_name"),
        F.when(F.isnotnull(field.name), F.struct(*value_fields)).alias("value"),
    )


def _compute_cumulative_counts(values_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Compute cumulative `in_batch` and `in_baseline` counts per batch and number or date."""
    arrival_date = F.col("came_on")
    batch_date = F.col("delivered_on")
    counts_df = (
        values_df.filter(F.isnull("value.text"))
        .withColumnRenamed("delivered_on", "came_on")
        .join(sizes_df.select(_BATCH_KEYS), _COLUMN_KEYS)
        .filter(arrival_date.isNull() | (arrival_date <= batch_date))
        .groupBy(*_BATCH_KEYS, "value")
        .agg(
            sum_counts(F.when(arrival_date == batch_date, F.col("count"))).alias("now"),
            F.sum("count").alias("ever"),
        )
    )
    totals = {"in_batch": F.col("now"), "in_baseline": F.col("ever") - F.col("now")}
    return distributed_window(counts_df, ["value"], totals, _BATCH_KEYS).select(
        *_BATCH_KEYS, *totals
    )
