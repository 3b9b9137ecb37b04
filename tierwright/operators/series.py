"""Operators for daily time series.

Window partitions hold at most two rows per day, so their size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwright.operators.joins import lookup_join, union_all


def fill_missing_days(
    daily_df: DataFrame, date_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add zero-filled rows for the missing days between each group's first and last date."""
    days_to_next = F.datediff(
        F.lead(date_col).over(Window.partitionBy(*groups).orderBy(date_col)), date_col
    )
    measures = [
        column
        for column in daily_df.columns
        if column != date_col and column not in groups
    ]
    return (
        daily_df.withColumn("_span", F.coalesce(days_to_next, F.lit(1)))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .select(
            *groups,
            F.date_add(date_col, "_offset").alias(date_col),
            *(
                F.when(F.col("_offset") == 0, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ),
        )
    )


def as_of_join(
    df: DataFrame, changes_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to the latest change for its key on or before its date.

    `changes_df` must have at most one row per key and date. Unmatched rows get nulls. The match is
    resolved once per distinct key and date and then joined back, which avoids comparing each row
    with its key's full change history.
    """
    join_keys = [key, date_col]
    value_cols = [column for column in changes_df.columns if column not in join_keys]
    keys_df = df.select(join_keys).dropna().distinct()
    timeline_df = union_all(
        [
            changes_df.select(
                *join_keys, F.struct(*value_cols).alias("_change")
            ).dropna(),
            keys_df,
        ]
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_df = (
        timeline_df.withColumn(
            "_current", F.last("_change", ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("_change"))
        .select(*join_keys, "_current.*")
    )
    return lookup_join(df, effective_df, join_keys, "left")
