"""Top-N selection, per key or over a whole DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `rank_col`.

    Spark applies a row number filter both before and after the shuffle, so each map task emits at
    most `n` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key by `order`."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return a deterministic preview: the first `n` rows, ordered by all columns left to right.

    Each task keeps only its own top `n` rows, which avoids a global sort.
    """
    return df.orderBy(*df.columns).limit(n)
