"""Profile the results of expressions over a table's distinct input values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_expressions(
    rows: DataFrame, input_cols: Sequence[str], **exprs: Column
) -> DataFrame:
    """Evaluate `exprs` for each distinct combination of `input_cols`, and add its `row_count`."""
    output_cols = [expr.alias(name) for name, expr in exprs.items()]
    counts_df = rows.groupBy(*input_cols).agg(F.count("*").alias("row_count"))
    return counts_df.select(*input_cols, *output_cols, "row_count")
