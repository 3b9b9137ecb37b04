"""Tests for running totals across many range partitions."""

from pyspark.sql import functions as F

from tests.support import get_final_plan
from tierwright.operators.ordering import distributed_window


def test_range_partitioning_avoids_interpreted_lambda_functions(spark):
    running_count_df = distributed_window(
        spark.range(20_000), ["id"], {"place": F.lit(1)}
    )
    assert "lambdafunction" not in get_final_plan(running_count_df)
    assert all(row.place == row.id + 1 for row in running_count_df.collect())
