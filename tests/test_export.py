"""Tests that the export reuses the shuffle of its first join to deduplicate sales."""

from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    to_multiset,
    settings,
    get_shuffle_columns,
    table,
    written_rows,
)
from tierwright.operators import joins
from tierwright.reports.jobs import export_flat_sales


def test_export_shuffles_sales_once_per_dimension(spark, tmp_path):
    with written_rows() as written:
        export_flat_sales(spark, write_tables(tmp_path, generate_edge_case_tables()))
    shuffles = get_shuffle_columns(written["flat_sales"], "sls_ord_num")
    assert len(shuffles) == 2 and not any(
        "sls_price" in columns for columns in shuffles
    )


def test_distinct_join_splits_skewed_key_and_removes_duplicates(spark):
    df = spark.range(8000).selectExpr(
        "if(id < 6000, 1, nullif(id % 5, 0)) AS key", "id AS line"
    )
    lookup_df = table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id long, name string"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = joins.distinct_join(
            df.union(df), lookup_df, ("key", "id"), tile_rows=500
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, F.col("key") == F.col("id"))
    )
