"""Tests that the materialized fact table is joined and clustered by day using packed columns."""

import pyarrow.parquet as pq

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import get_shuffle_columns, written_rows
from tierwright.plans.jobs import store_gold_layer


def test_materialized_fact_shuffles_packed_columns_and_is_sorted_by_day(
    spark, tmp_path
):
    with written_rows() as written_dfs:
        fact_df = store_gold_layer(
            spark, write_tables(tmp_path, generate_edge_case_tables())
        )
    shuffles = get_shuffle_columns(
        written_dfs["fact_sales"], "sls_ord_num", "order_number"
    )
    assert len(shuffles) == 3 and not any(
        "sls_price" in columns for columns in shuffles
    )
    for path in fact_df.inputFiles():
        date_keys = pq.read_table(path)["order_date_key"].fill_null(0).to_pylist()
        assert date_keys and date_keys == sorted(date_keys)
