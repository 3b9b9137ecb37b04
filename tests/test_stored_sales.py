"""Tests that silver sales are clustered by day using packed columns."""

from tests.support import to_multiset, get_shuffle_columns, table, written_rows
from tierwright.feeds import SALES
from tierwright.plans import silver
from tierwright.workspace import RUN_TIME, open_warehouse


def test_rebuild_shuffles_packed_columns_and_drops_only_exact_duplicates(spark, folder):
    raw_sales = [
        ("O", "X", 1, order_date, ship_date, None, 5, quantity, 5)
        for order_date in (20240105, None)
        for ship_date in (20240106, 20240512, None)
        for quantity in (1, 1, 64, 64, 127, None)
    ]
    raw_sales = table(spark, raw_sales, SALES.schema)
    warehouse = open_warehouse(spark, folder)
    with written_rows() as written_dfs:
        warehouse.replace_silver(SALES, raw_sales, RUN_TIME)
    (shuffle_columns,) = get_shuffle_columns(written_dfs[SALES.table], "sls_ord_num")
    assert shuffle_columns.isdisjoint({"sls_ship_dt", "sls_price", "order_month"})
    stored_rows = to_multiset(warehouse.silver_rows(SALES).drop(silver.LOAD_TIME))
    assert (
        stored_rows == to_multiset(silver.sales(raw_sales))
        and stored_rows.total() == 24
    )
