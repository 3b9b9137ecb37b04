"""Tests that sales lines are bit-packed for shuffles and unpacked losslessly."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import to_multiset, get_shuffle_columns, table
from tierwright.feeds import SALES
from tierwright.functions.figures import FACT_PACKER, SALES_PACKER, UNUSUAL
from tierwright.plans import gold, jobs, silver
from tierwright.sources.scratch import stage

DAY = date(2024, 2, 29)


def line(order_date=DAY, ship=3, due=7, amount=10, quantity=2, price=5):
    offset_dates = (
        None if offset is None else (order_date or DAY) + timedelta(offset)
        for offset in (ship, due)
    )
    amount, price = (
        None if value is None else Decimal(value) for value in (amount, price)
    )
    return ("O", "X", 1, order_date, *offset_dates, amount, quantity, price)


@pytest.mark.parametrize("packing", [SALES_PACKER, FACT_PACKER], ids=["sales", "fact"])
def test_packing_is_lossless_and_preserves_distinct_rows(spark, packing):
    order_dates = [None, DAY, date(1000, 2, 1), date(9999, 1, 1)]
    offsets = [None, -1, 0, 126, 127, 128]
    lines = {line(*date_args) for date_args in product(order_dates, offsets, offsets)}
    prices = [None, -1, 0, "4.99", 2**20 - 2, 2**20 - 1, 2**20]
    for quantity, price in product(
        [None, -(2**31), -1, 0, 62, 63, 64, 2**31 - 1], prices
    ):
        total = None if None in (quantity, price) else quantity * Decimal(price)
        lines |= {
            line(amount=amount, quantity=quantity, price=price)
            for amount in (None, 7, total)
        }
    lines.add(line(quantity=2**31 - 1, price="9999999999999999.99"))
    df = stage(table(spark, 2 * list(lines), silver.SCHEMAS[SALES]))
    if packing is FACT_PACKER:
        keyed_df = df.selectExpr("*", "1L AS customer_key", "2L AS product_key")
        df = keyed_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in gold.FACT_COLUMNS.items())
        )
    unpacked_df = packing.unpacked(packing.packed(df).distinct(), df.columns)
    assert unpacked_df.dtypes == df.dtypes
    assert to_multiset(unpacked_df) == to_multiset(df.distinct())


def test_typical_and_unshipped_lines_pack_without_fallback(spark):
    df = table(spark, [line(), line(ship=None), line(amount=11)], silver.SCHEMAS[SALES])
    assert [row[UNUSUAL] is None for row in SALES_PACKER.packed(df).collect()] == [
        True,
        True,
        False,
    ]


def test_refresh_joins_sales_in_packed_form(spark, tmp_path):
    df = jobs.refresh_warehouse(
        spark, write_tables(tmp_path, generate_edge_case_tables())
    )
    shuffles = get_shuffle_columns(df, "sls_ord_num", "order_number")
    assert shuffles and not any(
        {"sls_price", "sls_sales"} & columns for columns in shuffles
    )
    assert sum("sls_prd_key" in columns for columns in shuffles) == 1
