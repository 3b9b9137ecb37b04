"""Basket-based recommendations match the row-level ranking fallback, which only large accounts need."""

import random
from datetime import date
from unittest.mock import patch

from tests.support import to_multiset, table
from tierwright.models import recommendations as model

SCHEMA = "sls_cust_id long, sls_prd_key string, sls_order_dt date"
DAY, CUTOFF = date(2024, 1, 5), date(2024, 4, 1)


def test_row_level_ranking_is_limited_to_large_accounts_and_matches_basket_path(
    spark, monkeypatch
):
    randrange = random.Random(1).randrange
    purchases = [
        (customer, customer % 4 * 20 + randrange(30))
        for customer in range(80)
        for _ in range(1 + randrange(8))
    ]
    purchases += [(-1, product) for product in range(40, 340)] + [(-2, 999)]
    sales_df = table(
        spark,
        [(customer, str(product), DAY) for customer, product in purchases],
        SCHEMA,
    )
    with patch.object(model, "_places", wraps=model._places) as places_spy:
        actual = to_multiset(model.recommendations(sales_df, CUTOFF))
    assert [row.sls_cust_id for row in places_spy.call_args.args[0].collect()] == [-1]
    assert actual.total() == 82 * 10
    assert set(purchases).isdisjoint(
        (customer, int(product)) for customer, _, product, _ in actual
    )

    monkeypatch.setattr(model, "BASKET_SIZE", 1)
    monkeypatch.setattr(model, "MAX_BUYERS_PER_TASK", 3)
    assert to_multiset(model.recommendations(sales_df, CUTOFF)) == actual
