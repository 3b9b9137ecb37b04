"""Tests that loads shuffle sales once and prefilter stored rows down to possible matches."""

from collections import Counter

import pytest

from tests.support import to_multiset, table, written_plans
from tierwright.audits.matching import find_orphan_candidates
from tierwright.feeds import SALES
from tierwright.incremental.deliveries import Batch
from tierwright.incremental.sales import SalesLines
from tierwright.operators.joins import bloom_prefilter


@pytest.mark.parametrize("max_words, most", [(1000, 600), (1, 5000)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, max_words, most):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(200).selectExpr("int(nullif(id, 0)) AS key")
    candidates = to_multiset(
        bloom_prefilter(df, keys_df.union(keys_df), max_words=max_words)
    )
    assert (
        to_multiset(keys_df) <= candidates <= to_multiset(df)
        and candidates.total() <= most
    )


def test_orphan_candidates_include_all_orphans_and_few_false_positives(spark):
    sales_df = spark.range(2000).selectExpr(
        "id AS sls_cust_id", "string(id) AS sls_prd_key"
    )
    customers_df = spark.range(50, 2000).toDF("cst_id")
    products_df = spark.range(1950).selectExpr("string(id) AS prd_key")
    candidate_ids = {
        row.sls_cust_id
        for row in find_orphan_candidates(sales_df, customers_df, products_df).collect()
    }
    assert {*range(50), *range(1950, 2000)} <= candidate_ids and len(
        candidate_ids
    ) < 300


def test_sales_batch_is_shuffled_and_sorted_once(spark, folder):
    sales_lines = SalesLines(spark, folder)
    for orders in ("AAB", "BBCC"):
        raw_rows = [(order, "X", 1, 20240105, None, None, 5, 1, 5) for order in orders]
        with written_plans() as plans:
            sales_lines.merge(Batch(orders, table(spark, raw_rows, SALES.schema)))
        plan_nodes = [
            node for node in plans["sales"].splitlines() if "sls_ord_num" in node
        ]
        for operator in (" Exchange ", " Sort "):
            assert sum(operator in f" {node}" for node in plan_nodes) == 1
        assert "REBALANCE" not in plans["sales"]
    assert to_multiset(sales_lines.read().select("sls_ord_num")) == Counter(
        [("A",), ("B",), ("C",)]
    )
