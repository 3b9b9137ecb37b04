"""Check the exact outputs of approximate and ML jobs against brute-force SQL on edge-case data."""

import duckdb
import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_same_table, run_sql
from tierwright.definitions import get_definition
from tierwright.jobs import all_jobs

SALES, DATED, WIDE = (
    f"({get_definition(name)})"
    for name in ("distinct_sales", "dated_sales", "wide_sales")
)

# Job name -> (reference SQL for its exact columns, per-row predicate for the remaining columns).
CASES = {
    "approx_distinct_buyers": (
        f"""SELECT cat, year(order_date)::INT AS order_year, month(order_date)::INT AS month_number,
            count(*) AS line_count, count(DISTINCT customer_key) AS buyers_estimate
        FROM {DATED} GROUP BY cat, order_year, ROLLUP (month_number)""",
        "buyers_estimate <= line_count",
    ),
    "approx_hot_keys": (
        """SELECT column_name, key_value, count(*) AS count_estimate,
            sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_rows
        FROM (SELECT sls_ord_num, sls_prd_key, sls_cust_id::VARCHAR AS sls_cust_id
            FROM crm_sales_details)
        UNPIVOT (key_value FOR column_name IN (sls_ord_num, sls_prd_key, sls_cust_id))
        GROUP BY column_name, key_value QUALIFY count_estimate * 100 > column_rows""",
        "key_value IS NOT NULL",
    ),
    "approx_order_value_quantiles": (
        f"""SELECT country, unnest([25, 50, 75, 90, 99]) AS percentile, count(*) AS order_count,
            unnest(quantile_disc(total, [0.25, 0.5, 0.75, 0.9, 0.99])) AS order_value
        FROM (SELECT country, coalesce(sum(sls_sales), 0) AS total
            FROM {WIDE} GROUP BY country, order_number, customer_key)
        GROUP BY country""",
        "order_value IS NOT NULL",
    ),
    "cluster_customers": (
        f"""SELECT customer_key, recency_days, frequency, monetary
        FROM ({get_definition("customer_rfm_scores")})""",
        "segment BETWEEN 0 AND 4",
    ),
    "recommend_products": (
        f"""WITH history AS (SELECT * FROM {SALES} WHERE sls_order_dt < '2024-04-01')
        SELECT sls_cust_id, unnest(generate_series(1, least(10,
            (SELECT count(DISTINCT sls_prd_key) FROM history) - count(DISTINCT sls_prd_key)
        )))::INT AS choice_no
        FROM history GROUP BY sls_cust_id""",
        "isfinite(score) AND sls_prd_key IS NOT NULL",
    ),
    "predict_repeat_purchase": (
        f"""SELECT sls_cust_id, count(DISTINCT sls_ord_num) FILTER (age > 0) AS past_orders,
            (min(age) FILTER (age > 0))::INT AS recency_days,
            bool_or(age BETWEEN -179 AND 0) AS bought_again
        FROM (SELECT *, DATE '2024-04-01' - sls_order_dt AS age FROM {SALES})
        GROUP BY sls_cust_id HAVING past_orders > 0""",
        "probability BETWEEN 0 AND 1",
    ),
    "predict_late_shipment": (
        f"""SELECT order_number, customer_key, min(order_date) AS order_date,
            (min(due_date) - min(order_date))::INT AS promised_days,
            bool_or(ship_date > due_date) AS was_late
        FROM {DATED} WHERE ship_date IS NOT NULL AND due_date IS NOT NULL
        GROUP BY order_number, customer_key HAVING min(order_date) >= '2024-04-01'""",
        "probability BETWEEN 0 AND 1",
    ),
    "forecast_category_demand": (
        f"""SELECT cat, DATE '2024-07-01' + 7 * n::INT AS week_start,
            coalesce(sum(sls_quantity) FILTER (
                floor((order_date - DATE '2024-07-01') / 7) = n), 0)::BIGINT AS actual_units
        FROM (SELECT *, unnest(range(13)) AS n FROM {DATED})
        GROUP BY cat, n HAVING min(order_date) < '2024-07-01'""",
        "isfinite(forecast_units) AND forecast_units >= 0",
    ),
    "infer_product_line": (
        f"SELECT product_key, prd_key, prd_line FROM ({get_definition('gold_dim_product')})",
        "predicted_line <> 'n/a' AND confidence BETWEEN 0 AND 1",
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("job", CASES)
def test_exact_columns_and_ranges(spark, data_dir, job):
    reference_sql, predicate = CASES[job]
    actual = all_jobs()[job](spark, data_dir).toArrow()
    expected = run_sql(data_dir, reference_sql)
    assert expected.num_rows > 0
    assert_same_table(actual.select(expected.column_names), expected)
    assert (
        duckdb.from_arrow(actual).filter(f"({predicate}) IS NOT TRUE").fetchall() == []
    )


def test_sample_includes_all_sales_of_sampled_customers(spark, data_dir):
    actual = all_jobs()["sample_customer_sales"](
        spark, data_dir, fraction=0.5
    ).toArrow()
    sampled_ids = actual["sls_cust_id"].unique().to_pylist()
    assert 0 < actual.num_rows < run_sql(data_dir, SALES).num_rows
    assert_same_table(
        actual, run_sql(data_dir, f"FROM {SALES} WHERE sls_cust_id IN {sampled_ids}")
    )
