"""Tests comparing sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, run_sql
from tierwright.audits.columns import find_frequent_values
from tierwright.definitions import get_definition
from tierwright.reports import estimates, jobs
from tierwright.reports.extracts import sample_by_customer


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_monthly_and_yearly_buyer_estimates_are_within_tolerance(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT cat, year(order_date) AS y, month(order_date) AS m, count(*) AS lines,
            count(DISTINCT customer_key) AS buyers
        FROM ({get_definition("dated_sales")}) GROUP BY cat, y, ROLLUP (m)""",
    ).to_pylist()
    actual = {
        row[:3]: row[3:]
        for row in jobs.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for row in expected:
        line_count, buyer_count = actual[row["cat"], row["y"], row["m"]]
        assert line_count == row["lines"]
        assert buyer_count == pytest.approx(row["buyers"], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    order_id = F.col("id")
    amount = F.when(order_id < 3, 10**16 - 1 - order_id * 2).otherwise(
        F.hash(order_id) % 50_000
    )
    sales = spark.range(90_000).select(
        order_id.alias("order_number"),
        F.lit(1).alias("customer_key"),
        F.when(order_id < 3, "rich").when(order_id % 3 > 0, "large").alias("country"),
        F.when(order_id != 99, amount).cast("decimal(18,2)").alias("sls_sales"),
    )
    values = {"rich": [], "large": [], None: []}
    for row in sales.fillna(0).orderBy("sls_sales").collect():
        values[row.country].append(row.sls_sales)

    quantiles = estimates.order_value_quantiles(sales).collect()
    assert len(quantiles) == 15
    for country, percentile, count, value in quantiles:
        min_rank = bisect_left(values[country], value) + 1
        max_rank = bisect_right(values[country], value)
        tolerance = 1 + count / 500
        assert count == len(values[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_value_threshold_is_relative_to_non_null_count(spark):
    n = F.col("id")
    key = (
        F.when(n % 10 > 0, None)
        .when(n < 1010, "just over")
        .when(n < 2010, "at the line")
    )
    df = spark.range(0, 100_000, numPartitions=9).select(
        key.otherwise(n.cast("string")).alias("key"),
        F.when(n % 3 == 0, -1).otherwise(n).alias("number"),
        F.lit(None).cast("int").alias("nothing"),
    )
    assert sorted(find_frequent_values(df, df.columns).collect()) == [
        ("key", "just over", 101, 10_000),
        ("number", "-1", 33_334, 100_000),
    ]


def test_sample_includes_all_sales_for_sampled_customers(spark, data_dir):
    sample = to_multiset(jobs.sample_customer_sales(spark, data_dir))
    sampled_ids = {row[2] for row in sample}
    all_sales = run_sql(data_dir, get_definition("distinct_sales")).to_pylist()
    assert sample == {
        tuple(row.values()): 1 for row in all_sales if row["sls_cust_id"] in sampled_ids
    }


def test_sample_is_uniform_and_stable_as_input_grows(spark):
    def sample_customer_ids(count):
        sales = spark.range(count).toDF("sls_cust_id")
        return {row.sls_cust_id for row in sample_by_customer(sales, 0.1).collect()}

    sampled_ids = sample_customer_ids(40_000)
    assert sample_customer_ids(10_000) == {n for n in sampled_ids if n < 10_000}
    for group in (
        range(40_000),
        range(20_000),
        range(0, 40_000, 2),
        range(0, 40_000, 10),
    ):
        deviation = len(sampled_ids.intersection(group)) - len(group) / 10
        assert abs(deviation) <= 1 + 1.5 * math.sqrt(len(group))
