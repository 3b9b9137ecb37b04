"""Tests that reports with high-cardinality aggregations run in tasks of bounded size."""

from unittest.mock import patch

import pytest

from tests.support import settings
from tests.test_jobs import UNSCALABLE_PLAN_NODES
from tierwright.operators.sizing import small_tasks
from tierwright.reports import jobs

SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
REPORTS = [
    jobs.product_report,
    jobs.customer_report,
    jobs.top_products_per_country,
    jobs.product_pair_affinity,
    jobs.frequent_product_bundles,
    jobs.monthly_sales_trend,
    jobs.customer_segment_cube,
]


def test_small_tasks_scales_partitions_with_row_count_and_restores_conf(spark):
    def get_conf():
        return [
            spark.conf.get(key, None)
            for key in (SCAN_SIZE_KEY, SHUFFLE_SIZE_KEY, INITIAL_PARTITIONS_KEY)
        ]

    with settings(spark, {SCAN_SIZE_KEY: "1m"}):
        original_conf = get_conf()
        with pytest.raises(ZeroDivisionError), small_tasks(spark, 250_000_000):
            assert get_conf() == [str(1 << 20), str(8 << 20), "1001"]
            raise ZeroDivisionError
        assert get_conf() == original_conf


@pytest.mark.parametrize("report", REPORTS)
def test_report_runs_in_small_tasks(spark, data_root, report):
    def capture_size_and_plan(df):
        return (
            spark.conf.get(SHUFFLE_SIZE_KEY),
            df._jdf.queryExecution().sparkPlan().toString(),
        )

    with patch.object(jobs, "stage", capture_size_and_plan):
        size, plan = report(spark, f"{data_root}/sf0.001")
    assert size == str(8 << 20) and not [
        node for node in UNSCALABLE_PLAN_NODES if node in plan
    ]
