"""Retrying quarantined sales must not broadcast any table through the driver."""

from datetime import date
from unittest.mock import patch

from tests.support import get_final_plan, table
from tierwright.feeds import SALES
from tierwright.incremental import orphans
from tierwright.plans import silver


def test_retry_does_not_broadcast(spark, folder):
    raw_df = table(spark, [("O", "X", 1, 20240105, None, None, 5, 1, 5)], SALES.schema)
    products_df = table(spark, [("X",)], "prd_key string")
    quarantine = orphans.OrphanSalesQuarantine(spark, folder)
    quarantine.park(
        "start", silver.sales(raw_df), spark.range(1).toDF("cst_id"), products_df
    )
    with patch.object(orphans, "stage", wraps=orphans.stage) as stage_spy:
        quarantine.retry(date(2024, 2, 1), spark.range(2).toDF("cst_id"), products_df)
    assert "Broadcast" not in get_final_plan(stage_spy.call_args.args[0])
    assert quarantine.released().count() == 1
