"""Tests that incremental loads of the stable fact process only the required rows, not full tables."""

from tests.support import table, written_plans
from tierwright.feeds import CUSTOMERS
from tierwright.incremental.deliveries import Batch
from tierwright.incremental.newest import LatestVersionTable
from tierwright.plans.silver import CUSTOMER


def test_merge_avoids_joining_stored_versions_and_writes_only_batch_keys(spark, folder):
    def make_customer_batch(count):
        rows = [(n, f"K{n}", None, None, None, None, None) for n in range(count)]
        return Batch(str(count), table(spark, rows, CUSTOMERS.schema))

    versions = LatestVersionTable(spark, folder, CUSTOMER)
    versions.merge(make_customer_batch(2000))
    with written_plans() as plans:
        versions.merge(make_customer_batch(60))
    assert "LeftSemi" not in plans["newest"] and "SortMergeJoin" not in plans["newest"]
    assert (
        versions.table.history(versions.table.journal.parts("newest")[1:]).count() == 60
    )
