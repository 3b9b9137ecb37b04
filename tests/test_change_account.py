"""Tests for counting rows added and removed between table snapshots."""

from tests.support import table
from tierwright.plans.checks import TableSnapshot, count_row_changes


def test_change_counts_handle_duplicates_null_positions_and_shared_parts(spark):
    parts = {
        "shared": [(1, 1), (2, 2)],
        "old": [(1, 1), (3, 3), (3, 3), (3, 3), (None, 4)],
        "new": [(3, 3), (4, None), (2, 2)],
    }

    def read_parts(names):
        return table(
            spark, [row for name in names for row in parts[name]], "a int, b int"
        )

    before = TableSnapshot(read_parts, ["shared", "old"])
    after = TableSnapshot(read_parts, ["shared", "new"])
    assert tuple(count_row_changes(before, after).first()) == (7, 4, 2, 5)
