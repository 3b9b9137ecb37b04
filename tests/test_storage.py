"""Tests for commits, upserts, the catalog and scratch space."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import IntegerType, StringType

from tests.support import SimulatedCrash, to_multiset, crash_at_commit, table
from tierwright.feeds import build_schema
from tierwright.sources import catalog, files, scratch
from tierwright.sources import journal as journals
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.keyed import KeyedTable

SCHEMA = build_schema(k=IntegerType(), v=StringType())


def test_multi_table_commit_is_atomic(spark, folder):
    journal = Journal(spark, folder)
    old_df = table(spark, [(1, "old")], SCHEMA)
    new_df = table(spark, [(2, "new")], SCHEMA)
    journal.commit("first", TableWrite("log", old_df), TableWrite("state", old_df))
    writes = TableWrite("log", new_df), TableWrite("state", new_df, replace=True)

    with crash_at_commit("second"), pytest.raises(SimulatedCrash):
        journal.commit("second: a.b/c", *writes)
    assert not journal.has("second: a.b/c")
    assert (
        to_multiset(journal.read("log", SCHEMA))
        == to_multiset(journal.read("state", SCHEMA))
        == to_multiset(old_df)
    )

    journal.commit("second: a.b/c", *writes)
    assert journal.has("second: a.b/c")
    assert to_multiset(journal.read("log", SCHEMA)) == to_multiset(
        old_df
    ) + to_multiset(new_df)
    assert to_multiset(journal.read("state", SCHEMA)) == to_multiset(new_df)
    assert [len(journal.unused_paths(name)) for name in ("log", "state")] == [1, 2]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, folder):
    journal = Journal(spark, folder)
    journal.commit("first", TableWrite("t", table(spark, [(1, "a")], SCHEMA)))
    snapshot_df = journal.read("t", SCHEMA)
    journal.commit(
        "doubled", TableWrite("t", snapshot_df.union(snapshot_df), replace=True)
    )
    assert (snapshot_df.count(), journal.read("t", SCHEMA).count()) == (1, 2)


def test_partitioned_write_preserves_nulls_and_empty_strings(spark, folder):
    journal = Journal(spark, folder)
    df = table(spark, [(None, ""), (1, None), (1, " ")], SCHEMA)
    journal.commit("nothing", TableWrite("t", df.limit(0), partition_by="k"))
    journal.commit("rows", TableWrite("t", df, partition_by="k"))
    assert to_multiset(journal.read("t", SCHEMA)) == to_multiset(df)


def test_compaction_preserves_upserts(spark, folder):
    keyed_table = KeyedTable(Journal(spark, folder), "t", SCHEMA, "k", max_parts=3)
    expected = {}
    for step, changed_keys in enumerate(
        [(1, 2, None), (2, 3), (None,), (), (1, 4), (4,)]
    ):
        updates = dict.fromkeys(changed_keys, f"step {step}")
        keyed_table.upsert(str(step), table(spark, list(updates.items()), SCHEMA))
        expected |= updates
        assert to_multiset(keyed_table.read()) == Counter(expected.items())
        assert len(keyed_table.journal.parts("t")) <= 3
    since_compaction_df = keyed_table.history().filter("k = 4").orderBy("commit_id")
    assert [row.v for row in since_compaction_df.collect()] == ["step 4", "step 5"]


def test_repeated_commits_bound_part_count_without_listing_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(journals, "PARTS_PER_TIER", 2)
    monkeypatch.delattr(files, "list_names")
    for step in range(17):
        journal = Journal(spark, folder)
        journal.compact("t", SCHEMA)
        assert len(journal.parts("t")) == step.bit_count()
        journal.commit(
            f"batch {step}", TableWrite("t", table(spark, [(step, "v")], SCHEMA))
        )
    assert [journal.has(f"batch {step}") for step in range(18)] == [True] * 17 + [False]
    assert sorted(row.k for row in journal.read("t", SCHEMA).collect()) == list(
        range(17)
    )


def test_drop_view_is_idempotent(spark):
    catalog.replace_view(spark, "short_lived", "SELECT 1 AS one")
    assert spark.catalog.tableExists("short_lived")
    for _ in range(2):
        catalog.drop_view(spark, "short_lived")
        assert not spark.catalog.tableExists("short_lived")


def test_drop_table_never_deletes_data_files(spark, folder):
    catalog.declare_table(spark, "kept_files", SCHEMA, f"{folder}/it's")
    catalog.insert_rows("kept_files", table(spark, [("a", 1)], "v string, k short"))
    for _ in range(2):
        catalog.drop_table(spark, "kept_files")
    assert not spark.catalog.tableExists("kept_files")
    assert spark.read.parquet(f"{folder}/it's").collect() == [(1, "a")]

    spark.range(1).write.saveAsTable("managed_by_spark")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "managed_by_spark")


def test_temporary_folder_cleanup_preserves_checkpoint_folder(spark):
    with scratch.temporary_folder(spark) as temp_folder:
        assert temp_folder.startswith(scratch.get_checkpoint_folder(spark))
        assert scratch.stage(spark.range(3), temp_folder).count() == 3
    assert not files.exists(spark, temp_folder)
    assert files.exists(spark, scratch.get_checkpoint_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_move_does_not_overwrite(spark, tmp_path: Path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError):
        files.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
