"""Tests for sharding: byte, token and row balance, duplicate co-location and contiguous slots."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    documents,
    group_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings
from tierwright.llm import sharding


def collect_shard_assignments(docs, num_shards):
    rows = sharding.assign_shards(sharding.add_size_metrics(docs), num_shards).collect()
    by_shard = group_rows(rows, lambda row: row.shard)
    assert set(by_shard) <= set(range(num_shards))
    for shard in by_shard.values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
    return rows, by_shard.values()


def relative_range(loads):
    return (max(loads) - min(loads)) / np.mean(loads)


def generate_varied_docs(count):
    """Generate documents of widely varying length, plus 10% duplicates.

    A third of the texts have a low word-to-byte ratio.
    """
    rng = random.Random(1)
    texts = [generate_text(n, 1 + int(rng.lognormvariate(3, 1))) for n in range(count)]
    texts = [
        text.replace(" ", "_") if n % 3 == 0 else text for n, text in enumerate(texts)
    ]
    return list(enumerate(texts + rng.choices(texts[:50], k=count // 10)))


def test_best_fit_matches_item_dimensions_to_remaining_capacity():
    capacity = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9]])
    assert sharding.assign_best_fit_bins(
        np.array([[0, 0.1, 0.4], [0, 0.4, 0.1]]), capacity
    ).tolist() == [1, 0]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    docs = documents(spark, generate_varied_docs(6000))
    rows, shards = collect_shard_assignments(docs, 6)
    assert relative_range([sum(row.size for row in shard) for shard in shards]) < 0.01
    assert relative_range([sum(row.tokens for row in shard) for shard in shards]) < 0.03
    assert relative_range([len(shard) for shard in shards]) < 0.03
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(collect_shard_assignments(docs.repartition(5), 6)[0]) == Counter(
            rows
        )


@pytest.mark.parametrize("text", [generate_text(1, 60), None], ids=["heavy", "null"])
def test_heavily_duplicated_text_does_not_skew_shard_bytes(spark, text):
    rows = generate_varied_docs(2000) + [(-n, text) for n in range(1, 1100)]
    _, shards = collect_shard_assignments(documents(spark, rows), 12)
    assert relative_range([sum(row.size for row in shard) for shard in shards]) < 0.03


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows, _ = collect_shard_assignments(docs.withColumnRenamed("lang", "shard"), 24)
    actual = Counter((row.doc_id, row.text, row.size, row["a.b"]) for row in rows)
    assert actual == Counter(
        (*r, len((r[1] or "").encode()) + 8, "a.b") for r in make_edge_case_rows()
    )


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs = documents(spark, generate_varied_docs(200))
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/shards").select(docs.columns)
    ) == to_multiset(docs)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots)))


def test_empty_input_produces_no_assignments(spark):
    assert collect_shard_assignments(documents(spark, []), 4)[0] == []
