"""Test exact deduplication against a brute-force reference that groups by text."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    PYTHON_NODES,
    documents,
    group_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, settings
from tierwright.llm import exact_copies


def brute_force(rows):
    expected = Counter()
    for normalized, group in group_rows(
        rows, lambda row: b"".join((row[1] or "").encode().split())
    ).items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, row in enumerate(group):
            expected[
                row[0],
                group[0][0],
                len(group),
                rank == 0,
                sha256(normalized).hexdigest(),
            ] += 1
    return expected


def make_similar_texts():
    """Combine a few blocks in many orders and lengths, so only pair encoding distinguishes them."""
    rng = random.Random(1)
    blocks = ["ab", "ab", "ab", "ba", "é", "a", " ", "\n", " "]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 7))) for _ in range(3000)]
    return list(enumerate(texts + ["ab" * n for n in range(9)] * 40))


@pytest.mark.parametrize(
    ("rows", "block_bytes"),
    [(make_similar_texts(), 2), (make_edge_case_rows(), 30_000)],
)
def test_groups_match_brute_force(spark, rows, block_bytes):
    result = exact_copies.find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), block_bytes
    )
    assert to_multiset(result.drop("key")) == brute_force(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 100]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = exact_copies.drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        [3, 6, 7, 7, None, -8, 2**62]
    )


def test_dictionary_encoding_balances_skewed_blocks_without_python_udfs(spark):
    text = F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string"))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    blocks = exact_copies._split_into_blocks(docs, 8)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        encoded = exact_copies._dictionary_encode(
            blocks, blocks.filter(exact_copies._is_sampled(F.col("key")))
        )
        result = encoded.withColumn("task", F.spark_partition_id())
        assert not [node for node in PYTHON_NODES if node in get_final_plan(result)]
        assert max(Counter(row.task for row in result.collect()).values()) < 9000 / 6


def test_handles_empty_input(spark):
    assert exact_copies.drop_exact_duplicates(documents(spark, [])).count() == 0
