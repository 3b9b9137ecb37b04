"""Tests for limiting executor off-heap memory usage. All texts are synthetic."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    PYTHON_NODES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, get_final_plan, settings, table
from tierwright.llm import batches, jaccard, language, packing
from tierwright.llm.shingles import build_shingle_sets
from tierwright.llm.shuffles import materialize


def test_long_texts_use_small_arrow_batches_without_truncation(spark):
    def measure_batch_sizes(input_batches):
        for batch in input_batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts = spark.range(120, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = [
        row.size
        for row in materialize(
            texts.mapInArrow(measure_batch_sizes, "size long")
        ).collect()
    ]
    assert sum(sizes) == 12_000_000
    assert max(sizes) < 3_000_000


@pytest.mark.parametrize("large", [False, True])
def test_language_filter_adds_no_python_nodes_to_caller_plan(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    known = generate_text(1, 200, "abcd")
    unknown = generate_text(2, 200, "wxyz")
    filters = language.fit_language_filters(documents(spark, [(1, known, "first")]))
    valid_rows = [(1, known), (1, known), (None, known)]
    invalid_rows = [
        (1, unknown),
        (1, unknown),
        (None, unknown),
        (2, None),
        (3, ""),
        (4, "42"),
    ]
    filtered_df = language.filter_identified_documents(
        documents(spark, valid_rows + invalid_rows), filters
    )
    assert to_multiset(filtered_df.select("doc_id", "text")) == Counter(valid_rows)
    plan = get_final_plan(filtered_df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_similarity_join_reads_flattened_signatures(spark, folder):
    text = generate_text(1, 60)
    threshold = Fraction(4, 5)
    _, shingle_sets = build_shingle_sets(
        documents(spark, [(1, text), (2, f"{text} tail")]), 5, threshold
    )
    labels = table(spark, [], "set_id long, label long")
    candidates = jaccard._generate_candidate_pairs(
        shingle_sets, labels, threshold, None, folder
    )
    assert candidates.count() == 1
    assert "posexplode" not in get_final_plan(candidates)


def test_coalesce_batches_preserves_row_order_and_limits_batches_of_empty_texts():
    input_batches = [
        pa.record_batch({"n": [n] * 4, "text": [""] * 4}) for n in range(5)
    ]
    tables = list(batches.coalesce_batches(iter(input_batches), 8 * batches.ROW_BYTES))
    assert [len(arrow_table) for arrow_table in tables] == [8, 8, 4]
    assert pa.concat_tables(tables) == pa.Table.from_batches(input_batches)
    assert not list(batches.coalesce_batches(iter([]), 1))


def test_packing_is_independent_of_batch_size(spark, monkeypatch):
    docs = materialize(documents(spark, make_edge_case_rows()).coalesce(1))
    expected = to_multiset(packing.pack_documents(docs))
    monkeypatch.setattr(packing, "ENCODING_BYTES", 5 * batches.ROW_BYTES)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert to_multiset(packing.pack_documents(docs)) == expected
