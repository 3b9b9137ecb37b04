"""Test the built-in jobs and the corpus pipeline on the sample data."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    group_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table
from tierwright.definitions import get_definition
from tierwright.llm import jobs
from tierwright.llm.shuffles import materialize


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def by_id(spark, sample):
    return {row.doc_id: row for row in jobs.read_table(spark, sample).collect()}


@pytest.mark.parametrize(
    "job", ["exact_copy_groups", "archive_pages", "near_copy_groups"]
)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = conn.sql(get_definition(job)).to_arrow_table()
    assert_same_table(getattr(jobs, job)(spark, sample).toArrow(), expected)


def test_predicts_languages_of_held_out_documents(spark, sample, by_id):
    held_out = jobs.predict_languages(spark, sample).filter("held_out").collect()
    assert {r.doc_id for r in held_out} == {
        n for n in by_id if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(
        row.lang_pred == by_id[row.doc_id].lang for row in held_out
    ) > 0.98 * len(held_out)


def test_shards_are_balanced_and_include_checksums(spark, sample, by_id):
    rows = jobs.shard_documents(spark, sample).collect()
    checksums = {doc_id: zlib.crc32(row.text.encode()) for doc_id, row in by_id.items()}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    shard_sizes = [
        sum(row.size for row in group)
        for group in group_rows(rows, lambda row: row.shard).values()
    ]
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.03 * min(shard_sizes)


def test_curriculum_mix_returns_one_row_per_document(spark, sample, by_id):
    rows = jobs.curriculum_mix(spark, sample).collect()
    sizes = {doc_id: len(row.text.encode().split()) for doc_id, row in by_id.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.01
    )


def stage_results(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == results[0][0]
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, ""))
        results.append((input_columns, docs.collect()))
    return [rows for _, rows in results]


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, by_id):
    clean = [
        tuple(row)[:4]
        for row in by_id.values()
        if row.doc_id < 60 and len(row.text) > 1500
    ]
    text, *labels = clean[0][1:]
    injected = [(900, "12 34"), (901, text.replace("\n", "")), (902, f"{text} end")]
    edge_cases = [
        (doc_id and doc_id + 1000, doc_text)
        for doc_id, doc_text in make_edge_case_rows()
        if doc_id != 2**62
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + [(*row, *labels) for row in injected] + edge_cases)
    )
    *filtered, mixed, packed = stage_results(spark, docs)

    retained_ids = [{row.doc_id for row in rows} for rows in filtered]
    assert [ids & {900, 901, 902} for ids in retained_ids] == [{901, 902}, {902}, set()]
    assert {row[0] for row in clean} <= retained_ids[0]
    assert len(retained_ids[2] & {row[0] for row in clean}) > 0.9 * len(clean)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert set(doc_counts) <= retained_ids[2] and len(mixed) > len(filtered[2])
    assert Counter(row.doc_id for row in packed if row.start == 0) == doc_counts


def test_packing_preserves_stored_order(spark):
    # Later files are larger, so Spark reads them first.
    docs = with_conflicting_columns(
        documents(spark, [(n, generate_text(n, 5 + n // 4)) for n in range(400)])
    )
    stored = materialize(
        docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    )
    chunks = (
        corpus_pipeline.pack_sequences(spark, stored, "")
        .orderBy("sequence_id")
        .collect()
    )
    assert {(row.doc_id, row.phase) for row in chunks} == {
        (n, n // 40) for n in range(400)
    }
    assert [row.phase for row in chunks] == sorted(row.phase for row in chunks)


def test_packing_uses_single_phase_without_stored_order(spark):
    chunks = corpus_pipeline.pack_sequences(
        spark, documents(spark, [(1, "a"), (2, None)]), ""
    )
    assert sorted(chunks.select("doc_id", "sequence_id").collect()) == [(1, 0), (2, 0)]
    assert (
        corpus_pipeline.pack_sequences(
            spark, materialize(documents(spark, [])), ""
        ).count()
        == 0
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
