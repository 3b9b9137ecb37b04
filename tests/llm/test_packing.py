"""Tests for sequence packing: the solver, layout planning, token IDs and document round trips."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    group_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table
from tierwright.llm import layout, packing
from tierwright.llm.tokens import Encoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "word",
    "'s",
    "'",
    "1",
    ".",
    "é",
    "日",
    "\U0001f600",
]
FRAGMENTS += [
    " ",
    "\u0085",
    " ",
    "　",
    "\x00",
    "\x1f",
    "\v",
    "\r",
    ",",
    "<|endoftext|>",
]


def read_tokenizer_file(name=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(read_tokenizer_file(request.param))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(["skipped", *texts]).cast(pa.binary())[1:])
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_trailing_whitespace_is_tokenized_independently_of_next_text(encoder):
    texts = ["word\n\n", "", "word"]
    actual = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_nnls_solution_satisfies_kkt_conditions():
    histogram = np.concatenate(
        [[0], np.random.default_rng(1).integers(1, 9000, 48)]
    ).astype(float)
    combinations = layout._exact_fit_combinations(histogram)
    matrix = np.array([np.bincount(row, minlength=49)[1:] for row in combinations]).T
    solution = layout.non_negative_least_squares(combinations, histogram)
    negative_gradient = matrix.T @ (histogram[1:] - matrix @ solution)
    assert solution.min() >= 0 and negative_gradient.max() < 0.5
    assert np.allclose(negative_gradient[solution > 0], 0, atol=1e-4)


def test_layout_finds_exact_fits_missed_by_greedy_packing():
    histogram = np.bincount([5, 3, 2, 4, 4, 2] * 1000, minlength=11)
    runs = layout.plan_layout(histogram, min_fill=0)
    assert (
        max(run.base + (run.count - 1) * run.stride + run.length for run in runs)
        == 20_000
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=24), st.sampled_from([0, 0.9, 1])
)
def test_layout_places_all_chunks_without_gaps_or_overlaps(counts, min_fill):
    histogram, positions = np.array([0, *counts]), []
    runs = layout.plan_layout(histogram, min_fill)
    for length, count in enumerate(histogram):
        group = [
            (run, i) for run in runs if run.length == length for i in range(run.count)
        ]
        assert [run.first_rank + i for run, i in group] == list(range(count))
        positions += [
            run.base + i * run.stride + n for run, i in group for n in range(length)
        ]
    sequences = group_rows(sorted(positions), lambda position: position // len(counts))
    assert list(sequences) == list(range(len(sequences)))
    for seq_id, group in sequences.items():
        assert group == list(
            range(seq_id * len(counts), seq_id * len(counts) + len(group))
        )
        assert len(group) >= min_fill * len(counts) or seq_id == len(sequences) - 1


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 30), min_size=12, max_size=12), min_size=1, max_size=4
    )
)
def test_phases_are_ordered_and_use_separate_sequences(counts):
    histograms, tokens = np.array([[0, *phase_counts] for phase_counts in counts]), []
    placed_counts = np.zeros_like(histograms)
    for run in layout.plan_layout(histograms, 0.9):
        assert run.first_rank == placed_counts[run.phase, run.length]
        placed_counts[run.phase, run.length] += run.count
        starts = range(run.base, run.base + run.count * run.stride, run.stride)
        tokens += [
            (start + n, run.phase) for start in starts for n in range(run.length)
        ]
    assert (placed_counts == histograms).all()
    assert [phase for _, phase in sorted(tokens)] == sorted(
        phase for _, phase in tokens
    )
    sequences = group_rows(sorted(tokens), lambda token: token[0] // 12)
    assert list(sequences) == list(range(len(sequences)))
    for seq_id, sequence in sequences.items():
        assert sequence == [
            (seq_id * 12 + n, sequence[0][1]) for n in range(len(sequence))
        ]
    assert sum(len(sequence) < 0.9 * 12 for sequence in sequences.values()) <= len(
        counts
    )


def test_out_of_range_positions_are_clamped_and_null_maps_to_last_phase(spark):
    expected_phases = {
        -3.0: 0,
        0.0: 0,
        0.3: 1,
        1.0: 3,
        float("inf"): 3,
        float("nan"): 3,
        None: 3,
    }
    rows = [(n, "text", position) for n, position in enumerate(expected_phases)]
    docs = table(spark, rows, "doc_id long, text string, position double")
    chunks = (
        packing.pack_documents(docs, window=8, phases=4).orderBy("doc_id").collect()
    )
    assert [chunk.phase for chunk in chunks] == list(expected_phases.values())
    assert [chunk.sequence_id for chunk in chunks] == [0, 0, 1, 2, 2, 2, 2]


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, n % 70)) for n in range(400)
    ]
    chunks = packing.pack_documents(
        with_conflicting_columns(documents(spark, rows)), window=128
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_padded_sequences(chunks, 128, 7).collect()
    }
    reconstructed = []
    for doc_chunks in group_rows(
        chunks.orderBy("start").collect(), lambda chunk: chunk.row_id
    ).values():
        ids = []
        for chunk in doc_chunks:
            assert chunk.start == len(ids)
            sequence = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
            ids += sequence[chunk.offset : chunk.offset + chunk.length].tolist()
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(ids)}
        reconstructed.append((doc_chunks[0].doc_id, ids))

    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)
    assert sum(len(ids) for _, ids in expected) > 0.99 * 128 * len(sequences)
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist()
        assert padding == [7] * (128 - sum(row.lengths))


def test_empty_input_produces_no_sequences(spark):
    assert (
        packing.build_padded_sequences(
            packing.pack_documents(documents(spark, []))
        ).count()
        == 0
    )
