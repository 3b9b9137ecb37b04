"""Test fingerprint features against a brute-force reference, and similarity on known edits."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table
from tierwright.llm import fingerprints
from tierwright.llm.fingerprints import MIN_POPULARITY, WINDOW


@pytest.fixture(scope="module")
def rarity(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, 300)) for n in range(30)]
    return fingerprints.fit_rarity_ranks(
        with_conflicting_columns(documents(spark, rows))
    )


def entropy(window):
    bits = -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values())
    return bits / math.log2(WINDOW) * fingerprints.ENTROPY_LEVELS


def likenesses(spark, rarity, pairs):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = (fingerprints.fingerprint(F.col(name), rarity) for name in "ab")
    direct_score = fingerprints.compare_texts([F.col("a"), F.col("b")], rarity)[
        "likenesses"
    ][1]
    digests = pairs_df.select(
        "n", a.alias("a"), b.alias("b"), direct_score.alias("at_once")
    )
    symmetric_scores = [
        fingerprints.likeness(F.col(x), F.col(y)) for x, y in ("ab", "ba")
    ]
    result = sorted(digests.select("n", *symmetric_scores, "at_once").collect())
    assert all(row[1] == row[2] == row[3] for row in result)
    return [row[1] for row in result]


@pytest.mark.parametrize("block", [100, fingerprints.BLOCK_WINDOWS])
def test_features_match_brute_force(rarity, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_WINDOWS", block)
    texts = [
        generate_text(1, 200),
        "",
        "short",
        "a" * 300,
        "ab" * 90 + generate_text(2, 40),
        "é" * 33,
    ]
    data, offsets = fingerprints._pad_and_concatenate(
        pa.array([text.encode() for text in texts])
    )
    levels = fingerprints._entropy_levels(data, offsets)
    expected = []
    for start, end in zip(offsets, offsets[1:] - WINDOW + 1):
        exact_levels = [entropy(data[pos : pos + WINDOW]) for pos in range(start, end)]
        assert np.allclose(levels[start:end], exact_levels, atol=1.01)
        spans = [
            range(max(pos, start), min(pos + WINDOW, end))
            for pos in range(start - 63, end)
        ]
        popularity = Counter(
            min(span, key=lambda pos: rarity[levels[pos]]) for span in spans
        )
        expected += sorted(
            pos for pos, count in popularity.items() if count >= MIN_POPULARITY
        )
    assert fingerprints._select_popular_windows(levels, rarity).tolist() == expected


def test_common_entropies_rank_last(rarity):
    typical_level = round(entropy(generate_text(99, 50).encode()[:WINDOW]))
    assert (
        sorted(rarity) == list(range(len(rarity)))
        and rarity[typical_level] > 850 > rarity[100]
    )


@pytest.mark.parametrize("words", [400, 30_000])
def test_similarity_approximates_text_overlap(spark, rarity, words):
    text = generate_text(101, words)
    other = generate_text(102, words)
    split_points = [round(len(text) * overlap) for overlap in (0, 0.5, 0.8, 1)]
    pairs = [(text, text[:pos] + other[pos:]) for pos in split_points]
    shifted = other[: len(text) // 10] + text[: -len(text) // 10]
    scores = likenesses(spark, rarity, [*pairs, (text, shifted)])
    assert scores == pytest.approx([0, 0.5, 0.8, 1, 0.9], abs=0.13)


def test_null_empty_and_single_char_texts_match_only_equal_texts(spark, rarity):
    pairs = [
        (None, ""),
        ("x", "x"),
        ("x", "y"),
        ("", "x"),
        (None, generate_text(1, 30_000)),
    ]
    assert likenesses(spark, rarity, pairs) == [1, 1, 0, 0, 0]


@pytest.mark.parametrize("length", [4, 12, 40, 100, 127, 250, 511])
def test_short_text_is_partially_similar_after_replacing_half(spark, rarity, length):
    # The texts and their edits are synthetic.
    text = generate_text(101, 200)[:length]
    other = generate_text(102, 200).upper()[:length]
    half = length // 2
    pairs = [
        (text, text[:half] + other[half:]),
        (text, other[:half] + text[half:]),
        (text, other),
    ]
    *edited, unrelated = likenesses(spark, rarity, pairs)
    assert (
        edited == pytest.approx([half / (length + 7)] * 2, abs=0.1) and unrelated < 0.05
    )


def test_similarity_stays_high_across_short_text_threshold(spark, rarity):
    text = generate_text(101, 200)
    assert likenesses(spark, rarity, [(text[:511], text[:512])])[0] > 0.85


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    digest = fingerprints.fingerprint(
        F.col("text"), fingerprints.fit_rarity_ranks(docs)
    )
    assert docs.select(digest).collect() == []
