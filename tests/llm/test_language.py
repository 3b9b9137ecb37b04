"""Test language identification on held-out texts in synthetic languages."""

import random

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
from tierwright.llm import language

LANGUAGES = [f"l{number}" for number in range(10)]


def generate_language_text(lang, seed, num_words=80):
    """Generate text from language-specific syllables over a shared alphabet."""
    syllables = [word[:3] for word in generate_text(LANGUAGES.index(lang), 30).split()]
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    quote = generate_language_text("l0", -1, 5)
    rows = [
        (n, f"{generate_language_text(lang, n)} {quote}", lang)
        for lang in LANGUAGES
        for n in range(60)
    ]
    rows += [(1, None, "unlearned"), (2, "no label", None), (3, "123", "l0")]
    return language.fit_language_filters(
        with_conflicting_columns(documents(spark, rows)), sample_per_language=40
    )


def test_identifies_held_out_texts_with_more_than_eight_languages(spark, filters):
    rows = [
        (n, generate_language_text(lang, 100 + n, 6).upper(), lang)
        for lang in LANGUAGES
        for n in range(30)
    ]
    predictions = language.identify_language(documents(spark, rows), filters).collect()
    assert filters.languages == tuple(LANGUAGES)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_language_text('l1', 1, 20_000)} {generate_language_text('l2', 1, 40_000)}"
    (row,) = language.identify_language(
        documents(spark, [(1, text)]), filters
    ).collect()
    assert row.lang_pred == "l2" and 0.55 < row.score < 0.8


def test_scores_correct_for_false_positives_in_saturated_bloom_filter(filters):
    noise = np.random.default_rng(1).random(filters.masks.shape[1]) < 0.95
    masks = (filters.masks[:1] & 1 | noise << 1).astype(np.uint8)
    rates = np.array(
        [filters.false_positive_rates[0], noise.mean() ** language.NUM_HASHES]
    )
    text = pa.array(
        [f"{generate_language_text('l0', 500, 1000)} {generate_text(1, 1000)}".encode()]
    )
    (raw,), (corrected,) = (
        language._score_languages(
            text, language._build_lowercase_table(), masks, fp_rates
        )
        for fp_rates in (rates * 0, rates)
    )
    assert raw.argmax() == 1 and corrected.argmax() == 0


def test_handles_edge_case_rows(spark, filters):
    rows = make_edge_case_rows() + [
        (20, "12 + 3 = 15 ́"),
        (21, generate_language_text("l3", 7)),
        (22, generate_text(2, 50, "ЖФЩ")),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("theirs")
    )
    predictions = language.identify_language(docs, filters).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (LANGUAGES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )

    filtered = language.filter_identified_documents(
        docs.filter("doc_id IN (1, 2, 20, 21, 22)"), filters
    )
    assert filtered.collect() == docs.filter("doc_id = 21").collect()


def test_predicts_undetermined_and_keeps_alphabetic_text_without_labels(spark):
    empty_filters = language.fit_language_filters(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {
        row[-2:] for row in language.identify_language(docs, empty_filters).collect()
    } == {("und", 0)}
    assert [
        row.doc_id
        for row in language.filter_identified_documents(docs, empty_filters).collect()
    ] == [1]


def test_handles_empty_input(spark, filters):
    assert (
        language.filter_identified_documents(documents(spark, []), filters).count() == 0
    )
