"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset
from tierwright.llm import jobs, lines


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force(rows, max_edits, min_chars, max_word_edits=1, min_words=10):
    def is_similar(a, b, max_distance, min_length):
        return min(len(a), len(b)) >= min_length and distance(a, b) <= max_distance

    def is_duplicate(a, b):
        words = a.encode().split(), b.encode().split()
        return (
            a == b
            or is_similar(*words, max_word_edits, min_words)
            or is_similar(a, b, max_edits, min_chars)
        )

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        result.append((doc_id, "\n".join(retained_lines)))
    return Counter(result)


def mutate_line(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_char_level_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    bases = [
        "".join(rng.choices("ab\U0001f600", k=rng.randint(3, 16))) for _ in range(30)
    ]
    bases += ["", "  ", "a" * 12, "ab" * 6]
    rows = [
        (doc_id, "\n".join(mutate_line(rng.choice(bases), rng) for _ in range(5)))
        for doc_id in rng.sample(range(-50, 1000), 70)
    ]
    result = lines.drop_duplicate_lines(documents(spark, rows), max_edits, min_chars=6)
    assert to_multiset(result.select("doc_id", "text")) == brute_force(
        rows, max_edits, 6
    )


@pytest.mark.parametrize("max_word_edits, min_words", [(0, 4), (1, 2), (1, 6), (2, 3)])
def test_word_level_dedup_matches_brute_force(spark, max_word_edits, min_words):
    rng = random.Random(min_words)
    vocabulary = ["a", "bb", "é日本", "x\u00a0y", "dddd"]
    bases = [rng.choices(vocabulary, k=rng.randint(1, 12)) for _ in range(25)] + [
        ["a"] * 8
    ]

    def mutate_words(words):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            new_words = rng.choices(vocabulary, k=rng.randint(0, 1))
            words = words[:pos] + new_words + words[pos + rng.randint(0, 1) :]
        return rng.choice([" ", " ", "\t "]).join(words) + rng.choice(["", "", "\r"])

    rows = [
        (n, "\n".join(mutate_words(rng.choice(bases)) for _ in range(4)))
        for n in range(45)
    ]
    thresholds = 1, 12, max_word_edits, min_words
    result = lines.drop_duplicate_lines(documents(spark, rows), *thresholds)
    assert to_multiset(result.select("doc_id", "text")) == brute_force(
        rows, *thresholds
    )


def test_job_removes_long_lines_within_one_word_edit(spark, tmp_path):
    # The lines and their edits are synthetic.
    a, b, c, d, e = (generate_text(seed, 80).split() for seed in range(5))
    ten_words = generate_text(5, 10).split()
    nine_words = generate_text(6, 9).split()
    duplicates = [
        [*a[:40], "replacement", *a[41:]],
        ["insertion", *b],
        c[:-1],
        [d[0] + d[1], *d[2:]],
        [*ten_words[:-1], "replacement"],
    ]
    retained = [[*e[:-2], "double", "replacement"], [*nine_words[:-1], "replacement"]]
    first_text, second_text, expected_text = (
        "\n".join(map(" ".join, doc))
        for doc in (
            [a, b, c, d, e, ten_words, nine_words],
            duplicates + retained,
            retained,
        )
    )
    documents(spark, [(1, first_text), (2, second_text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(jobs.deduplicated_lines(spark, str(tmp_path)).collect())
    assert result == [(1, first_text, [], 0), (2, expected_text, [0, 1, 2, 3, 4], 5)]


@settings(deadline=None, database=None)
@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert lines.within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )


@settings(deadline=None, database=None)
@given(st.text("ab\x00日", min_size=4, max_size=8), st.integers(0, 3))
def test_emits_one_text_hash_per_deletion_variant(line, max_edits):
    def get_hashes(text, depth):
        return [
            value
            for block in lines._deletion_variant_hashes(text, depth)
            for value in block[0].tolist()
        ]

    variants = [
        "".join(v)
        for n in range(max_edits + 1)
        for v in combinations(line, len(line) - n)
    ]
    assert sorted(get_hashes(line, max_edits)) == sorted(
        get_hashes(variant, 0)[0] for variant in variants
    )


def test_handles_edge_case_rows(spark, as_if_large):
    long_line = generate_text(1, 40_000)
    separator = "=" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_line}\n\n{separator}"),
        (4, f"new\n{long_line[:9000]}X{long_line[9001:]}\n\n{separator}=\n"),
        (5, "same row\nsame row"),
        (5, "same row\nsame row"),
        (6, "one id"),
        (6, "two texts\nnew"),
        (None, "one id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = lines.drop_duplicate_lines(docs)
    assert sorted(result.columns) == sorted([*docs.columns, "removed_lines"])
    assert Counter(
        (r.doc_id, r.text, *r.removed_lines) for r in result.collect()
    ) == Counter(
        [*rows[:3], (4, "new\n\n", 1, 3), (5, "same row", 1), (5, "same row", 1)]
        + [(6, "one id"), (6, "two texts", 1), (None, "", 0)]
    )


def test_handles_empty_input(spark):
    assert lines.drop_duplicate_lines(documents(spark, [])).count() == 0
