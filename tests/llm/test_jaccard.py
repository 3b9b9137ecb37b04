"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tierwright.llm import jaccard
from tierwright.llm.shingles import build_shingle_sets


def shingles(text, shingle_size=5):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def jaccard_similarity(left, right):
    return Fraction(len(left & right), len(left | right)) if left and right else 0


def expected_groups(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in groups[a] and jaccard_similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(4, 5):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    member_ids = [
        [rows[i][0] for i in members if rows[i][0] is not None] for members in groups
    ]
    return Counter(
        (row[0], len(shingle_set), min(doc_ids, default=None), len(members))
        for row, shingle_set, doc_ids, members in zip(
            rows, shingle_sets, member_ids, groups
        )
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate pairs above and below the threshold, chains, large clusters and boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster in range(25):
        base = generate_text(
            seed * 100 + cluster, rng.choice([3, 8, 9, 12, 20, 60, 150])
        )
        texts += [base, base.upper(), base + " tail", " ".join(base.split()[1:])]
        texts += [
            apply_random_edits(base, rng.randint(1, 4), rng)
            for _ in range(rng.choice([1, 3, 24]))
        ]
    chain_words = generate_text(seed, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    boilerplate = generate_text(seed + 50, 60)
    texts += [
        f"{generate_text(seed * 1000 + n, n % 24)} {boilerplate}" for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def collect_groups(docs, **options):
    result = jaccard.find_near_duplicates(docs, **options)
    return to_multiset(
        result.select("doc_id", "n_shingles", "component_id", "group_size")
    )


@pytest.mark.parametrize(("seed", "boundary"), [(1, None), (2, 12)])
def test_groups_match_brute_force(spark, seed, boundary):
    rows = generate_near_duplicates(seed) + make_edge_case_rows()
    assert collect_groups(documents(spark, rows), boundary=boundary) == expected_groups(
        rows
    )


@pytest.mark.parametrize(
    ("words", "threshold", "boundary"), [(5, 0.8, 0), (5, 0.8, 256), (2, 0.6, None)]
)
def test_scan_and_subset_strategies_find_all_similar_pairs(
    spark, words, threshold, boundary
):
    rows = generate_near_duplicates(3)
    canonical_ids = {shingles(text, words): doc_id for doc_id, text in reversed(rows)}
    expected = {
        (*sorted([canonical_ids[a], canonical_ids[b]]), float(jaccard_similarity(a, b)))
        for a, b in combinations(canonical_ids, 2)
        if jaccard_similarity(a, b) >= Fraction(str(threshold))
    }
    pairs, membership = jaccard.find_similar_pairs(
        documents(spark, rows), words, threshold, boundary
    )
    assert to_multiset(pairs) == Counter(expected)
    assert to_multiset(membership) == Counter(
        (n, canonical_ids[shingles(text, words)]) for n, text in rows
    )


def test_preclustering_merges_related_clusters_and_skips_intra_cluster_pairs(
    spark, folder
):
    rng, threshold = random.Random(4), Fraction(4, 5)
    bases = [generate_text(4, 150), apply_random_edits(generate_text(4, 150), 1, rng)]
    texts = [apply_random_edits(bases[n % 3 == 0], 3, rng) for n in range(1500)] + bases
    _, shingle_sets = build_shingle_sets(
        documents(spark, list(enumerate(texts))), 5, threshold
    )
    labels = jaccard._precluster_hot_lists(shingle_sets, threshold, folder)
    assert list(to_multiset(labels.select("label")).values()) == [len(texts)]
    assert (
        jaccard._generate_candidate_pairs(
            shingle_sets, labels, threshold, None, folder
        ).count()
        == 0
    )


def test_size_boundary_minimizes_total_cost():
    assert (
        jaccard.choose_size_boundary([(2, 1, 2), (5, 8, 9), (6, 30, 10), (256, 1, 5)])
        == 6
    )
    assert jaccard.choose_size_boundary([]) == 0


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped = jaccard.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected_ids = [1, 2, 3, 4, 6, 7, 7, None, None, -8, 2**62]
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(expected_ids)


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_threshold_too_low_for_subset_strategy(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        jaccard.find_near_duplicates(documents(spark, []), threshold=0.5)
