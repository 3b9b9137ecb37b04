"""Check distributed operators against brute force on synthetic data with hot keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, table
from tierwright.operators import ordering
from tierwright.operators.components import connected_components
from tierwright.operators.itemsets import frequent_itemsets
from tierwright.operators.joins import anti_join_small_batch
from tierwright.operators.ranking import preview
from tierwright.operators.series import as_of_join, fill_missing_days
from tierwright.operators.similarity import candidate_pairs, find_similar_pairs


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(
    params=[(4096, 8), (16, 1), (4096, 10**9)], ids=["many", "capped", "one"]
)
def slices(request, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SLICES", request.param[0])
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", request.param[1])


def test_row_numbering_matches_global_window(spark, chance, slices):
    ids = [None] * 40 + [5] * 40 + [-(2**63), 2**63 - 1, *range(40)]
    names = [None, "", "a", "B", "é", "Ｚ", "𝒜", *map(str, range(20))]
    rows = [(chance.choice(ids), chance.choice(names)) for _ in range(3000)]
    df = table(spark, rows, "id long, name string")
    expected_df = df.select(F.row_number().over(Window.orderBy("id", "name")), "*")
    assert to_multiset(ordering.numbered(df.repartition(7), "n")) == to_multiset(
        expected_df
    )


def test_duplicate_rows_get_unique_ids_that_are_stable_across_reads(spark):
    df = ordering.told_apart(
        table(spark, [("a",), (None,)] * 50, "v string").repartition(7), "n"
    )
    assert len({row.n for row in df.collect()}) == 100
    assert to_multiset(df.filter("v = 'a'")) + to_multiset(
        df.filter("v IS NULL")
    ) == to_multiset(df)


def test_distributed_window_matches_native_window(spark, chance, slices):
    groups = [None] * 30 + ["hot"] * 30 + [str(n) for n in range(40)]
    keys = {
        (chance.choice(groups), chance.choice([None, *range(900)])) for _ in range(2500)
    }
    rows = [(*key, chance.randint(-9, 9)) for key in sorted(keys, key=repr)]
    df = table(spark, rows, "g string, step int, v int")
    window = Window.partitionBy("g").orderBy("step")
    expected_df = df.select("*", F.sum("v").over(window), F.lead("step").over(window))
    actual_df = ordering.distributed_window(
        df, ["step"], {"total": F.col("v")}, ["g"], next_as="next"
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_connected_components_handles_long_chains_and_hubs(spark, chance):
    nodes = chance.sample(range(10_000), 900)
    edges = list(zip(nodes[:399], nodes[1:400])) + [
        (nodes[400], n) for n in nodes[401:700]
    ]
    edges += [tuple(chance.sample(nodes[700:], 2)) for _ in range(120)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(set)
    ignored_edges = [(-1, -1), (None, nodes[0]), edges[0][::-1]]
    edges_df = table(spark, edges + ignored_edges, "x int, y int")
    for node, component in connected_components(edges_df).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("small_block", [1, 10_000], ids=["signatures", "direct"])
def test_find_similar_pairs_matches_brute_force(spark, chance, small_block):
    alphabet = "abé𝒜 "

    def add_typos(word):
        for _ in range(chance.randint(0, 3)):
            pos = chance.randint(0, len(word))
            word = (
                word[:pos]
                + chance.choice(["", *alphabet])
                + word[pos + chance.randint(0, 1) :]
            )
        return word

    base_words = [
        "".join(chance.choices(alphabet, k=n)) for n in (0, 1, 3, 4, 5, 7, 11, 16, 29)
    ]
    rows = [
        (chance.randint(0, 1), add_typos(word))
        for word in base_words
        for _ in range(60)
    ]
    expected = Counter(
        (left_block, frozenset((left, right)), distance)
        for (left_block, left), (right_block, right) in combinations(set(rows), 2)
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    )
    texts_df = table(spark, [*rows, (None, "a"), (0, None)], "block int, name string")
    actual = find_similar_pairs(texts_df, ["block"], "name", small_block).collect()
    assert Counter((row[0], frozenset(row[1:3]), row[3]) for row in actual) == expected


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, chance):
    def make_guest_name():
        return "guest no " + "".join(
            chance.choices("0123456789é𝒜", k=chance.randint(4, 6))
        )

    names = {make_guest_name() for _ in range(700)}
    expected = Counter(
        (frozenset((left, right)), distance)
        for left, right in combinations(names, 2)
        if (distance := edit_distance(left[9:], right[9:])) <= 2
    )
    texts_df = table(spark, [(0, name) for name in names], "block int, text string")
    actual = find_similar_pairs(texts_df, ["block"], "text").collect()
    assert Counter((frozenset(row[1:3]), row[3]) for row in actual) == expected
    candidates_df = (
        candidate_pairs(texts_df, ["block"]).filter("text_a < text_b").drop("signature")
    )
    assert candidates_df.distinct().count() < len(names) ** 2 / 20


@pytest.mark.parametrize(
    "ordinary_items, min_baskets", [(256, 3), (4, 3), (1, 2), (4, 1)]
)
def test_itemsets_are_exact_with_oversized_baskets(
    spark, chance, ordinary_items, min_baskets
):
    baskets = [chance.sample(range(14), chance.randint(1, 6)) for _ in range(70)]
    baskets += [[20, 21, 22, 23, 24]] * 3 + [[30, 31, 32, 33, 34]] * 2
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 7)
        for subset in combinations(sorted(basket), size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = frequent_itemsets(
        table(spark, basket_items, "basket int, item int"),
        min_baskets,
        ordinary_items=ordinary_items,
    )
    assert sorted((tuple(items), n) for items, n in actual_df.collect()) == sorted(
        (subset, n) for subset, n in support_counts.items() if n >= min_baskets
    )


def test_oversized_basket_adds_support_without_generating_pairs(spark):
    items_df = spark.range(60_000).select(F.col("id").alias("item"))
    pair_id = F.floor(F.col("item") / 2)
    basket_items_df = items_df.withColumn(
        "basket", F.explode(F.array(pair_id * 2, pair_id * 2 + 1, F.lit(-1)))
    )
    actual_df = frequent_itemsets(basket_items_df, min_baskets=3)
    assert to_multiset(
        actual_df.groupBy(F.size("items"), "baskets").count()
    ) == Counter([(2, 3, 30_000)])


def test_as_of_join_matches_latest_change_on_or_before_date(spark, chance):
    def pick_random_date():
        return date(2024, 1, 1) + timedelta(chance.randrange(30))

    costs = {
        (chance.choice("aaab"), pick_random_date()): chance.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    keys = [*"aabc", None]
    rows = [
        (
            chance.choice(keys),
            chance.choice([pick_random_date(), pick_random_date(), None]),
        )
        for _ in range(200)
    ]

    def get_cost_as_of(key, as_of_date):
        start_dates = [
            start
            for k, start in costs
            if k == key and as_of_date and start <= as_of_date
        ]
        return costs[key, max(start_dates)] if start_dates else None

    changes = [(*key_and_date, cost) for key_and_date, cost in costs.items()] + [
        ("a", None, 9)
    ]
    left_df = table(spark, rows, "k string, d date")
    actual_df = as_of_join(
        left_df, table(spark, changes, "k string, d date, c int"), "k", "d"
    )
    assert to_multiset(actual_df) == Counter(
        (*row, get_cost_as_of(*row)) for row in rows
    )


def test_fill_missing_days_stays_within_each_group(spark):
    rows = [
        (None, date(2024, 2, 28), 5),
        (None, date(2024, 3, 1), 7),
        ("a", date(2024, 1, 1), 1),
    ]
    filled_df = fill_missing_days(
        table(spark, rows, "g string, d date, n int"), "d", ["g"]
    )
    assert to_multiset(filled_df) == Counter([*rows, (None, date(2024, 2, 29), 0)])


def test_anti_join_small_batch_is_null_safe(spark):
    incoming_df = table(spark, [(1, None), (None, None), (2, 0)], "a int, b int")
    existing_df = table(spark, [(1, None), (1, None), (2, None)], "a int, b int")
    assert to_multiset(
        anti_join_small_batch(incoming_df, existing_df, ["a", "b"])
    ) == Counter([(None, None), (2, 0)])


def test_preview_does_not_depend_on_partitioning(spark):
    df = table(spark, [(2, "b"), (None, "z"), (2, None), (1, "a")], "a int, b string")
    assert preview(df.repartition(3), 3).collect() == [(None, "z"), (1, "a"), (2, None)]
