"""Test source mixing: targets against iterative redistribution, ordering against schedules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    PYTHON_NODES,
    documents,
    group_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, settings, table
from tierwright.llm import curriculum
from tierwright.llm.documents import word_count

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def redistribute_budget(sizes, weights, budget, max_repeats):
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        rate = remaining_budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = [
            s for s in uncapped_sources if rate * weights[s] > max_repeats * sizes[s]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_repeats * sizes[source] for source in capped_sources}
    return targets


@pytest.mark.parametrize("budget", [1.5, 3.0])
def test_sampled_sizes_are_within_half_a_document_of_targets(spark, budget):
    rng = random.Random(1)
    counts = {
        "B": 900,
        "a": 20,
        "a1": 400,
        "b": 150,
        "￿": 300,
        "\U0001f600": 5,
        None: 200,
    }
    rows = [
        (source, rng.randrange(200)) for source, n in counts.items() for _ in range(n)
    ]
    docs = table(spark, [(n, *row) for n, row in enumerate(rows)], SIZED_DOCS_SCHEMA)
    schedules = curriculum.assign_schedules_round_robin(docs, [(4, 2), (1,), (0, 4, 0)])
    mix = curriculum.mix_sources(
        docs, schedules, budget, 2, ["doc_id"], keep_unused=True
    )

    sizes = {
        source: sum(size for name, size in rows if name == source) for source in counts
    }
    targets = redistribute_budget(sizes, dict(zip(counts, [3, 1, 2] * 3)), budget, 2)
    for source, source_rows in group_rows(
        mix.collect(), lambda row: row.source
    ).items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        sampled = [row for row in source_rows if row.position is not None]
        assert abs(sum(row.size for row in sampled) - targets[source]) <= 100
        uses = {row.doc_id: row.uses for row in source_rows}
        assert len(uses) == counts[source] and +Counter(uses) == Counter(
            r.doc_id for r in sampled
        )
        assert max(uses.values()) <= min(2, min(uses.values()) + 1)


def test_order_follows_schedules_regardless_of_partitioning(spark):
    weights = {
        "fades": [4, 0],
        "late": [0, 0, 0, 6],
        "level": [1],
        "pauses": [2, 0, 0, 2],
    }
    source = F.get(F.lit(list(weights)), (F.col("id") % 4).cast("int")).alias("source")
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"), source, F.lit(10).alias("size")
    )
    schedules = table(spark, list(weights.items()), SCHEDULES_SCHEMA)
    mix = curriculum.mix_sources(docs, schedules, 0.5, identity=["doc_id"])
    assert not [node for node in PYTHON_NODES if node in get_final_plan(mix)]
    rows = mix.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)

    progress = np.linspace(0, 1, 20_001)
    for name, source_rows in group_rows(rows, lambda row: row.source).items():
        cum_weights = np.interp(
            progress, np.linspace(0, 1, len(weights[name])), weights[name]
        ).cumsum()
        cum_counts = np.searchsorted([row.position for row in source_rows], progress)
        assert np.allclose(
            cum_counts, cum_weights / cum_weights[-1] * len(source_rows), atol=1.5
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun = curriculum.mix_sources(
            docs.repartition(5), schedules, 0.5, identity=["doc_id"]
        )
        assert rerun.collect() == rows


def test_handles_edge_case_rows_and_sources_without_size_or_weight(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (20, "", None, "empty"),
        (21, "a", None, "off"),
        (22, "b", None, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "size", word_count(F.col("text"))
    )
    schedules = table(
        spark, [(None, [1]), ("empty", [1]), ("off", [0, 0])], SCHEDULES_SCHEMA
    )
    mix = curriculum.mix_sources(
        docs.withColumn("position", F.lit("theirs")), schedules, 9, 2
    )
    result = Counter(
        (row.doc_id, row.text) for row in mix.collect() if row.size or row.source
    )
    assert result == Counter(
        [row for row in make_edge_case_rows() if (row[1] or "").strip()] * 2
    )


def test_handles_empty_input(spark):
    docs = table(spark, [], SIZED_DOCS_SCHEMA)
    schedules = curriculum.assign_schedules_round_robin(docs, [(1,)])
    assert curriculum.mix_sources(docs, schedules, identity=["doc_id"]).count() == 0
