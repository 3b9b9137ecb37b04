"""Helpers for building small synthetic test corpora."""

import random
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key group serial repeat name value place draw _slice _group a.b".split()
)
PYTHON_NODES = ("Python", "Pandas", "InArrow", "ExistingRDD")


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    return table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add collision-prone columns and a map column that operators must pass through."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and long texts, null and reused IDs, and duplicates."""
    long_text = generate_text(1, 40_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, long_text),
        (5, long_text + " and one more word"),
        (6, "twice the same row"),
        (6, "twice the same row"),
        (7, "one id, first text"),
        (7, "one id with quite another text"),
        (None, "twice the same row"),
        (None, "no id at all"),
        (None, None),
        (-8, "Ünïcödé 日本語 \U0001f600 \x00 text"),
        (2**62, "x"),
    ]


def group_rows(rows, key) -> dict:
    """Group rows into lists by `key(row)`."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
