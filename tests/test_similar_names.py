"""Tests that blocks of a few hundred names are compared directly without missing any matches."""

from pyspark.sql import functions as F

from tests.support import to_multiset, table
from tierwright.operators.similarity import candidate_pairs, find_similar_pairs


def test_small_block_skips_signatures(spark):
    texts_df = spark.range(200).selectExpr(
        "0 AS block", "left(md5(string(id)), 12) AS text"
    )
    pairs_df = candidate_pairs(texts_df, ["block"])
    assert list(to_multiset(pairs_df.select("signature").distinct())) == [(0,)]


def test_character_set_filter_has_no_false_negatives(spark):
    letters = "ab!é語😀 "
    words = [
        "",
        *letters,
        *(a + b + c for a in letters for b in letters for c in letters),
    ]
    texts_df = table(spark, [(0, word) for word in words], "block int, text string")
    all_pairs_df = texts_df.toDF("block", "text_a").join(
        texts_df.toDF("block", "text_b"), "block"
    )
    expected_df = all_pairs_df.withColumn(
        "distance", F.levenshtein("text_a", "text_b")
    ).filter("distance <= 2 AND (length(text_a), text_a) < (length(text_b), text_b)")
    assert to_multiset(find_similar_pairs(texts_df, ["block"], "text")) == to_multiset(
        expected_df
    )
