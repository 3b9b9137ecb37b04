"""An exact edit-distance self-join that avoids all-pairs comparison in large blocks.

Signatures are generated so that any two strings within two edits share one, and only strings that
share a signature are compared. Each string uses the cheapest scheme that is selective enough:

1. In a small block, the blocking key is the signature. A character bitmask comparison prunes most
   of the pairs.
2. Otherwise the string is split into five segments. Two edits affect at most two of them, so a
   similar string contains the other three at nearly the same offsets. This is the partition filter
   of Pass-Join (Li, Deng, Wang and Feng, 2011) with three unedited segments, so that a common first
   name alone does not form a signature.
3. When very many strings share three segments, as numbered placeholders do, the signatures are the
   deletion neighbourhood for up to two characters (Bocek, Hunt and Stiller, 2007).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.operators.joins import (
    TILE_ROWS,
    lookup_join,
    repartition_for_fanout,
    tiled_join,
)
from tierwright.sources.scratch import stage

MAX_EDITS = 2
SEGMENTS = 5
# For blocks of up to this many varied strings, pairwise comparison is cheaper than signatures.
MAX_SMALL_BLOCK_SIZE = 2048
# Up to this many strings may share three segments, regardless of their length.
SHARED_AFFIX_THRESHOLD = 32

# (first edited segment, second edited segment, length difference, shift of the middle segments)
_Variant = tuple[int, int, int, int]


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    small_block_limit: int = MAX_SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of distinct strings that match on `block_cols` and are at most two edits apart.

    Returns one row per pair, with the blocking columns, `text_a`, `text_b` and their `distance`.
    """
    texts = df.select(*block_cols, F.col(text_col).alias("text")).dropna().distinct()
    is_ordered = F.expr("(length(text_a), text_a) < (length(text_b), text_b)")
    # An edit removes at most one character from a string's character set and adds at most one.
    has_similar_chars = F.expr(
        f"bit_count(characters_a & ~characters_b) <= {MAX_EDITS}"
        f" AND bit_count(characters_b & ~characters_a) <= {MAX_EDITS}"
    )
    distance = F.when(
        has_similar_chars & is_ordered, F.levenshtein("text_a", "text_b", MAX_EDITS)
    )
    return (
        candidate_pairs(texts, block_cols, small_block_limit)
        .select(*block_cols, "text_a", "text_b", distance.alias("distance"))
        .filter(F.col("distance") > 0)
        .distinct()
    )


def candidate_pairs(
    texts: DataFrame,
    block_cols: Sequence[str],
    small_block_limit: int = MAX_SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Generate candidate (`text_a`, `text_b`) pairs, with one row per shared signature.

    `texts` must have distinct rows of `block_cols` and `text`. Every similar pair is included, with
    the shorter string as `text_a` if the lengths differ.
    """
    # Put the signature first: sorting is faster when the leading column has high cardinality.
    join_keys = ["signature", *block_cols]
    is_large = _needs_signatures(small_block_limit).alias("in_large_block")
    block_sizes = texts.groupBy(*block_cols).agg(F.count("*").alias("count"), is_large)
    blocks = block_sizes.filter(F.col("count") > 1).drop("count")
    char_mask = F.when(F.col("in_large_block"), 0).otherwise(_character_bitmask())
    texts = lookup_join(texts, blocks, list(block_cols)).withColumn(
        "characters", char_mask
    )
    texts, columns = repartition_for_fanout(stage(texts), ["text"]), [
        *join_keys,
        "text",
        "characters",
    ]

    edited_segments = list(combinations(range(SEGMENTS), MAX_EDITS))
    unshifted = [(*pair, 0, 0) for pair in edited_segments]
    shifted = [
        (*pair, *shift)
        for pair in edited_segments
        for shift in _alignment_shifts(*pair)
    ]
    shorter, longer = (
        _segment_signatures(texts, variants).select(columns)
        for variants in (unshifted, shifted)
    )

    # Fall back to deletion signatures where they are cheaper than comparing all matching strings.
    deletion_cost = F.greatest(
        F.max(F.length("text")) ** 2 / 2,
        F.lit(min(small_block_limit, SHARED_AFFIX_THRESHOLD)),
    )
    max_frequency = F.when(F.col("signature") == 0, small_block_limit).otherwise(
        deletion_cost
    )
    frequency = F.count("*").alias("sharers")
    key_stats = shorter.groupBy(join_keys).agg(
        frequency, (F.count("*") > max_frequency).alias("is_crowded")
    )
    key_stats = stage(
        key_stats.filter(F.col("is_crowded") | (F.col("sharers") > TILE_ROWS))
    )
    fallback_keys = key_stats.filter("is_crowded")
    if not fallback_keys.isEmpty():
        fallback_texts = (
            longer.join(fallback_keys, join_keys, "left_semi")
            .drop("signature")
            .distinct()
        )
        deletion_signatures = (
            _deletion_signatures(fallback_texts).select(columns).distinct()
        )
        shorter, longer = (
            side.join(fallback_keys, join_keys, "left_anti").unionByName(
                deletion_signatures
            )
            for side in (shorter, longer)
        )
    sides = (
        shorter.toDF(*join_keys, "text_a", "characters_a"),
        longer.toDF(*join_keys, "text_b", "characters_b"),
    )
    hot_keys = key_stats.filter(~F.col("is_crowded")).drop("is_crowded")
    # Force a sort-merge join: size estimates ignore the signature fan-out, risking a huge broadcast.
    if hot_keys.isEmpty():
        return sides[0].hint("merge").join(sides[1], join_keys)
    # Many long strings can share a signature without triggering the fallback, so salt those keys.
    left, right = (
        side.join(hot_keys, join_keys, "left").fillna({"sharers": 1}) for side in sides
    )
    return tiled_join(
        left, right.hint("merge"), join_keys, "sharers", TILE_ROWS // 4
    ).drop("sharers")


def _needs_signatures(small_block_limit: int) -> Column:
    """Check whether a block is large or has many strings per distinct prefix or suffix."""
    text, count = F.col("text"), F.count("*")
    half_length = (F.length(text) / 2).cast("int")
    num_affixes = F.least(
        *(
            F.approx_count_distinct(affix(text, half_length), 0.2)
            for affix in (F.left, F.right)
        )
    )
    return count > F.least(
        F.lit(small_block_limit), num_affixes * SHARED_AFFIX_THRESHOLD
    )


def _character_bitmask() -> Column:
    """Encode the characters of `text` as a 64-bit mask. Different characters may share a bit."""
    set_bit_sql = "(bits, one) -> bits | shiftleft(1L, ascii(one) % 64)"
    return F.expr(f"aggregate(split(text, ''), 0L, {set_bit_sql})")


def _alignment_shifts(first_edited: int, second_edited: int) -> list[tuple[int, int]]:
    """Return the possible (length difference, middle segment shift) pairs for two edited segments."""
    if second_edited == first_edited + 1:
        return [(length_diff, 0) for length_diff in range(MAX_EDITS + 1)]
    deltas = (-1, 0, 1)
    return [
        (first + second, first)
        for first in deltas
        for second in deltas
        if first + second >= 0
    ]


def _segment_signatures(texts: DataFrame, variants: list[_Variant]) -> DataFrame:
    """Generate one `signature` row per variant for strings in large blocks, and one row otherwise."""
    in_large_block = F.col("in_large_block")
    variants_sql = ", ".join(f"struct{variant}" for variant in variants)
    variant_cols = F.inline_outer(
        F.when(in_large_block, F.expr(f"array({variants_sql})"))
    )
    exploded = texts.select(
        "*", variant_cols.alias("spoilt", "also_spoilt", "longer", "shift")
    )
    return exploded.withColumn(
        "signature", F.when(in_large_block, _unedited_segments_hash()).otherwise(0)
    )


def _unedited_segments_hash() -> Column:
    """Hash the substrings before, between and after the shorter string's two edited segments."""
    text, length_diff = F.col("text"), F.col("longer")
    shorter_length = F.length(text) - length_diff

    def offset_of(segment: Column) -> Column:
        return F.floor(shorter_length * segment / SEGMENTS).cast("int")

    first = F.col("spoilt")
    second = F.col("also_spoilt")
    prefix = F.left(text, offset_of(first))
    middle = F.substr(
        text,
        offset_of(first + 1) + F.col("shift") + 1,
        offset_of(second) - offset_of(first + 1),
    )
    suffix = F.substr(text, offset_of(second + 1) + length_diff + 1)
    return F.xxhash64(shorter_length, first, second, prefix, middle, suffix)


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate one `signature` row for each way of deleting up to two characters from a string."""

    def delete_char(text: Column, index: Column) -> Column:
        return F.concat(F.left(text, index), F.substr(text, index + 2))

    # An index past the end deletes nothing.
    end_index = F.length("text")
    remaining_text = delete_char(
        delete_char(F.col("text"), F.col("one")), F.col("other")
    )
    return (
        repartition_for_fanout(texts, ["text"])
        .withColumn("one", F.explode(F.sequence(F.lit(0), end_index)))
        .withColumn("other", F.explode(F.sequence("one", end_index)))
        .withColumn("signature", F.xxhash64(remaining_text))
    )
