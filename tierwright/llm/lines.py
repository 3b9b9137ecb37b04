"""Exact and fuzzy line deduplication by character-level and word-level edit distance.

Two lines within k edits share a deletion variant, obtained by deleting up to k units from each
(Bocek, Hunt and Stiller, 2007). Each line emits the hashes of all its variants, lines are joined
on those hashes, and the edit distance is verified. This runs on both characters and words because
neither subsumes the other: inserting a word edits many characters, and deleting a space edits two
words.

A line of n units has about n ** k variants, so two lossless pruning steps run first. Identical
lines are deduplicated by a 128-bit hash, and a line emits variants only if it shares one of its
k + 1 segments with another line, which holds for any two lines within k edits.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierwright.llm.documents import WORD_PATTERN, nest_columns, row_key, unnest_columns
from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.operators.joins import lookup_join, repartition_for_fanout
from tierwright.sources.scratch import temporary_folder

VARIANTS_PER_BATCH = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15

# A line represented as a sequence of characters or words.
Units = str | list[bytes]


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    max_word_edits: int = 1,
    min_words: int = 10,
) -> DataFrame:
    """Return the document `key` and zero-based `line_no` of every duplicate line.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by line number. A line
    is a duplicate if any earlier line, retained or not, is identical, within `max_edits` character
    insertions, deletions or substitutions, or within `max_word_edits` word edits. A single edit can
    change a short line's meaning, so character edits apply only between lines of at least
    `min_chars`, and word edits between lines of at least `min_words`. Words are delimited by runs
    of ASCII whitespace. Blank lines are never duplicates.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and below min_chars")
    if not 0 <= max_word_edits < min_words:
        raise ValueError("max_word_edits must be at least 0 and below min_words")
    line = F.col("line")
    lines = (
        docs.select(row_key().alias("key"), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(WORD_PATTERN))
        .select(F.struct("key", "line_no").alias("place"), "line")
    )
    line_hash = F.struct(
        *(F.xxhash64(F.lit(seed), line).alias(f"hash{seed}") for seed in (0, 1))
    )
    units = {
        "chars": F.length(line),
        "words": F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0),
    }
    char_segments = _segment_hashes(
        partial(F.substring, line), F.col("chars"), max_edits
    )
    word_segments = _segment_hashes(
        partial(F.slice, "words"), F.size("words"), max_word_edits
    )
    with temporary_folder(docs.sparkSession) as scratch_dir:
        hashed = lines.withColumns(units).select(
            "place",
            line_hash.alias("identity"),
            F.when(F.col("chars") >= min_chars, char_segments).alias("char_segments"),
            F.when(F.size("words") >= min_words, word_segments).alias("word_segments"),
        )
        occurrences = materialize(hashed, scratch_dir)
        candidates = _find_candidate_lines(occurrences, lines, scratch_dir)
        near_duplicates = _find_near_duplicates(
            candidates, max_edits, max_word_edits, scratch_dir
        )

        # Keep the first occurrence of an exact duplicate. Drop all occurrences of a near duplicate.
        dedup_rules = (
            occurrences.groupBy("identity")
            .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .join(
                near_duplicates.withColumn("is_near", F.lit(True)), "identity", "full"
            )
            .select(
                "identity",
                F.when(F.isnull("is_near"), F.col("first")).alias("stays_at"),
            )
        )
        matched = occurrences.join(
            broadcast_if_small(materialize(dedup_rules, scratch_dir)), "identity"
        )
        return materialize(
            matched.filter(~F.col("place").eqNullSafe(F.col("stays_at"))).select(
                "place.*"
            )
        )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    max_word_edits: int = 1,
    min_words: int = 10,
) -> DataFrame:
    """Remove duplicate lines from `text` and record their line numbers in `removed_lines`.

    See `find_duplicate_lines` for the matching rules. All rows are returned: null text stays null,
    and text with every line removed becomes empty. Rows with the same ID and text count as one
    document and get the same result. Different texts with the same ID are ordered by hash.
    """
    removed_lines = (
        find_duplicate_lines(docs, max_edits, min_chars, max_word_edits, min_words)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    joined = nest_columns(docs, key=row_key()).join(
        removed_lines.hint("shuffle_hash"), "key", "left"
    )
    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda i: F.get("lines", i)), "\n"
    )
    return unnest_columns(
        joined,
        {
            "text": F.coalesce(deduped_text, "row.text"),
            "removed_lines": F.coalesce("removed", F.array().cast("array<int>")),
        },
    )


def within_edit_distance(left: Units, right: Units, max_edits: int) -> bool:
    """Check if the Levenshtein distance is at most `max_edits`, in time linear in the length."""
    prefix_len = len(commonprefix([left, right])) if left != right else len(left)
    left, right = left[prefix_len:], right[prefix_len:]
    if not left or not right:
        return len(left) + len(right) <= max_edits
    steps = (1, 1), (1, 0), (0, 1)
    return max_edits > 0 and any(
        within_edit_distance(left[i:], right[j:], max_edits - 1) for i, j in steps
    )


def _split_units(line: pa.Scalar, by_word: bool) -> Units:
    return line.as_py().split() if by_word else line.as_py().decode(errors="replace")


def _segment_hashes(
    slice_fn: Callable[..., Column], num_units: Column, max_edits: int
) -> Column:
    """Hash a line's segments and any slices that could match a segment of a slightly longer line.

    The line has `num_units` units, and `slice_fn` slices it given a one-based start and a length.
    For some i, the longer line's i-th segment is unchanged, with at most i edits before it and at
    most `max_edits - i` after. This bounds how far it can shift (Li, Deng, Wang and Feng, 2011).
    """
    num_segments, hashes = max_edits + 1, []
    for length_diff, index in product(range(num_segments), repeat=2):
        length, edits_after = num_units + length_diff, max_edits - index
        start, end = (
            F.floor(length * float(i) / num_segments).cast("int")
            for i in (index, index + 1)
        )
        for shift in range(
            max(-index, -length_diff - edits_after),
            min(index, edits_after - length_diff) + 1,
        ):
            segment = slice_fn(F.greatest(start + shift, F.lit(0)) + 1, end - start)
            hashes.append(F.xxhash64(length, F.lit(index), segment))
    return F.array(*hashes)


def _filter_shared_keys(
    df: DataFrame, key: str, id_col: Column, scratch_dir: str
) -> DataFrame:
    """Keep rows whose `key` occurs with more than one distinct value of `id_col`."""
    key_flags = df.groupBy(key).agg((F.min(id_col) != F.max(id_col)).alias("several"))
    shared_keys = materialize(key_flags.filter("several").select(key), scratch_dir)
    return df.join(broadcast_if_small(shared_keys), key, "left_semi")


def _find_candidate_lines(
    occurrences: DataFrame, lines: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return distinct lines that share a segment, with `identity`, first `place` and `line_id`.

    `by_word` indicates the segment's unit. A line that shares both character and word segments
    gets two rows with separate IDs.
    """

    def find_segment_matches(column: str, by_word: bool) -> DataFrame:
        segments = occurrences.select(
            "identity", "place", F.explode(column).alias("segment")
        )
        return (
            _filter_shared_keys(
                segments, "segment", F.col("identity.hash0"), scratch_dir
            )
            .groupBy("identity")
            .agg(F.min("place").alias("place"), F.lit(by_word).alias("by_word"))
        )

    matches = find_segment_matches("char_segments", False).union(
        find_segment_matches("word_segments", True)
    )
    matches = materialize(matches, scratch_dir)
    candidates = repartition_for_fanout(
        lines.join(broadcast_if_small(matches), "place"), ["identity"]
    )
    with_ids = candidates.dropDuplicates(["identity", "by_word"]).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    return materialize(with_ids, scratch_dir)


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, max_word_edits: int, scratch_dir: str
) -> DataFrame:
    """Return the `identity` of each candidate within its unit's edit limit of an earlier one.

    Lines that produce the same variant by deleting the same positions differ only at those
    positions. A line that matches any of them through that variant also matches the earliest, so
    only the earliest is compared.
    """
    edit_limits = {False: max_edits, True: max_word_edits}

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            line_ids = batch["line_id"].to_pylist()
            by_word_flags = batch["by_word"].to_pylist()
            for line_id, by_word, line in zip(line_ids, by_word_flags, batch["line"]):
                for hashes in _deletion_variant_hashes(
                    _split_units(line, by_word), edit_limits[by_word]
                ):
                    buffer.append(
                        np.vstack([np.full(hashes.shape[1], line_id), hashes])
                    )
                    if (num_rows := num_rows + hashes.shape[1]) >= VARIANTS_PER_BATCH:
                        yield pa.record_batch(list(np.hstack(buffer)), columns)
                        buffer, num_rows = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), columns)

    @F.arrow_udf("boolean")
    def is_near_duplicate(
        by_word_flags: pa.Array, lines: pa.Array, others: pa.Array
    ) -> pa.Array:
        results = [
            within_edit_distance(
                _split_units(line, by_word),
                _split_units(other, by_word),
                edit_limits[by_word],
            )
            for by_word, line, other in zip(by_word_flags.to_pylist(), lines, others)
        ]
        return pa.array(results, pa.bool_())

    columns = ["line_id", "variant", "deleted"]
    texts = candidates.select("line_id", "by_word", F.col("line").cast("binary"))
    variants = texts.mapInArrow(
        generate_variants, ", ".join(f"{name} long" for name in columns)
    )
    shared = _filter_shared_keys(variants, "variant", F.col("line_id"), scratch_dir)
    shared = materialize(
        shared.join(candidates.select("line_id", "place"), "line_id"), scratch_dir
    )
    earliest = (
        shared.groupBy("variant", "deleted")
        .agg(F.min(F.struct("place", "line_id")).alias("earliest"))
        .select("variant", "earliest")
        .distinct()
    )
    return (
        lookup_join(shared.drop("deleted").distinct(), earliest, "variant")
        .filter(F.col("earliest.place") < F.col("place"))
        .select("line_id", F.col("earliest.line_id").alias("other_id"))
        .distinct()
        .join(candidates, "line_id")
        .join(texts.toDF("other_id", "by_word", "other"), ["other_id", "by_word"])
        .filter(is_near_duplicate("by_word", F.col("line").cast("binary"), "other"))
        .select("identity")
        .distinct()
    )


def _deletion_variant_hashes(line: Units, max_edits: int) -> Iterator[np.ndarray]:
    """Yield two-row arrays: hashes of the line's deletion variants and of the deleted positions.

    Uses a polynomial hash over the units. A unit's exponent drops by d after d deletions, so
    suffix sums give each variant's hash in constant time regardless of line length.
    """
    if isinstance(line, str):
        codes = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    else:
        codes = np.fromiter(map(xxh3_64_intdigest, line), np.uint64, len(line))
    powers = np.cumprod(np.full(len(line), _HASH_BASE, np.uint64))
    suffix_sums = np.append(np.cumsum((codes * powers)[::-1])[::-1], np.uint64(0))
    shifted = [
        suffix_sums * np.uint64(pow(_HASH_BASE, -d, 2**64))
        for d in range(max_edits + 1)
    ]
    # deltas[d][:, i] is what deleting position i adds to both hashes, after d earlier deletions.
    deltas = [
        np.stack([curr[1:] - prev[:-1], powers])
        for prev, curr in zip(shifted, shifted[1:])
    ]
    initial_hashes = np.array([[suffix_sums[0]], [0]], np.uint64)
    yield initial_hashes.view(np.int64)
    for num_deleted in range(max_edits):
        for positions in combinations(range(len(line) - 1), num_deleted):
            hashes = sum(
                (deltas[d][:, [i]] for d, i in enumerate(positions)), initial_hashes
            )
            yield (
                hashes + deltas[num_deleted][:, max(positions, default=-1) + 1 :]
            ).view(np.int64)
