"""Build word shingle sets from documents and prune them losslessly for a similarity join.

Shingles are identified by a 64-bit hash and sets by a 128-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tierwright.llm.batches import chunks, lengths_to_offsets, with_memory_release
from tierwright.llm.documents import row_key
from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.operators.joins import lookup_join
from tierwright.sources.scratch import temporary_folder

# The first pass samples shingles at this multiple of the largest unshared fraction a matching set
# can have. Tuning it shifts work between the two passes but cannot change the result.
SCREENING_MARGIN = Fraction(5, 3)


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size shares with any similar set."""
    scaled = size.cast("long") * threshold.numerator + threshold.denominator - 1
    return F.call_function("div", scaled, F.lit(threshold.denominator)).cast("int")


def build_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    staging_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the distinct candidate sets, both materialized in `staging_dir`.

    Each member is an input row with its `key`, a unique `serial`, and its set's `size` and
    `digest`. Each set has a `digest`, `set_id`, `size`, the `shingles` it shares with other
    candidates in ascending frequency, and a `centrality` based on its rarest shingles' frequency.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("key"), F.col("text").cast("binary"))
    with temporary_folder(spark) as scratch_dir:
        sketches = materialize(
            _shingle_texts(texts, shingle_size, SCREENING_MARGIN * (1 - threshold)),
            scratch_dir,
        )
        unique_id = F.monotonically_increasing_id()
        members = materialize(
            sketches.drop("shingles").withColumn("serial", unique_id), staging_dir
        )
        candidate_keys = materialize(
            _find_candidate_sets(sketches, threshold), staging_dir
        )
    with temporary_folder(spark) as scratch_dir:
        candidates = texts.join(broadcast_if_small(candidate_keys), "key", "left_semi")
        deduped = (
            _shingle_texts(candidates, shingle_size, Fraction(1))
            .drop("key")
            .dropDuplicates(["digest"])
        )
        sets = materialize(deduped.withColumn("set_id", unique_id), scratch_dir)
        return members, materialize(
            _sort_shingles_by_frequency(sets, threshold), staging_dir
        )


def _shingle_texts(
    texts: DataFrame, shingle_size: int, sample_fraction: Fraction
) -> DataFrame:
    """Shingle each text, keeping `shingles` in the lowest `sample_fraction` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                sets = [
                    _shingle_set(text, shingle_size)
                    for text in batch["text"][chunk].to_pylist()
                ]
                samples = [hashes[hashes <= max_hash].view(np.int64) for hashes in sets]
                offsets = lengths_to_offsets([len(hashes) for hashes in samples])
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "size": pa.array([len(hashes) for hashes in sets], pa.int32()),
                        "digest": [xxh3_128_digest(hashes) for hashes in sets],
                        "shingles": pa.ListArray.from_arrays(
                            offsets, np.concatenate(samples)
                        ),
                    }
                )

    schema = f"{texts.select('key').schema.toDDL()}, size int, digest binary, shingles array<long>"
    return texts.mapInArrow(with_memory_release(shingle_partition), schema)


def _shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. On bytes, `lower` and `split` are ASCII-only."""
    tokens = (text or b"").lower().split()
    ngrams = zip(*(tokens[start:] for start in range(min(shingle_size, len(tokens)))))
    hashes = np.sort(
        np.fromiter(map(xxh3_64_intdigest, map(b" ".join, ngrams)), np.uint64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _find_candidate_sets(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row `key` per set, excluding sets with too many unshared shingles to match."""
    set_hash = F.xxhash64("digest").alias("owner")
    unshared_counts = (
        sketches.select(set_hash, "shingles")
        .select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    return (
        sketches.filter(size > 0)
        .groupBy("digest", "size")
        .agg(F.min("key").alias("key"))
        .select("key", "size", set_hash)
        .join(unshared_counts, "owner", "left")
        .filter(size - F.coalesce("unshared", F.lit(0)) >= min_overlap(size, threshold))
        .select("key")
    )


def _sort_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    ranked = (
        lookup_join(postings, shared_counts, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
    )
    required_overlap = min_overlap(F.col("size"), threshold)
    prefix_counts = F.slice("ranked.count", 1, F.size("ranked") - required_overlap + 1)
    log_count_sum = F.aggregate(
        prefix_counts, F.lit(0.0), lambda acc, count: acc + F.log(count)
    )
    return (
        ranked.join(sets.drop("shingles"), "set_id")
        .filter(F.size("ranked") >= required_overlap)
        .select(
            "set_id",
            "digest",
            "size",
            F.col("ranked.shingle").alias("shingles"),
            (log_count_sum / (F.col("size") - required_overlap + 1)).alias(
                "centrality"
            ),
        )
    )
