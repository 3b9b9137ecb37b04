"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced: each slot holds
one bit per language, so the AND of an n-gram's slots is a bitmask of the languages that contain it.
Counting those bits over a text gives each language's hit count. Fuller filters produce more false
positives, so the expected number is subtracted before the languages are compared.

Texts are lower-cased, and any character other than a letter or combining mark counts as a space.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.llm.batches import (
    chunks,
    lengths_to_offsets,
    release_memory,
    with_memory_release,
)
from tierwright.llm.documents import nest_columns, unnest_columns, text_or_empty
from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.sources.scratch import temporary_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 512
NGRAM_LENGTHS = (2, 4)
SLOT_BITS = 19
NUM_HASHES = 2
# Exclude an n-gram from a language if another uses it more than this many times as often.
# Otherwise, quotations and boilerplate would leak the most common language into every filter.
MAX_FREQUENCY_RATIO = 8
BLOCK_CHARACTERS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFTS = [64 - SLOT_BITS * (probe + 1) for probe in range(NUM_HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted language model. Bit `i % 8` of `masks[i // 8, slot]` belongs to `languages[i]`.

    Languages are ordered by descending labelled document count, then by name.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled_docs: DataFrame,
    sample_per_language: int = 20_000,
    ngrams_per_language: int = 100_000,
) -> LanguageFilters:
    """Fit the filters on `text` and `lang`, ignoring rows where either is null.

    Languages with more than `sample_per_language` documents are downsampled to about that many
    by text hash. Each filter includes only n-grams with a relative frequency of at least
    `1 / ngrams_per_language`, so it never holds more than `ngrams_per_language` entries.
    """
    spark = labelled_docs.sparkSession
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    doc_counts = labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(doc_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    filter_words = np.zeros((len(doc_counts), 1 << SLOT_BITS - 6), "<i8")
    if doc_counts:
        language_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        sample_bucket = F.pmod(
            F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), language_index)
        )
        sample = labelled_docs.filter(sample_bucket < sample_per_language).select(
            language_index.alias("language"), F.col("text").cast("binary")
        )
        with temporary_folder(spark) as scratch_dir:
            table = _build_bloom_filter_words(
                _select_typical_ngrams(sample, ngrams_per_language, scratch_dir)
            ).toArrow()
        filter_words[table["language"].to_numpy(), table["word"].to_numpy()] = table[
            "bits"
        ].to_numpy()

    masks = np.zeros((-(-len(doc_counts) // 8), 1 << SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(doc_counts))
    for index, packed_filter in enumerate(filter_words):
        bits = np.unpackbits(packed_filter.view(np.uint8), bitorder="little")
        masks[index // 8] |= bits << index % 8
        false_positive_rates[index] = bits.mean() ** NUM_HASHES
    return LanguageFilters(tuple(doc_counts), masks, false_positive_rates)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's n-gram hit rate corrected for false positives.

    Reads only `text` and requires no shuffle. Ties go to the language listed first in the model.
    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages.
    """
    # At most MAX_LANGUAGES filters of 64 kB each.
    model = docs.sparkSession.sparkContext.broadcast(
        (_build_lowercase_table(), filters.masks, filters.false_positive_rates)
    )

    @F.arrow_udf("language int, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [_score_languages(texts[rows], *model.value) for rows in chunks(texts)]
        )
        columns = [scores.argmax(1).astype(np.int32), scores.max(1)]
        release_memory()
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    prediction = predict_language.asNondeterministic()(F.col("text").cast("binary"))
    nested = nest_columns(
        docs, best=prediction, has_letter=F.col("text").rlike(r"\p{L}")
    )
    language_name = F.get(F.lit(list(filters.languages)), F.col("best.language"))
    return unnest_columns(
        nested,
        {
            "lang_pred": F.when(F.col("has_letter"), language_name).otherwise(
                UNDETERMINED
            ),
            "score": F.when(F.col("has_letter"), F.col("best.score")).otherwise(0.0),
        },
    )


def filter_identified_documents(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep documents written in one of the model's languages, preserving the input columns.

    If the model has no languages, only texts without letters are rejected. Otherwise, texts are
    scored eagerly in small batches, and only the digests of rejected texts are materialized. The
    documents are shuffled only if there are too many digests to broadcast.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(docs.select("text"), filters)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    rejected_digests = materialize(
        predictions.filter(~is_identified).select(digest.alias("digest")).distinct()
    )
    nested = nest_columns(docs, digest=digest)
    return unnest_columns(
        nested.join(broadcast_if_small(rejected_digests), "digest", "left_anti")
    )


def _select_typical_ngrams(
    sample: DataFrame, ngrams_per_language: int, scratch_dir: str
) -> DataFrame:
    lowercase_table = sample.sparkSession.sparkContext.broadcast(
        _build_lowercase_table()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for rows in chunks(texts):
                    blocks = [
                        ngrams
                        for _, ngrams in _hash_ngrams(
                            texts[rows], lowercase_table.value
                        )
                    ]
                    ngrams, counts = np.unique(
                        np.concatenate(blocks), return_counts=True
                    )
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "gram", "n"])

    schema = "language int, gram long, n long"
    partial_counts = sample.mapInArrow(
        with_memory_release(count_ngrams), schema
    ).filter("gram != 0")
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n")),
        scratch_dir,
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequencies = (
        counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.col("n") / F.col("total"))
        .filter(F.col("share") * ngrams_per_language >= 1)
    )
    max_frequencies = frequencies.groupBy("gram").agg(F.max("share").alias("highest"))
    return frequencies.join(max_frequencies, "gram").filter(
        F.col("share") * MAX_FREQUENCY_RATIO >= F.col("highest")
    )


def _build_bloom_filter_words(ngrams: DataFrame) -> DataFrame:
    """Return the nonzero 64-bit words of each language's Bloom filter."""
    slots = [
        F.shiftrightunsigned("gram", shift) % (1 << SLOT_BITS) for shift in _HASH_SHIFTS
    ]
    return (
        ngrams.select(
            "language", F.explode(F.array(*slots).cast("array<int>")).alias("slot")
        )
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is not a letter or combining mark."""
    return np.array(
        [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LM"
                else 0
            )
            for character in map(chr, range(sys.maxunicode + 1))
        ],
        np.uint32,
    )


def _hash_ngrams(
    texts: pa.Array, lowercase_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams in blocks. All-space n-grams hash to 0."""
    margin = max(NGRAM_LENGTHS) - 1
    padded = [
        " " * margin + (text or b"").decode(errors="replace")
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    joined = "".join([*padded, " " * margin])
    for start in range(0, offsets[-1], BLOCK_CHARACTERS):
        block = joined[start : start + BLOCK_CHARACTERS + margin].encode("utf-32-le")
        code_points = lowercase_table.take(np.frombuffer(block, "<u4")).astype(
            np.uint64
        )
        num_ngrams = len(code_points) - margin
        row_indices = np.repeat(
            np.arange(len(padded)), np.diff(offsets.clip(start, start + num_ngrams))
        )
        hashes = np.zeros(num_ngrams, np.uint64)
        for length in range(1, margin + 2):
            hashes = (
                hashes ^ code_points[length - 1 :][:num_ngrams]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                yield row_indices, hashes


def _score_languages(
    texts: pa.Array,
    lowercase_table: np.ndarray,
    masks: np.ndarray,
    false_positive_rates: np.ndarray,
) -> np.ndarray:
    """Return the n-gram hit rate for each text and language, corrected for false positives."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    hits = np.zeros((len(texts), len(masks), 8))
    totals = np.zeros(len(texts))
    for row_indices, hashes in _hash_ngrams(texts, lowercase_table):
        row_slice = slice(row_indices[0], row_indices[-1] + 1)
        bin_offsets = (row_indices - row_slice.start) * 512 + (hashes != 0) * 256
        slots = [
            hashes.view(np.int64) >> shift & (1 << SLOT_BITS) - 1
            for shift in _HASH_SHIFTS
        ]
        for plane, plane_masks in enumerate(masks):
            hit_masks = np.bitwise_and.reduce(
                [plane_masks.take(slot) for slot in slots]
            )
            # Build a histogram of each text's masks so that only 256 values need unpacking into bits.
            histogram = np.bincount(
                bin_offsets + hit_masks,
                minlength=(row_slice.stop - row_slice.start) * 512,
            )
            histogram = histogram.reshape(-1, 2, 256)[:, 1]
            hits[row_slice, plane] += histogram @ byte_to_bits
        totals[row_slice] += histogram.sum(1)
    hits = hits.reshape(len(texts), -1)[:, : len(false_positive_rates)]
    hit_rates = hits / np.maximum(totals, 1)[:, None]
    return ((hit_rates - false_positive_rates) / (1 - false_positive_rates)).clip(0, 1)
