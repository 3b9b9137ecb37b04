"""Similarity digests built from statistically improbable features (after Roussev, 2010).

Every 64-byte window is ranked by how rare its entropy is in the corpus. A window is selected as a
feature if it is the rarest in many of the neighbourhoods that contain it. Selection depends only on
local content, so a passage yields the same features at any offset. Features are inserted into a
chain of small Bloom filters, and similarity measures how many more bits two digests share than
expected by chance. A digest is about 3% of the size of a long text.

Short texts have too few such features to be robust to edits. Their digests include a second chain,
built from all 8-byte windows, for comparison with other short texts. The first chain keeps them
comparable with long texts.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierwright.llm.batches import chunks, lengths_to_offsets

WINDOW = 64
SHORT_TEXT_BYTES = 8 * WINDOW
ENTROPY_LEVELS = 1000
MIN_POPULARITY = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# An overlap counts only if it exceeds the expected random overlap by this many standard deviations.
NOISE_DEVIATIONS = 3
BLOCK_WINDOWS = 1 << 16
_NO_RANK = ENTROPY_LEVELS + 1
_POSITION_BITS = 20
_BIT_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1).sum(
    1, dtype=np.uint8
)


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by frequency, rarest first, across all windows of every `text`.

    Digests are comparable only if built with the same ranks, so store the ranks alongside them.
    """

    def count_entropy_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NO_RANK + 1, np.int64)
        for texts in (
            batch["text"][rows] for batch in batches for rows in chunks(batch["text"])
        ):
            levels = _entropy_levels(*_pad_and_concatenate(texts))
            for start in range(0, len(levels), BLOCK_WINDOWS):
                counts += np.bincount(
                    levels[start : start + BLOCK_WINDOWS], minlength=len(counts)
                )
        yield pa.record_batch(
            {"level": np.arange(_NO_RANK), "windows": counts[:_NO_RANK]}
        )

    corpus = docs.select(F.col("text").cast("binary"))
    partial_counts = corpus.mapInArrow(count_entropy_levels, "level long, windows long")
    window_counts = np.zeros(_NO_RANK, np.int64)
    for level, total in partial_counts.groupBy("level").sum("windows").collect():
        window_counts[level] = total
    return np.argsort(np.argsort(window_counts, kind="stable")).astype(np.uint16)


def fingerprint(text: Column, rarity_ranks: np.ndarray) -> Column:
    """Compute the Base64-encoded digest of the full text. Equal texts have equal digests.

    Null text is treated as empty. Two texts under `SHORT_TEXT_BYTES` are compared using 8-byte
    windows. For any other pair, a shared passage counts only if it spans at least `WINDOW` bytes.
    """

    @F.arrow_udf("string")
    def digest_batch(texts: pa.Array) -> pa.Array:
        digests = (
            digest
            for rows in chunks(texts)
            for digest in _compute_digests(texts[rows], rarity_ranks)
        )
        return pa.array(digests, pa.string())

    return digest_batch(text.cast("binary"))


def likeness(left: Column, right: Column) -> Column:
    """Estimate the fraction of content shared by two digests, from 0 to 1.

    The score is symmetric, 1 for equal digests, and null if either is null.
    """

    @F.arrow_udf("double")
    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [_chain_similarity(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return compare_batch(left, right)


def compare_texts(texts: Sequence[Column], rarity_ranks: np.ndarray) -> Column:
    """Return each text column's digest (`fingerprints`) and similarity to the first (`likenesses`).

    Equivalent to `fingerprint` followed by `likeness`, but uses one Python worker instead of two.
    """

    @F.arrow_udf("fingerprints array<string>, likenesses array<double>")
    def digest_and_compare(*columns: pa.Array) -> pa.Array:
        digests = []
        for rows in chunks(*columns):
            chunk_digests = _compute_digests(
                pa.concat_arrays([column[rows] for column in columns]), rarity_ranks
            )
            num_rows = rows.stop - rows.start
            digests += [chunk_digests[row::num_rows] for row in range(num_rows)]
        scores = [
            [_chain_similarity(row_digests[0], digest) for digest in row_digests]
            for row_digests in digests
        ]
        return pa.StructArray.from_arrays(
            [digests, scores], ["fingerprints", "likenesses"]
        )

    return digest_and_compare(*(text.cast("binary") for text in texts))


def _compute_digests(texts: pa.Array, rarity_ranks: np.ndarray) -> list[str]:
    """Return one digest per text, processing each distinct text only once."""
    encoded = texts.dictionary_encode(null_encoding="encode")
    features = _features(encoded.dictionary, rarity_ranks)
    digests = [
        _build_digest(text.as_py() or b"", hashes)
        for text, hashes in zip(encoded.dictionary, features)
    ]
    return [digests[index] for index in encoded.indices.to_pylist()]


def _build_digest(text: bytes, features: np.ndarray) -> str:
    """Serialize the filter chain. For short texts, append a second chain and a filter-count byte."""
    digest = _build_bloom_filters(features).tobytes()
    if len(text) < SHORT_TEXT_BYTES:
        short_text_chain = _build_bloom_filters(
            _extract_short_text_features(text)
        ).tobytes()
        digest += short_text_chain + bytes([len(short_text_chain) * 8 // FILTER_BITS])
    return b64encode(digest).decode()


def _decode_filter_chains(digest: str) -> list[np.ndarray]:
    """Decode a digest into its one or two chains, each an array with one row per filter."""
    data = np.frombuffer(b64decode(digest), np.uint8)
    filter_bytes = FILTER_BITS // 8
    if len(data) % filter_bytes == 0:
        return [data.reshape(-1, filter_bytes)]
    return np.split(data[:-1].reshape(-1, filter_bytes), [-int(data[-1])])


def _pad_and_concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad texts to `WINDOW` bytes with 0xFF (unused in UTF-8); return the joined bytes and offsets."""
    padded = [(text or b"").ljust(WINDOW, b"\xff") for text in texts.to_pylist()]
    return b"".join(padded), lengths_to_offsets([len(text) for text in padded])


def _entropy_levels(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy level of the window at each byte, or `_NO_RANK` if it overruns its text.

    Entropy decreases with the sum of n log n over the byte value counts. That sum is updated as
    each byte enters and leaves the sliding window, based on how many equal bytes the window holds.
    Integer arithmetic keeps a window's level independent of its offset.
    """
    counts = np.arange(WINDOW + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(
        np.round(terms / terms[-1] * (ENTROPY_LEVELS << 16)).astype(np.int32)
    )
    levels = np.empty(len(data), np.uint16)
    for start in range(0, len(data) - WINDOW + 1, BLOCK_WINDOWS):
        block = np.frombuffer(
            data[start : start + BLOCK_WINDOWS + WINDOW - 1], np.uint8
        )
        matches_before, matches_after = np.zeros((2, len(block)), np.uint8)
        for distance in range(1, WINDOW):
            is_equal = (block[distance:] == block[:-distance]).view(np.uint8)
            matches_before[distance:] += is_equal
            matches_after[:-distance] += is_equal
        deltas = increments.take(matches_before)
        deltas[WINDOW:] -= increments.take(matches_after[:-WINDOW])
        sums = deltas.cumsum(dtype=np.int32)[WINDOW - 1 :]
        levels[start : start + len(sums)] = ENTROPY_LEVELS - (sums >> 16)
    levels[offsets[1:, None] - np.arange(1, WINDOW)] = _NO_RANK
    return levels


def _select_popular_windows(levels: np.ndarray, rarity_ranks: np.ndarray) -> np.ndarray:
    """Find windows that are the leftmost rarest in at least `MIN_POPULARITY` runs of `WINDOW`."""
    shifted_ranks = (
        np.append(rarity_ranks, _NO_RANK).astype(np.uint32) << _POSITION_BITS
    )
    margin = WINDOW - 1
    padded = np.pad(levels, margin, constant_values=_NO_RANK)
    selected = []
    for start in range(0, len(levels), BLOCK_WINDOWS):
        rolling_min = shifted_ranks.take(
            padded[start : start + BLOCK_WINDOWS + 2 * margin]
        )
        rolling_min |= np.arange(len(rolling_min), dtype=np.uint32)
        for span in 2 ** np.arange(WINDOW.bit_length() - 1):
            rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
        run_ends = np.append(
            np.flatnonzero(rolling_min[1:] != rolling_min[:-1]), len(rolling_min) - 1
        )
        popular = rolling_min[
            run_ends[np.diff(run_ends, prepend=-1) >= MIN_POPULARITY]
        ].astype(np.int64)
        positions = (
            popular[popular >> _POSITION_BITS < _NO_RANK] % (1 << _POSITION_BITS)
            - margin
        )
        selected.append(
            start + positions[(positions >= 0) & (positions < BLOCK_WINDOWS)]
        )
    return np.concatenate(selected)


def _features(texts: pa.Array, rarity_ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each text's distinct feature hashes in order. Every text has at least one."""
    data, offsets = _pad_and_concatenate(texts)
    positions = _select_popular_windows(_entropy_levels(data, offsets), rarity_ranks)
    hashes = [
        xxh3_64_intdigest(data[position : position + WINDOW])
        for position in positions.tolist()
    ]
    bounds = np.searchsorted(positions, offsets).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield np.fromiter(dict.fromkeys(hashes[start:end]), np.uint64).view(np.int64)


def _extract_short_text_features(text: bytes) -> np.ndarray:
    """Return the hashes of the text's distinct 8-byte windows in order. There is at least one.

    Both ends are padded so that even a text of a few bytes produces several windows.
    Each window is read as one integer and hashed with the SplitMix64 mixing function.
    """
    padding = b"\xff" * 7
    padded = padding + text + padding
    windows = np.ndarray(len(padded) - len(padding), "<u8", padded, strides=1)
    first_indices = np.sort(np.unique(windows, return_index=True)[1])
    hashes = windows[first_indices] + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return hashes.view(np.int64)


def _build_bloom_filters(features: np.ndarray) -> np.ndarray:
    shifts = np.arange(BITS_PER_FEATURE)[:, None] * (FILTER_BITS.bit_length() - 1)
    filter_indices = np.arange(len(features)) // FEATURES_PER_FILTER
    bits = np.zeros((filter_indices[-1] + 1) * FILTER_BITS, bool)
    bits[filter_indices * FILTER_BITS + (features >> shifts & FILTER_BITS - 1)] = True
    return np.packbits(bits)


def _chain_similarity(left: str, right: str) -> float:
    """Return the fraction of set bits shared by two filter chains, corrected for random overlap.

    Insertions shift the filter boundaries, so each filter is matched against the two adjacent
    filters it overlaps most. The short-text chains are used if both digests have one.
    """
    if left == right:
        return 1.0
    digests = sorted([left, right], key=lambda digest: (len(digest), digest))
    *_, chains = zip(*map(_decode_filter_chains, digests))
    popcounts, other_popcounts = (
        _BIT_COUNTS.take(chain).sum(1, dtype=float) for chain in chains
    )
    matched = 0.0
    other_matched = 0.0
    prev_shared = 0.0
    for bloom_filter, popcount in zip(chains[0], popcounts):
        overlap = _BIT_COUNTS.take(chains[1] & bloom_filter).sum(1, dtype=float)
        expected = popcount * other_popcounts / FILTER_BITS
        max_overlap = np.minimum(popcount, other_popcounts)
        variance = (
            expected
            * (1 - popcount / FILTER_BITS)
            * (1 - other_popcounts / FILTER_BITS)
        )
        is_significant = overlap > expected + NOISE_DEVIATIONS * np.sqrt(variance) + 1
        shared = np.where(
            is_significant,
            (overlap - expected) / (max_overlap - expected) * max_overlap,
            0,
        )
        matched += min(np.convolve(shared, [1, 1]).max(), popcount)
        other_matched = np.maximum(other_matched, prev_shared + shared)
        prev_shared = shared
    matched += np.minimum(other_matched, other_popcounts).sum()
    return float(matched / (popcounts.sum() + other_popcounts.sum()))
