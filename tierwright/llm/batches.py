"""Helpers for processing Arrow batches inside a task."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
ROW_BYTES = 256

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def chunks(*text_columns: pa.Array) -> Iterator[slice]:
    """Return row slices of about `CHUNK_BYTES` each, to limit working memory.

    Values are never split. Each row adds `ROW_BYTES` of overhead, which also bounds the number of
    empty strings in a chunk.
    """
    lengths = [
        pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
    ]
    sizes = np.sum(lengths, 0, np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes`, without copying."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + batch.num_rows * ROW_BYTES
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return each item's start offset after concatenation, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused across stages, so the Arrow and C allocators would otherwise each
    retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(map_func: ArrowMapFunction) -> ArrowMapFunction:
    """Wrap a `mapInArrow` function to release memory between batches and on completion."""

    def release_between_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield batch

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map_func(release_between_batches(batches))
        release_memory()

    return wrapper
