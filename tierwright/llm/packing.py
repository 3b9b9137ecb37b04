"""Pack documents into fixed-length training sequences.

Documents are tokenized once and split into pieces no longer than the window. Only the length
histogram is collected to the driver, where `layout` turns it into a small placement table. Each
piece's position is looked up by its length and its rank among pieces of that length, so no task
needs another task's pieces.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.llm.batches import chunks, coalesce_batches, with_memory_release
from tierwright.llm.documents import text_or_empty
from tierwright.llm.layout import PlacementRun, plan_layout
from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.llm.tokens import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
# Bounds the broadcast placement table, which has a few rows per phase and length.
MAX_PHASES = 100
# Bytes of text per tokenization batch. Much smaller batches would have too few repeated words.
ENCODING_BYTES = 32 << 20
_PIECE_TYPES = {
    "doc_id": pa.int64(),
    "phase": pa.int64(),
    "part": pa.int64(),
    "row": pa.int64(),
    "doc_tokens": pa.int64(),
    "start": pa.int64(),
    "length": pa.int64(),
    "rank": pa.int64(),
    "ids": pa.binary(),
}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    min_fill: float = 0.98,
    phases: int = 1,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    A document is encoded as its token IDs followed by `end_id`, for a total of `doc_tokens`. Each
    piece stores `length` tokens from `start` in `ids`, as little-endian uint32 values. Every token
    belongs to exactly one piece. Sequences are numbered from 0 and their pieces are contiguous.
    Every sequence except the last in a phase is at least `min_fill` full; with `min_fill=0`,
    documents are split only at multiples of the window size.

    To preserve curriculum order, pass multiple `phases` and a `position` column from 0 to 1. The
    range is bucketed evenly, and all sequences in one `phase` precede those in the next. Sequences
    are grouped by piece length within a phase, so shuffle each phase before training. A null
    position maps to the last phase.

    The tokenizer is read once, from `TOKENIZER_DIR` by default, and broadcast. Null or empty text
    is encoded as a single `end_id`. All rows are packed, including duplicates and rows with null
    IDs; `row_id` distinguishes them. Placement depends on the input partitioning.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    if not 1 <= phases <= MAX_PHASES:
        raise ValueError(f"there must be from 1 to {MAX_PHASES} phases")
    docs = docs.select("doc_id", "text", _phase(phases).cast("long").alias("phase"))
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    pieces = materialize(
        _tokenize_into_pieces(
            docs, Path(path).read_text(encoding="utf-8"), window, end_id
        )
    )

    group_cols = ["phase", "length"]
    window_spec = Window.partitionBy(group_cols).orderBy("part")
    counts = pieces.groupBy(*group_cols, "part").count()
    counts = materialize(
        counts.withColumn("before", F.sum("count").over(window_spec) - F.col("count"))
    )
    histograms = np.zeros((phases, window + 1), np.int64)
    for phase, length, count in counts.groupBy(group_cols).sum("count").collect():
        histograms[phase, length] = count
    runs = np.array(plan_layout(histograms, min_fill), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    layout = docs.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, runs.T)))
    )

    index_in_run = F.col("before") + F.col("rank") - F.col("first_rank")
    placements = (
        pieces.join(broadcast_if_small(counts.drop("count")), [*group_cols, "part"])
        .join(F.broadcast(layout), group_cols)
        .filter((index_in_run >= 0) & (index_in_run < F.col("count")))
        .withColumn("position", F.col("base") + index_in_run * F.col("stride"))
    )
    return _split_at_window_boundaries(placements, window)


def build_padded_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `ids` padded to the window, piece `lengths` and `doc_ids`.

    Use the lengths to build a mask that prevents cross-document attention. `phase` is preserved.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id", "phase")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "phase",
            F.rpad(token_ids, window * ID_BYTES, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _phase(phases: int) -> Column:
    if phases == 1:
        return F.lit(0)
    return F.floor(
        F.greatest(F.least(F.col("position") * phases, F.lit(phases - 1)), F.lit(0))
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces, ranked per phase, length and input partition (`part`)."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        next_rank, row_index = Counter(), 0
        for batch in coalesce_batches(batches, ENCODING_BYTES):
            encoded = encoder.encode(batch["text"])
            for chunk in chunks(batch["text"]):
                pieces = []
                doc_metadata = (
                    batch[name][chunk].to_pylist() for name in ("doc_id", "phase")
                )
                for doc_id, phase, ids in zip(*doc_metadata, encoded):
                    tokens = np.append(ids, np.uint32(end_id))
                    for start in range(0, len(tokens), window):
                        piece = tokens[start : start + window].astype("<u4", copy=False)
                        piece_fields = (
                            len(tokens),
                            start,
                            len(piece),
                            next_rank[phase, len(piece)],
                        )
                        pieces.append(
                            (
                                doc_id,
                                phase,
                                partition_id,
                                row_index,
                                *piece_fields,
                                piece.tobytes(),
                            )
                        )
                        next_rank[phase, len(piece)] += 1
                    row_index += 1
                yield pa.record_batch(list(zip(*pieces)), pa.schema(_PIECE_TYPES))
            del batch, encoded

    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'long'}" for name in _PIECE_TYPES
    )
    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), "phase", text)
    return texts.mapInArrow(with_memory_release(tokenize_partition), schema)


def _split_at_window_boundaries(placements: DataFrame, window: int) -> DataFrame:
    """Map global token positions to sequences, splitting pieces that cross a window boundary."""
    position = F.col("position")
    end = F.col("position") + F.col("length")
    sequence_id_range = [
        F.call_function("div", pos, F.lit(window)) for pos in (position, end - 1)
    ]
    window_start = F.col("sequence_id") * window
    piece_start = F.greatest(position, window_start)
    skipped = piece_start - position
    length = F.least(end, window_start + window) - piece_start
    byte_span = (skipped * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    return placements.withColumn(
        "sequence_id", F.explode(F.sequence(*sequence_id_range))
    ).select(
        "doc_id",
        (F.shiftleft("part", 33) + F.col("row")).alias("row_id"),
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "phase",
        "sequence_id",
        (piece_start - window_start).alias("offset"),
        F.substring("ids", *byte_span).alias("ids"),
    )
