"""Turning a batch of texts into token ids, inside a task.

Most words of a batch are repeats. Byte-level BPE never merges across the space before a word or the
full stop after it, so each distinct word is encoded once and its ids are copied. Other tokenizers
encode text by text. Either way the ids are those of the `tokenizers` library.
"""

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tierwright.llm.batches import chunks, lengths_to_offsets

WORDS_PER_CALL = 256
_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    # All that is certainly not whitespace. Whitespace beyond ASCII starts with one of these four.
    _SOLID: set(range(ord("!"), 256)) - {0xC2, 0xE1, 0xE2, 0xE3},
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,:;!?",
}
_BYTE_CLASS_TABLE = bytes(
    sum(k for k, own in _BYTES_BY_CLASS.items() if byte in own) for byte in range(256)
)


class Encoder:
    """A tokenizer from its JSON definition. It adds no special tokens and never truncates."""

    def __init__(self, definition: str):
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_bytes(self.tokenizer)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text in turn. The texts are binary, valid UTF-8 and not null."""
        if self.token_bytes is None:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        parts = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
        words, text_starts = zip(
            *(_split_words(part[rows]) for part in parts for rows in chunks(part))
        )
        encoded = pa.chunked_array(words).dictionary_encode()
        ids_of_words = self._ids_of_words(encoded.chunk(0).dictionary)
        for chunk, starts in zip(encoded.chunks, text_starts):
            ids = ids_of_words.take(chunk.indices)
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[starts[1:-1]]
            )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Words are encoded many to a string, and their ids told apart again by counting bytes."""
        data, starts = _bytes_and_offsets(words)
        kinds = _classify_bytes(data.tobytes() + b"  ")
        joinable = (kinds[starts] & _SPACE > 0) & (kinds[starts + 1] & _SOLID > 0)
        joinable[:-1] &= np.diff(starts) > 1
        joinable[::WORDS_PER_CALL] = False
        cuts, lists = np.flatnonzero(~joinable), []
        for first, last in zip(cuts, cuts[1:]):
            own_starts = starts[first : last + 1]
            ids = self._ids(data[own_starts[0] : own_starts[-1]].tobytes())
            offsets = np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), own_starts - own_starts[0]
            )
            lists.append(pa.ListArray.from_arrays(offsets, ids))
        return pa.concat_arrays(lists)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without copying them, and the offsets of each among them."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words, then one empty word, and the offsets of each text among them."""
    data, text_starts = _bytes_and_offsets(texts)
    kinds = _classify_bytes(data.tobytes())
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[:-2] = (kinds[:-1] & _SPACE > 0) & (kinds[1:] & _SOLID > 0)
    # A text's last space does not belong to the first word of the next text.
    is_cut[text_starts[text_starts > 0] - 1] = False
    is_cut[1:-1] |= (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _STOP > 0)
    is_cut[text_starts] = True
    cuts = np.append(np.flatnonzero(is_cut), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
    return words, np.searchsorted(cuts, text_starts)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """The bytes that each id stands for, if the tokenizer is plain byte-level BPE."""
    split = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder().values()
    added_text = "".join(token.content for token in added)
    is_plain = (
        tokenizer.normalizer is None
        and isinstance(split, pre_tokenizers.ByteLevel)
        and split.use_regex
        and not split.add_prefix_space
        and all(byte in vocabulary for byte in split.alphabet())
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(token.lstrip or token.rstrip for token in added)
        and added_text.isascii()
        and not (_classify_bytes(added_text.encode()) & (_SPACE | _STOP)).any()
    )
    if not is_plain:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths
