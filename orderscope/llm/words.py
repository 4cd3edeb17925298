"""Vectorized tokenization and hashing of text batches, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderscope.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)

# Bytes of text processed at a time. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 2 * 2**20

_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, backed by a single byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `offsets[t]` to `offsets[t + 1]`.
    Each text in `data` is preceded by a space, and `text_starts` holds its byte offset.
    """

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        encoded = to_utf8_bytes(texts)
        # Pad with spaces so that an 8-byte read from the start of any word stays in bounds.
        data = np.frombuffer(b" ".join([b"", *encoded, b" " * 7]), np.uint8)
        is_whitespace = (data == _SPACE) | ((data >= _TAB) & (data <= _CARRIAGE_RETURN))
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        text_starts = (
            counts_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
        )
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the UTF-8 bytes of each word."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self.edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return gaps_and_words.take(np.arange(1, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = (
            mix64(int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(1, extra_chunks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_index] - offset, 8)]
        chunk_hashes = mix64(
            mix64(int64_view[starts[word_index] + offset] & masks) + offset
        )
        hashes[long_words] += segment_sums(
            chunk_hashes, counts_to_offsets(extra_chunks)
        )
        return mix64(hashes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Join the words between consecutive offsets with single spaces."""
    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def extend_hashes(phrases: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each phrase's polynomial hash by one word. The empty phrase has hash 0."""
    return phrases * _HASH_MULTIPLIER + next_words


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of every window of `n` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.int64)
    for offset in range(n):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + len(hashes)])
    return mix64(hashes)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_offsets(counts_to_offsets(lengths)[:-1] // target_bytes)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
