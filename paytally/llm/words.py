"""Vectorized word tokenization for batches of texts, with 64-bit word and n-gram hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from paytally.llm.chunks import (
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables for tokenization. Each maps its separators to a space.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The translated bytes of all texts, each followed by a space.
        text_starts: Start offset of each text in ``data``, followed by the length of ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        firsts: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        offsets, raw = get_binary_buffers(texts)
        delimited = np.insert(raw, offsets[1:], _SPACE)
        data = np.frombuffer(delimited.tobytes().translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = offsets + np.arange(len(offsets))
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word; invalid where too few words remain in the text."""
        combined = self.hashes.copy()
        for offset in range(1, ngram_size):
            combined *= _HASH_MULTIPLIER
            combined[:-offset] += self.hashes[offset:]
        return mix64(combined)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        word_bytes = self.data[self.data != _SPACE]
        encoded = to_binary_array(
            lengths_to_offsets(self.ends - self.starts), word_bytes
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(
            float, copy=False
        )

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per-word value for each text, with a lower bound of 0."""
        max_values = np.zeros(len(self.counts))
        np.maximum.at(max_values, self.owners, values)
        return max_values

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word indices of each run of True values within a text."""
        is_run_start = mask & ((self.positions == 0) | ~np.roll(mask, 1))
        is_run_end = mask & ((self.remaining == 1) | ~np.roll(mask, -1))
        return np.flatnonzero(is_run_start), np.flatnonzero(is_run_end)

    def spans(
        self, word_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Group (start, end) spans by text, given the index of each span's first word."""
        pairs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return to_list_array(np.searchsorted(word_indices, self.firsts), pairs)


def hash_strings(column: pa.Array) -> np.ndarray:
    offsets, data = get_binary_buffers(column)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte blocks."""
    lengths = ends - starts
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    byte_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    blocks = sliding_view[np.repeat(starts, block_counts) + byte_offsets]
    bounds = lengths_to_offsets(block_counts)
    blocks[bounds[1:] - 1] <<= (((block_counts << 3) - lengths) << 3).view(np.uint64)
    sums = np.cumsum(mix64(mix64(blocks) + byte_offsets.view(np.uint64)))
    return mix64(
        np.diff(sums[bounds[1:] - 1], prepend=np.uint64(0)) + lengths.view(np.uint64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every output bit depends on every input bit."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
