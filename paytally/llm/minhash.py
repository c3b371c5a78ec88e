"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from paytally.llm.chunks import (
    Columns,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    slice_by_size,
)
from paytally.llm.words import LOWERCASE_WHITESPACE_TABLE, Words, mix64

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest string, signature array<bigint>, "
    "bands array<bigint>"
)
# Sized so that a batch stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """Computes shingle sets, b-bit MinHash signatures and LSH band keys.

    With the defaults, two sets with a Jaccard similarity of 0.8 share no band with probability
    3e-6, and a signature takes 64 bytes.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace, with A-Z
            lowercased. A shorter text yields one shingle, and a text with no words yields none.
        bits: Number of low bits of each MinHash value stored in the signature.
        band_rows: Number of untruncated MinHash values hashed into each band key.
    """

    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    band_rows: int = 6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "1, 2, 4 or 8 bits per permutation must fill whole 64-bit words"
            )

    def sets(self, corpus: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its distinct ``shingles`` as 64-bit hashes."""
        return map_chunks(
            corpus, self._set_columns, "doc_id bigint, shingles array<bigint>"
        )

    def sign(self, corpus: DataFrame) -> DataFrame:
        """Compute each shingle set's size, digest (null if empty), packed signature and band keys."""
        return map_chunks(corpus, self._signature_columns, _SIGNATURE_SCHEMA)

    def distance(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance over b-bit values, which obeys the triangle inequality."""
        low_bit_mask = sum(1 << shift for shift in range(0, 63, self.bits))

        def build_distance_sql(word_index: int) -> str:
            xor_expr = f"({left_col}[{word_index}] ^ {right_col}[{word_index}])"
            if self.bits == 1:
                return f"bit_count({xor_expr})"
            mismatch_expr = " | ".join(
                f"shiftright({xor_expr}, {bit})" for bit in range(self.bits)
            )
            return f"bit_count(({mismatch_expr}) & {low_bit_mask}L)"

        return expr(
            " + ".join(
                map(build_distance_sql, range(self.permutations * self.bits // 64))
            )
        )

    def similarity(self, distance: Column) -> Column:
        """Estimate Jaccard similarity, correcting for random collisions in the low bits."""
        collision_prob = 0.5**self.bits
        return (1 - distance / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def standard_error(self, similarity: float) -> float:
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        return math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-document offsets and a flat array of each document's sorted shingle set."""
        words = Words.of(texts, LOWERCASE_WHITESPACE_TABLE)
        hashes = words.run_hashes(self.shingle_words)
        is_start = words.remaining >= self.shingle_words
        for width in range(1, self.shingle_words):
            if (short_doc_starts := words.firsts[:-1][words.counts == width]).size:
                hashes[short_doc_starts] = words.run_hashes(width)[short_doc_starts]
                is_start[short_doc_starts] = True
        hashes = hashes[is_start]
        doc_indices = words.owners[is_start]
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return (
            lengths_to_offsets(is_first_occurrence)[offsets],
            hashes[is_first_occurrence],
        )

    def _set_columns(self, chunk: pa.RecordBatch) -> Columns:
        offsets, shingles = self._shingles(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "shingles": to_list_array(offsets, shingles.view(np.int64)),
        }

    def _signature_columns(self, chunk: pa.RecordBatch) -> Columns:
        offsets, shingles = self._shingles(chunk["text"])
        min_hashes = self._minima(offsets, shingles)
        num_docs = len(chunk)

        low_bits = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
            num_docs, -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        num_banded = self.permutations - self.permutations % self.band_rows
        indexed_hashes = min_hashes[:, :num_banded] | np.arange(
            num_banded, dtype=np.uint64
        ) << np.uint64(32)
        bands = mix64(indexed_hashes).reshape(num_docs, -1, self.band_rows).sum(axis=2)
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_digest": [
                (
                    blake2b(shingles[start:end], digest_size=16).hexdigest()
                    if end > start
                    else None
                )
                for start, end in pairwise(offsets.tolist())
            ],
            "signature": _matrix_to_list_array(signatures),
            "bands": _matrix_to_list_array(bands),
        }

    def _minima(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per set. Odd multipliers permute the 32-bit integers."""
        multipliers = (
            mix64(np.arange(self.permutations, dtype=np.uint64)).astype(np.uint32) | 1
        )
        sizes = np.diff(offsets)
        nonempty_indices = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(sizes), self.permutations), np.uint64)
        for batch in slice_by_size(sizes[nonempty_indices], _SHINGLES_PER_BATCH):
            set_indices = nonempty_indices[batch]
            values = shingles[
                offsets[set_indices[0]] : offsets[set_indices[-1] + 1]
            ].astype(np.uint32)
            starts = offsets[set_indices] - offsets[set_indices[0]]
            batch_minima = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            min_hashes[set_indices] = np.transpose(batch_minima)
        return min_hashes


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel().view(np.int64)
    )
