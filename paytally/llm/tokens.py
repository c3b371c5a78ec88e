"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paytally.llm.chunks import (
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    to_binary_array,
)

# Per-process size limit of the word-to-ids cache. Above it, the newer (rarer) half is evicted.
MEMORY_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 12

# Bytes that cannot begin a whitespace character in UTF-8.
_NEVER_SPACE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class TokenEncoder:
    """Encodes texts without special tokens, treating any in the input as ordinary text.

    A byte-level tokenizer never merges across the start of a word, so each distinct word is
    tokenized once and cached, which is many times faster and gives the same ids. Other tokenizers
    encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        offsets, data = get_binary_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & _NEVER_SPACE[data[1:]]
        is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids = self._look_up(to_binary_array(word_offsets, data))
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)], ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        # Build the hash table on this batch's words and probe with the cache to keep the table small.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._word_ids, self._encode_words(new_words)]),
        )
        return self._word_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words that cannot merge, encode them, and split the ids by byte offset."""
        offsets, data = get_binary_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        second_bytes = data[starts + (lengths > 1)]
        is_row_start = ~((data[starts] == ord(" ")) & _NEVER_SPACE[second_bytes])
        is_row_start[
            [
                batch_slice.start
                for batch_slice in slice_by_size(lengths, _BYTES_PER_CALL)
            ]
        ] = True
        rows = to_binary_array(np.append(starts[is_row_start], len(data)), data).cast(
            pa.large_string()
        )
        ids = pa.array(
            map(self._ids, rows.to_pylist()), pa.list_(pa.uint32())
        ).values.to_numpy()
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TokenEncoder(definition)


def _splits_before_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
