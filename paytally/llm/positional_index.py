"""A persistent positional inverted index for exact phrase and proximity search.

The index is partitioned by document. Each row is a *segment* holding the posting lists for a few
megabytes of text, so even the most frequent term is spread across all tasks, and neither indexing
nor searching shuffles postings. Query phrases are broadcast in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from paytally.llm.chunks import (
    Columns,
    get_binary_buffers,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from paytally.llm.corpus import deduplicate_by_id, select_texts, text_or_empty
from paytally.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, Words
from paytally.operators.frames import union_by_name
from paytally.session import materialize_as_table

SEGMENT_BYTES = 4 << 20
# Target bytes of query text per pass over the index.
BLOCK_BYTES = 4 << 20
_CANDIDATES_PER_BATCH = 1 << 19

# ``terms`` is space-delimited. Positions are segment-wide word offsets, grouped by term.
_SEGMENTS_SCHEMA = (
    "doc_id array<bigint>, n_words array<bigint>, terms binary, frequencies binary, "
    "positions binary"
)
# Rows are large, so Parquet must check page and row group sizes after every row.
_FILE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}
_MATCHES_SCHEMA = "doc_id bigint, item int, start bigint, end bigint, exact boolean"


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of word positions in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index all documents and write the result to a new directory.

        Null and empty texts have no words. Rows with a null id are dropped, and the rest are
        deduplicated by id.
        """
        corpus = select_texts(deduplicate_by_id(docs))
        segments = map_chunks(
            corpus, _build_segment, _SEGMENTS_SCHEMA, chunk_bytes=SEGMENT_BYTES
        )
        segments.write.options(**_FILE_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SEGMENTS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        return self.segments.select(inline(arrays_zip("doc_id", "n_words")))

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Search all documents for the word n-grams of ``items`` (``item_id``, ``text``).

        Each n-gram has ``window`` consecutive words. A shorter item is searched as a single phrase,
        and an item with no words matches nothing. Duplicate items are dropped.

        Args:
            slop: Maximum total number of extra words allowed between an n-gram's words in a
                proximity match. The words must still appear in order.

        Returns:
            ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based word offsets, end exclusive)
            and ``exact``. Overlapping matches with the same item and ``exact`` value are merged.
        """
        distinct_items = materialize_as_table(
            items.select("item_id", text_or_empty().alias("text")).distinct()
        )
        total_bytes = (
            distinct_items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        )
        num_blocks = total_bytes // BLOCK_BYTES + 1
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return union_by_name(
            self._search_block(distinct_items.where(block_id == i), window, slop)
            for i in range(num_blocks)
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark, block = items.sparkSession, items.toArrow()
        item_indices = pa.array(np.arange(len(block), dtype=np.int32))
        item_lookup = spark.createDataFrame(
            block.select(["item_id"]).append_column("item", item_indices)
        )
        phrases = spark.sparkContext.broadcast(
            _Phrases.of(block["text"].combine_chunks(), window)
        )
        search = partial(_search_segment, phrases=phrases, slop=slop)
        nonempty_segments = self.segments.where(array_max("n_words") > 0)
        matches = materialize_as_table(
            map_chunks(
                nonempty_segments,
                search,
                _MATCHES_SCHEMA,
                sized_by="positions",
                chunk_bytes=1,
            )
            .join(broadcast(item_lookup), "item")
            .select("doc_id", "item_id", "start", "end", "exact")
        )
        phrases.destroy()
        return matches


@dataclass(frozen=True)
class _Phrases:
    """The distinct n-grams of each query item, stored as one matrix per n-gram length.

    Each row holds an item index followed by the n-gram's indices into ``terms``.
    """

    terms: pa.Array
    matrices: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Array, window: int) -> "_Phrases":
        words = Words.of(items, LOWERCASE_ALPHANUMERIC_TABLE)
        terms, term_ids = words.vocabulary()
        widths = np.minimum(words.counts, window)[words.owners]
        matrices = []
        for width in np.unique(widths):
            starts = np.flatnonzero((widths == width) & (words.remaining >= width))
            columns = [
                words.owners[starts],
                term_ids[starts[:, None] + np.arange(width)],
            ]
            matrices.append(
                np.unique(np.column_stack(columns).astype(np.int32), axis=0)
            )
        return cls(terms, matrices)


class _Postings:
    """A segment's concatenated posting lists, encoded as sorted ``term << 32 | position`` keys."""

    def __init__(self, frequencies: np.ndarray, positions: np.ndarray):
        self.frequencies = frequencies
        self.positions = positions
        self.firsts = lengths_to_offsets(frequencies)
        terms = np.repeat(np.arange(len(frequencies)), frequencies)
        self._keys = np.append(terms << 32 | positions, np.iinfo(np.int64).max)

    def next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        base_keys = terms << 32
        return (
            self._keys[
                np.searchsorted(self._keys, base_keys + np.maximum(positions, 0))
            ]
            - base_keys
        )

    def occurrences(self, ngrams: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches in this segment as stacked n-gram indices, starts and ends."""
        offsets_by_frequency = np.argsort(self.frequencies[ngrams], axis=1)
        rarest_terms = ngrams[np.arange(len(ngrams)), offsets_by_frequency[:, 0]]
        for batch in slice_by_size(
            self.frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            counts = self.frequencies[rarest_terms[batch]]
            ngram_indices = np.repeat(np.arange(batch.start, batch.stop), counts)
            starts = self.positions[
                concat_ranges(self.firsts[rarest_terms[batch]], counts)
            ]
            starts -= offsets_by_frequency[ngram_indices, 0]
            for rank in range(1, ngrams.shape[1]):
                offsets = offsets_by_frequency[ngram_indices, rank]
                expected = starts + offsets
                within_slop = (
                    self.next(ngrams[ngram_indices, offsets], expected - slop)
                    <= expected + slop
                )
                ngram_indices = ngram_indices[within_slop]
                starts = starts[within_slop]
            for gap in range(slop + 1):
                yield self._in_order(ngrams, ngram_indices, starts - gap, slop)

    def _in_order(
        self,
        ngrams: np.ndarray,
        ngram_indices: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Keep candidates whose terms appear in order from the start position, within ``slop``."""
        ends = starts
        for offset in range(ngrams.shape[1]):
            next_positions = self.next(ngrams[ngram_indices, offset], ends)
            within_slop = next_positions <= starts + offset + (slop if offset else 0)
            ngram_indices = ngram_indices[within_slop]
            starts = starts[within_slop]
            ends = next_positions[within_slop] + 1
        return np.stack([ngram_indices, starts, ends])


def _build_segment(chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"], LOWERCASE_ALPHANUMERIC_TABLE)
    terms, term_ids = words.vocabulary()
    offsets, term_bytes = get_binary_buffers(terms)
    postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(words)))
    return {
        "doc_id": [chunk["doc_id"].to_numpy()],
        "n_words": [words.counts],
        "terms": [np.insert(term_bytes, offsets[1:-1], ord(" ")).tobytes()],
        "frequencies": [_encode_byte_planes(np.bincount(term_ids))],
        "positions": [_encode_byte_planes(postings)],
    }


def _search_segment(segment: pa.RecordBatch, phrases: Broadcast, slop: int) -> Columns:
    postings = _Postings(
        _decode_byte_planes(segment["frequencies"][0]),
        _decode_byte_planes(segment["positions"][0]),
    )
    terms = pc.split_pattern(segment["terms"], b" ").flatten()
    segment_term_ids = (
        pc.index_in(phrases.value.terms, terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    doc_offsets = lengths_to_offsets(segment["n_words"].flatten().to_numpy())

    spans = np.zeros((3, 0), np.int64)
    for matrix in phrases.value.matrices:
        candidates = matrix[(segment_term_ids[matrix[:, 1:]] >= 0).all(axis=1)]
        ngrams = segment_term_ids[candidates[:, 1:]]
        for ngram_indices, starts, ends in postings.occurrences(ngrams, slop):
            group_keys = candidates[ngram_indices, 0] * 2 + (
                ends - starts == ngrams.shape[1]
            )
            in_one_document = (
                ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
            )
            new_spans = np.stack([group_keys, starts, ends])[:, in_one_document]
            spans = _merge_spans(np.concatenate([spans, new_spans], axis=1))

    group_keys, starts, ends = spans
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return {
        "doc_id": segment["doc_id"].flatten().take(doc_indices),
        "item": group_keys // 2,
        "start": starts - doc_offsets[doc_indices],
        "end": ends - doc_offsets[doc_indices],
        "exact": group_keys % 2 == 1,
    }


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each group. The rows are group keys, starts and ends."""
    group_keys, starts, ends = spans[:, np.lexsort(spans[1::-1])]
    running_max_ends = np.maximum.accumulate(group_keys << 32 | ends)
    first_indices = np.flatnonzero(
        (group_keys << 32 | starts) >= np.append(0, running_max_ends)[:-1]
    )
    return np.stack(
        [
            group_keys[first_indices],
            starts[first_indices],
            np.maximum.reduceat(ends, first_indices),
        ]
    )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode the low 32 bits of each value, grouping bytes by significance to aid compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _decode_byte_planes(encoded: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(encoded.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
