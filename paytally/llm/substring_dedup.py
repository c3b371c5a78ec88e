"""Substring deduplication using anchors sampled at the positions of a difference cover.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
onto it by a common offset smaller than the period. Two identical windows therefore contain, at the
same offset, an identical *anchor*: an n-gram of ``window - period + 1`` words that starts on the
cover in both occurrences. Only anchors are compared across the whole corpus. Each duplicated anchor
is then extended in both directions to the windows that contain it, and those are compared.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    row_number,
)

from paytally.llm.chunks import (
    Columns,
    get_binary_buffers,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    to_binary_array,
)
from paytally.llm.corpus import deduplicate_by_id, join_annotations, select_texts
from paytally.llm.words import WHITESPACE_TABLE, Words, mix64
from paytally.session import materialize_as_table

_BUCKETED_OCCURRENCES_SCHEMA = (
    "bucket int, key array<{}>, doc_id array<bigint>, start array<int>"
)
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose pairwise differences cover all residues; by default a perfect difference set."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared without normalisation, using 64-bit hashes of
    whole windows. Occurrences are ordered by document id, then by position. Duplicates are detected
    on the original input, so the first occurrence of a passage is kept.

    Nothing is removed from texts shorter than a window, including null and empty ones. Rows with a
    null id are dropped, and the rest are deduplicated by id.

    Returns:
        ``doc_id``, ``text`` without the removed words and their trailing whitespace, the input's
        ``n_words``, ``n_removed``, and the ``removed`` spans as word offsets (end exclusive).
    """
    if cover.period > window:
        raise ValueError("the cover's period must not exceed the window")
    corpus = select_texts(deduplicate_by_id(docs))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settings = {"window": window, "cover": cover, "buckets": buckets}
    by_key = Window.partitionBy("key", "bucket")
    is_known_duplicate = col("key").isNull()

    anchors = map_chunks(
        corpus,
        partial(_hash_anchors, **settings),
        _BUCKETED_OCCURRENCES_SCHEMA.format("int"),
    )
    occurrence_count = count("*").over(by_key)
    flagged_anchors = _shuffle_and_explode(anchors, buckets).withColumn(
        "again", is_known_duplicate | (occurrence_count > 1)
    )

    candidate_docs = join_annotations(
        corpus, _collect_duplicate_starts(flagged_anchors)
    )
    candidate_windows = map_chunks(
        candidate_docs,
        partial(_hash_candidate_windows, **settings),
        _BUCKETED_OCCURRENCES_SCHEMA.format("bigint"),
    )
    rank = row_number().over(by_key.orderBy("doc_id", "start"))
    flagged_windows = _shuffle_and_explode(candidate_windows, buckets).withColumn(
        "again", is_known_duplicate | (rank > 1)
    )

    annotated_docs = join_annotations(
        corpus, _collect_duplicate_starts(flagged_windows), "left"
    )
    return map_chunks(
        annotated_docs,
        partial(_remove_duplicate_windows, window=window),
        _CLEANED_SCHEMA,
    )


def _shuffle_and_explode(packed_occurrences: DataFrame, buckets: int) -> DataFrame:
    """Repartition by bucket, then explode; occurrences are far smaller to shuffle while packed."""
    occurrences = inline(arrays_zip("key", "doc_id", "start"))
    return packed_occurrences.repartitionById(buckets, "bucket").select(
        "bucket", occurrences
    )


def _collect_duplicate_starts(occurrences: DataFrame) -> DataFrame:
    starts = collect_list("start").alias("starts")
    return materialize_as_table(
        occurrences.where("again").groupBy("doc_id").agg(starts)
    )


def _hash_anchors(
    chunk: pa.RecordBatch, window: int, cover: DifferenceCover, buckets: int
) -> Columns:
    """Hash every anchor. A 32-bit key is enough, as a collision only adds candidate windows."""
    words = Words.of(chunk["text"], WHITESPACE_TABLE)
    anchor_length = window - cover.period + 1
    starts = np.flatnonzero(
        cover.holds(words.positions) & (words.remaining >= anchor_length)
    )
    return _pack_occurrences(
        chunk, words, starts, words.run_hashes(anchor_length)[starts], buckets, np.int32
    )


def _hash_candidate_windows(
    chunk: pa.RecordBatch, window: int, cover: DifferenceCover, buckets: int
) -> Columns:
    """Hash every window that contains a duplicated anchor."""
    words = Words.of(chunk["text"], WHITESPACE_TABLE)
    anchors = _to_chunk_word_indices(chunk, words)
    earliest_starts = anchors - np.minimum(words.positions[anchors], cover.period - 1)
    is_candidate = _build_coverage_mask(len(words), earliest_starts, anchors + 1)
    starts = np.flatnonzero(is_candidate & (words.remaining >= window))
    return _pack_occurrences(
        chunk, words, starts, words.run_hashes(window)[starts], buckets, np.int64
    )


def _pack_occurrences(
    chunk: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
    buckets: int,
    key_type: type,
) -> Columns:
    """Pack occurrences into one row per hash bucket.

    The third and later occurrences of a hash in a chunk are known duplicates. They get a null key
    and are bucketed by document id, so a very common passage does not cause partition skew.
    """
    doc_ids = chunk["doc_id"].to_numpy()[words.owners[starts]]
    order = np.lexsort((doc_ids, hashes))
    is_known_duplicate = np.zeros(len(starts), bool)
    is_known_duplicate[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]
    partition_hashes = np.where(
        is_known_duplicate, mix64(doc_ids.view(np.uint64)), hashes
    ) >> np.uint64(32)
    bucket_ids = (partition_hashes % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(counts)
    return {
        "bucket": nonempty_buckets.astype(np.int32),
        "key": to_list_array(
            offsets,
            pa.array(hashes[order].astype(key_type), mask=is_known_duplicate[order]),
        ),
        "doc_id": to_list_array(offsets, doc_ids[order]),
        "start": to_list_array(
            offsets, words.positions[starts[order]].astype(np.int32)
        ),
    }


def _remove_duplicate_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(chunk["text"], WHITESPACE_TABLE)
    duplicate_starts = _to_chunk_word_indices(chunk, words)
    is_removed = _build_coverage_mask(
        len(words), duplicate_starts, duplicate_starts + window
    )
    first, last = words.runs(is_removed)

    # Word offsets include one added space per preceding text, which the original buffer lacks.
    offsets, data = get_binary_buffers(chunk["text"])
    doc_indices = words.owners[first]
    byte_starts = words.starts[first] - doc_indices
    next_word_starts = np.roll(words.starts, -1)[last] - doc_indices
    byte_ends = np.where(
        words.remaining[last] == 1, offsets[doc_indices + 1], next_word_starts
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    bytes_removed_before = lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(first, words.firsts)
    ]
    return {
        "doc_id": chunk["doc_id"],
        "text": to_binary_array(offsets - bytes_removed_before, retained_bytes),
        "n_words": words.counts,
        "n_removed": words.totals(is_removed).astype(np.int64),
        "removed": words.spans(
            first, words.positions[first], words.positions[last] + 1
        ),
    }


def _to_chunk_word_indices(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Convert the chunk's document-relative ``starts`` to chunk-wide word indices."""
    counts = chunk["starts"].value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.firsts[:-1], counts) + chunk["starts"].flatten().to_numpy()


def _build_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0
