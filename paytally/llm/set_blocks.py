"""Exact Jaccard similarity matching within blocks of sets that each fit in one task.

Each set is encoded as a bitset over its block's shingle vocabulary, so comparing one set with the
whole block takes a single AND and a popcount. The output records connectivity, not all matching
pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytally.llm.chunks import map_batches

BLOCK_KEYS = ("home", "part")
_ROWS_PER_BATCH = 10_000


class _BlockEntry(NamedTuple):
    home: int
    part: int
    guest: bool
    label: int
    shingles: np.ndarray


def link_blocks(entries: DataFrame, percent: int, among_hosts: bool) -> DataFrame:
    """Link similar sets per block, streaming the probe side against an in-memory build side.

    Args:
        entries: Rows with the ``BLOCK_KEYS`` columns, ``guest`` (true on the probe side), a
            ``label`` and its ``shingles``.
        among_hosts: Whether to also compare build-side rows with each other.

    Returns:
        Pairs of a ``label`` and a connected label, its ``cluster``. With ``among_hosts`` there is
        one pair per build-side row, and rows connected to a probe-side row take its label.
        Otherwise the pairs form a spanning forest, with at most one edge per input row.
    """
    sorted_entries = entries.repartition(*BLOCK_KEYS).sortWithinPartitions(
        *BLOCK_KEYS, "guest", "label"
    )
    link_fn = partial(_link_partition, percent=percent, among_hosts=among_hosts)
    return map_batches(
        sorted_entries.select(*_BlockEntry._fields),
        link_fn,
        "label bigint, cluster bigint",
    )


class _BuildSide:
    """A block's in-memory sets, each with its current connected-component label."""

    def __init__(self, entries: list[_BlockEntry], percent: int):
        self.entries = entries
        self.labels = np.array([entry.label for entry in entries])
        self._percent = percent
        self._sizes = np.array([len(entry.shingles) for entry in entries])
        all_shingles = np.sort(np.concatenate([entry.shingles for entry in entries]))
        self._shingles = all_shingles[
            np.append(True, all_shingles[1:] != all_shingles[:-1])
        ]
        self._bits = np.stack([self._as_bits(entry.shingles) for entry in entries])

    def reached_by(self, shingles: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct labels of build-side sets that meet the Jaccard threshold."""
        overlap = np.bitwise_count(self._bits & self._as_bits(shingles)).sum(
            axis=1, dtype=np.int64
        )
        is_match = 100 * overlap >= self._percent * (
            self._sizes + len(shingles) - overlap
        )
        return np.unique(self.labels[is_match])

    def relabel(self, old_labels: np.ndarray, new_label: int) -> None:
        self.labels[np.isin(self.labels, old_labels)] = new_label

    def _as_bits(self, shingles: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        is_present = np.zeros(len(self._shingles) // 64 * 64 + 64, bool)
        is_present[indices[self._shingles[indices] == shingles]] = True
        return np.packbits(is_present).view(np.uint64)


def _link_partition(
    batches: Iterator[pa.RecordBatch], percent: int, among_hosts: bool
) -> Iterator[pa.RecordBatch]:
    link_fn = _clusters if among_hosts else _build_spanning_forest
    blocks = groupby(_iter_entries(batches), attrgetter(*BLOCK_KEYS))
    edges = (
        edge
        for _, entries in blocks
        for edge in link_fn(*_split_build_and_probe(entries, percent))
    )
    for edge_batch in batched(edges, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), ["label", "cluster"]
        )


def _clusters(
    hosts: _BuildSide, guests: Iterator[_BlockEntry]
) -> Iterator[tuple[int, int]]:
    for index, build_entry in enumerate(hosts.entries[:-1]):
        hosts.relabel(hosts.reached_by(build_entry.shingles), hosts.labels[index])
    for probe_entry in guests:
        hosts.relabel(hosts.reached_by(probe_entry.shingles), probe_entry.label)
    return zip([build_entry.label for build_entry in hosts.entries], hosts.labels)


def _build_spanning_forest(
    hosts: _BuildSide, guests: Iterator[_BlockEntry]
) -> Iterator[tuple[int, int]]:
    for probe_entry in guests:
        if (matches := hosts.reached_by(probe_entry.shingles)).size:
            hosts.relabel(matches, matches[0])
            yield from (
                (label, matches[0])
                for label in {probe_entry.label, *matches} - {matches[0]}
            )


def _split_build_and_probe(
    entries: Iterator[_BlockEntry], percent: int
) -> tuple[_BuildSide, Iterator[_BlockEntry]]:
    sides = (side for _, side in groupby(entries, attrgetter("guest")))
    return _BuildSide(list(next(sides)), percent), next(sides, iter(()))


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockEntry]:
    for batch in batches:
        *key_columns, shingle_column = batch.columns
        shingles = shingle_column.to_numpy(zero_copy_only=False)
        yield from map(
            _BlockEntry, *[column.to_pylist() for column in key_columns], shingles
        )
