"""Merge-on-read tables for streaming upserts and increments."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paytally.operators.joins import filter_by_keys
from paytally.stores.versioned import Segment, VersionedTable

MAX_PIECES = 16


class StagedBatch(NamedTuple):
    """The rows of one batch, merged by key, and the segments that store them."""

    rows: DataFrame
    pieces: list[Segment]

    @property
    def partitions(self) -> list[str]:
        return [segment.partition for segment in self.pieces]


class MergedTable:
    """A table that combines rows by key using ``merge_fn``, such as last-write-wins or a sum.

    Merges append rows, so their cost scales with batch size rather than table size. A partition is
    compacted once it has more than ``MAX_PIECES`` segments; until then its rows are merged at
    ``read`` time.

    ``merge_fn`` must give the same result regardless of how its input was partially merged, and all
    rows that it may combine must share a partition.
    """

    def __init__(
        self, table: VersionedTable, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self._fold = merge_fn

    def read(
        self, partitions: Iterable[str] | None = None, needed: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the merged rows of the given partitions, or of all partitions by default.

        Args:
            needed: DataFrames of key values to filter by. Non-matching rows are excluded.
        """
        version = self.table.version()
        segments = (
            version.pieces if partitions is None else version.pieces_of(partitions)
        )
        uncompacted = _get_segments_to_compact(1, segments)
        compacted = sorted(set(segments) - set(uncompacted))

        def read_segments(selected: list[Segment]) -> DataFrame:
            return filter_by_keys(self.table.read(selected), needed if selected else ())

        if not uncompacted:
            return read_segments(compacted)
        return read_segments(compacted).unionByName(
            self._fold(read_segments(uncompacted))
        )

    def merge(
        self, df: DataFrame, batch_id: int | None = None, folded: bool = False
    ) -> StagedBatch:
        """Stage rows and publish them.

        Pass the stream's ``batch_id`` if the merge function is not idempotent. The id is committed
        together with the rows, so a batch replayed after a restart is detected and skipped.
        """
        metadata = self.table.version().notes
        if batch_id is not None and batch_id == metadata.get("batch_id"):
            return self._arrival([Segment(*segment) for segment in metadata["arrived"]])
        staged_batch = self.stage(df, folded)
        self.publish(staged_batch, batch_id)
        return staged_batch

    def stage(self, df: DataFrame, folded: bool = False) -> StagedBatch:
        """Write a batch without committing it, first merging by key unless ``folded`` is true."""
        return self._arrival(self.table.stage(df if folded else self._fold(df)))

    def publish(self, staged_batch: StagedBatch, batch_id: int | None = None) -> None:
        """Commit a staged batch to the table."""
        base_version = self.table.version()
        new_segments = staged_batch.pieces
        to_compact = _get_segments_to_compact(
            MAX_PIECES, base_version.pieces_of(staged_batch.partitions) + new_segments
        )
        compacted = (
            self.table.stage(self._fold(self.table.read(to_compact)))
            if to_compact
            else []
        )
        self.table.publish(
            base_version,
            new_segments + compacted,
            to_compact,
            batch_id=batch_id,
            arrived=new_segments,
        )

    def _arrival(self, pieces: list[Segment]) -> StagedBatch:
        return StagedBatch(self.table.read(pieces), pieces)


def _get_segments_to_compact(count: int, pieces: Sequence[Segment]) -> list[Segment]:
    segment_counts = Counter(segment.partition for segment in pieces)
    return [segment for segment in pieces if segment_counts[segment.partition] > count]
