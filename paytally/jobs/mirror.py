"""Maintain a mirror of a fact table by merging its change log (CDC)."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from paytally.functions.extra import EXTRACTED_COLUMNS, with_extracted
from paytally.operators.changelog import is_delete, latest_changes, get_unchanged_rows
from paytally.operators.frames import empty_frame, union_by_name
from paytally.operators.joins import split_by_key_filter
from paytally.periods import require_choice
from paytally.sources.schemas import CHANGE, ORDER_TABLES, SCHEMAS, parse_column_names
from paytally.stores import merged
from paytally.stores.sizing import DEFAULT_SIZING, PartitionSizing
from paytally.stores.versioned import Segment, VersionedTable


class OrderMirror:
    """The current rows of ``invoice`` or ``withdraw_engine``, partitioned by id range.

    Each row records the change that produced it, and deleted ids are kept as tombstones, so merges
    are idempotent and order-independent. A merge reads only the affected partitions and appends
    its changes. A partition is compacted once it has more than ``MAX_PIECES`` appended segments.

    Args:
        extracted: Store each order's card and issuer instead of its much larger JSON.
        parsed: Store card and issuer alongside the JSON, so readers do not have to parse it. An
            existing table keeps the setting it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        sizing: PartitionSizing = DEFAULT_SIZING,
        extracted: bool = False,
        parsed: bool = False,
    ):
        require_choice("table", name, ORDER_TABLES)
        extracted_fields = ", ".join(
            f"{column} string" for column in EXTRACTED_COLUMNS.values()
        )
        schema = (
            SCHEMAS[name].replace("extra string", extracted_fields)
            if extracted
            else SCHEMAS[name]
        )
        current_version = VersionedTable(spark, path, schema).version()
        self._parsed = (
            current_version.notes.get("parsed", False)
            if current_version.number
            else parsed
        )
        stored_schema = (
            f"{SCHEMAS[name]}, {extracted_fields}" if self._parsed else schema
        )
        self._columns = parse_column_names(stored_schema if parsed else schema)
        self._prepared = with_extracted if extracted or self._parsed else lambda df: df
        self.table = VersionedTable(
            spark, path, f"{CHANGE}, {stored_schema}", sizing.by_id_range(), ["id"]
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a snapshot. Does nothing if the table already exists."""
        base_version = self.table.version()
        if base_version.number == 0:
            initial_df = self._filled_up(self._prepared(snapshot_df))
            segments = self.table.stage(
                initial_df, gathered=self.table.are_gathered(snapshot_df)
            )
            self.table.publish(base_version, segments, parsed=self._parsed)

    def merge(self, changes_df: DataFrame) -> None:
        """Apply the changes that are newer than the stored rows; replayed changes write nothing."""
        self.publish(self.stage(changes_df))

    def stage(self, changes_df: DataFrame) -> list[Segment]:
        """Write the changes that are newer than the stored rows, without committing them."""
        # Detect new changes from two columns to avoid shuffling full rows that are already merged.
        incoming_segments = self.table.stage(
            self._filled_up(_get_latest_change_ids(changes_df, "change_id"))
        )
        if not incoming_segments:
            return []
        applied_df = _get_latest_change_ids(
            self._versions_of(incoming_segments).where("change_id IS NOT NULL"),
            "applied",
        )
        pending_ids_df = (
            self.table.read(incoming_segments)
            .join(applied_df, "id", "left")
            .where("applied IS NULL OR change_id > applied")
            .selectExpr("id", "true AS due")
        )
        candidates_df, _ = split_by_key_filter(changes_df, pending_ids_df.select("id"))
        new_changes_df = (
            latest_changes(candidates_df)
            .join(pending_ids_df, "id", "left")
            .where("due OR id IS NULL")
        )
        return self.table.stage(self._prepared(new_changes_df))

    def effect(self, staged_segments: list[Segment]) -> DataFrame:
        """Return the rows that the staged changes remove (``sign`` -1) and add (``sign`` 1)."""
        changes_df = self.table.read(staged_segments)
        replaced_df = latest_changes(self._versions_of(staged_segments)).join(
            changes_df, "id", "left_semi"
        )
        signed_dfs = [
            replaced_df.withColumn("sign", lit(-1)),
            changes_df.withColumn("sign", lit(1)),
        ]
        return (
            union_by_name(signed_dfs).where(~is_delete()).select(*self._columns, "sign")
        )

    def publish(self, staged_segments: list[Segment]) -> None:
        """Commit staged changes and compact the partitions with too many appended segments."""
        if not staged_segments:
            return
        base_version = self.table.version()
        delta_segments = self._appended() + staged_segments
        delta_counts = Counter(segment.partition for segment in delta_segments)
        segments_to_compact = [
            s
            for s in (*base_version.pieces, *staged_segments)
            if delta_counts[s.partition] > merged.MAX_PIECES
        ]
        compacted_segments = (
            self.table.stage(self._latest(segments_to_compact, delta_segments))
            if segments_to_compact
            else []
        )
        remaining_deltas = sorted(set(delta_segments) - set(segments_to_compact))
        self.table.publish(
            base_version,
            staged_segments + compacted_segments,
            segments_to_compact,
            appended=remaining_deltas,
            parsed=self._parsed,
        )

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        latest_df = self._latest(self.table.version().pieces, self._appended())
        return latest_df.where(~is_delete()).select(*self._columns)

    def _filled_up(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as nulls."""
        return union_by_name([df, empty_frame(self.table.spark, self.table.schema)])

    def _appended(self) -> list[Segment]:
        return [
            Segment(*entry) for entry in self.table.version().notes.get("appended", [])
        ]

    def _latest(
        self, segments: Sequence[Segment], delta_segments: list[Segment]
    ) -> DataFrame:
        """Return the latest row per id. Appended changes are always newer than compacted rows."""
        changes_df = self.table.read(sorted(set(segments) & set(delta_segments)))
        compacted_df = self.table.read(sorted(set(segments) - set(delta_segments)))
        return get_unchanged_rows(compacted_df, changes_df).unionByName(
            latest_changes(changes_df)
        )

    def _versions_of(self, staged_segments: list[Segment]) -> DataFrame:
        """Return all stored versions of the staged ids, possibly with a few false positives."""
        partition_segments = self.table.version().pieces_of(
            segment.partition for segment in staged_segments
        )
        return split_by_key_filter(
            self.table.read(partition_segments),
            self.table.read(staged_segments).select("id"),
        )[0]


def _get_latest_change_ids(changes_df: DataFrame, output_column: str) -> DataFrame:
    return changes_df.groupBy("id").agg(F.max("change_id").alias(output_column))
