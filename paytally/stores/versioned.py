"""Versioned Parquet tables with atomic commits.

Overwriting partitions in place is not atomic, and an interrupted write can lose rows that a patch
or a merge cannot recompute. Instead, Spark always writes to a new directory, and a small manifest
file then lists the directories that make up the table::

    <table>/data/<write id>/part=<partition>/*.parquet
    <table>/versions/000000000007.json

A failure before the manifest is written leaves the table unchanged, and a DataFrame stays pinned to
its version. Nothing is ever deleted; ``superseded`` lists what a retention policy may remove.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paytally.operators.frames import empty_frame
from paytally.session import limit_listing_parallelism, setting
from paytally.sources.files import Folder
from paytally.sources.schemas import parse_column_names
from paytally.stores.sizing import UNPARTITIONED, Partitioning

_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class Segment(NamedTuple):
    """The data directory produced by one write for one partition."""

    partition: str
    write_id: str


@dataclass(frozen=True)
class Version:
    """A table snapshot: its segments and the metadata committed with them."""

    number: int = 0
    pieces: tuple[Segment, ...] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    def pieces_of(self, partitions: Iterable[str]) -> list[Segment]:
        target_partitions = set(partitions)
        return [
            segment for segment in self.pieces if segment.partition in target_partitions
        ]


class VersionedTable:
    """A single-writer Parquet table with atomic commits.

    Args:
        schema: DDL of the stored columns.
        partitioning: Partitioning scheme. Only required for writes; must match across all writers.
        sort_by: Columns to sort rebalanced partitions by, which enables data skipping on read.

    Attributes:
        listeners: Callbacks invoked after each commit made through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning = UNPARTITIONED,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.listeners: list[Callable[[], None]] = []
        self._partitioning = partitioning
        self._sort_by = sort_by
        self._versions = Folder(spark, f"{path}/versions")
        self._latest = Version()

    def version(self) -> Version:
        """Return the latest version, or an empty one if the table does not exist yet."""
        # Long-running streams accumulate manifests, so list them once and then probe for new ones.
        number = self._latest.number or self._highest_listed()
        while self._versions.has(_format_version_file_name(number + 1)):
            number += 1
        if number != self._latest.number:
            manifest = json.loads(
                self._versions.read_text(_format_version_file_name(number))
            )
            segments = tuple(Segment(*segment) for segment in manifest["pieces"])
            self._latest = Version(number, segments, manifest["notes"])
        return self._latest

    def read(self, segments: Iterable[Segment] | None = None) -> DataFrame:
        """Read the given segments, defaulting to those of the latest version."""
        paths = list(
            map(self._folder, self.version().pieces if segments is None else segments)
        )
        if not paths:
            return empty_frame(self.spark, self.schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(*paths)

    def are_gathered(self, df: DataFrame) -> bool:
        """Check whether ``df`` is clustered by partition, so a shuffle would save few files."""
        files_df = df.selectExpr(
            "spark_partition_id() task", f"{self._partitioning.name} part"
        )
        is_clustered_expr = (
            "count(*) <= 2 * (count(DISTINCT task) + count(DISTINCT part))"
        )
        return files_df.distinct().selectExpr(is_clustered_expr).first()[0]

    def stage(self, df: DataFrame, gathered: bool = False) -> list[Segment]:
        """Write ``df`` to new segments, which are invisible to readers until committed.

        Rebalancing produces well-sized files and splits skewed partitions across tasks. Set
        ``gathered`` to skip that shuffle for clustered data, such as rows read from this table.
        """
        partition_expr = self.version().notes.get(
            "partitioned_by", self._partitioning.name
        )
        if partition_expr != self._partitioning.name:
            raise ValueError(
                f"{self.path} has another sizing: it is partitioned by {partition_expr}"
            )
        output_df = df.selectExpr(
            *parse_column_names(self.schema), f"{partition_expr} AS part"
        )
        if self._partitioning.gather:
            output_df = output_df if gathered else output_df.hint("rebalance", "part")
            output_df = output_df.sortWithinPartitions("part", *self._sort_by)
        write_id = uuid.uuid4().hex
        # Each file has a fixed overhead, so stop AQE from coalescing small writes into few tasks.
        with setting(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "1b"):
            output_df.write.partitionBy("part").parquet(f"{self.path}/data/{write_id}")
        return self._written(write_id)

    def publish(
        self,
        base: Version,
        add: Iterable[Segment] = (),
        remove: Iterable[Segment] = (),
        **metadata: Any,
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already done so."""
        metadata = {"partitioned_by": self._partitioning.name} | base.notes | metadata
        manifest = {
            "pieces": sorted({*base.pieces, *add} - set(remove)),
            "notes": metadata,
        }
        self._versions.create_text(
            _format_version_file_name(base.number + 1), json.dumps(manifest)
        )
        for listener in self.listeners:
            listener()

    def append(self, df: DataFrame) -> None:
        """Atomically append ``df`` to the table."""
        self.publish(self.version(), self.stage(df))

    def replace(self, df: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the given partitions (the whole table by default) with ``df``."""
        base = self.version()
        replaced = base.pieces if partitions is None else base.pieces_of(partitions)
        self.publish(base, self.stage(df), replaced)

    def superseded(self) -> list[str]:
        """List directories not referenced by the latest version, including in-progress writes."""
        active_segments = set(self.version().pieces)
        write_ids = Folder(self.spark, f"{self.path}/data").names()
        all_segments = [
            segment for write_id in write_ids for segment in self._written(write_id)
        ]
        return [
            self._folder(segment)
            for segment in all_segments
            if segment not in active_segments
        ]

    def _highest_listed(self) -> int:
        names = [name.removesuffix(".json") for name in self._versions.names()]
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def _written(self, write_id: str) -> list[Segment]:
        names = Folder(self.spark, f"{self.path}/data/{write_id}").names()
        return [
            Segment(n.removeprefix("part="), write_id)
            for n in names
            if n.startswith("part=")
        ]

    def _folder(self, segment: Segment) -> str:
        return f"{self.path}/data/{segment.write_id}/part={segment.partition}"


def _format_version_file_name(number: int) -> str:
    return f"{number:012d}.json"
