"""Helpers for reading source tables as streams and running stream writers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paytally.sources.schemas import SCHEMAS

# A backlog is processed in micro-batches of this size, which limits reprocessing after a restart.
BATCH_BYTES = 256 << 30


def read_stream(
    spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` as a file stream with the declared schema."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFileAge="36500d", recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    # Use a glob so that the path can match either a single file or a directory.
    return reader.parquet(f"{source_dir}/{{{table}.parquet}}")


def build_foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], path: str
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each batch and checkpoints under ``path``."""
    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    return writer.option("checkpointLocation", f"{path}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
