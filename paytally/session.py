"""Helpers for Spark sessions and for storing intermediate results in the checkpoint directory."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

# Maps (session, config key) to the original value, followed by active overrides in entry order.
_setting_values: dict[tuple[SparkSession, str], dict[object, str]] = {}
_setting_lock = threading.Lock()


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Build a session with recommended settings, leaving master and sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("paytally")
    return builder.config(map=SETTINGS | (overrides or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Overlapping contexts may exit in any order."""
    token = object()
    with _setting_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        values = _setting_values.setdefault((spark, name), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _setting_lock:
            del values[token]
            if len(values) == 1:
                del _setting_values[spark, name]
            spark.conf.set(name, next(reversed(values.values())))


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent jobs can use idle cores.

    Waits for all calls to finish, then returns their results or raises the first error in input
    order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode, which
    runs on a single machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, or else the checkpoint directory."""
    return f"{_scratch_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet: slower than ``materialize``, but with known size statistics.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so in a loop they
    grow until planning stalls.
    """
    return _write_and_read_parquet(df, new_scratch_path(df.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as Parquet, then delete its intermediate tables."""
    result_path = new_scratch_path(spark, "result")
    with scratch_tables(spark):
        return _write_and_read_parquet(compute(), result_path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate tables to a scratch directory that is deleted on exit.

    Each call uses its own directory, and nothing outside it is deleted.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
