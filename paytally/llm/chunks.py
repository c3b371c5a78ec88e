"""Run NumPy code on executors over size-bounded chunks of rows."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.session import get_checkpoint_dir
from paytally.sources.files import Folder

CHUNK_BYTES = 2 << 20
_TRANSFER_BYTES = 4 << 20

type Columns = Mapping[str, object]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to chunks of rows. It must return the columns of ``schema`` keyed by name.

    A chunk holds about ``chunk_bytes`` of the ``sized_by`` column plus one row, so task memory is
    bounded by the longest single text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    limit = chunk_bytes or CHUNK_BYTES

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in slice_by_size(
                pc.binary_length(batch[sized_by]).to_numpy(), limit
            ):
                yield pa.RecordBatch.from_pydict(func(batch[chunk_slice]), arrow_schema)

    return map_batches(df, process_chunks, schema)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``, keeping off-heap memory usage low.

    Spark sizes Arrow batches for short rows and holds several copies of each during transfer.
    This sets a small batch size for the rest of the session.
    """
    spark = df.sparkSession
    _ship_package(spark.sparkContext.applicationId)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _TRANSFER_BYTES)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string column; the inverse of ``to_binary_array``."""
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    binary_array = column.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


@cache
def _ship_package(application: str) -> None:
    """Distribute this library to an application's executors, which may not have it installed."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # The package was imported from an archive submitted with the job.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package.rglob("*.py"):
            archive.writestr(
                file.relative_to(package.parent).as_posix(), file.read_bytes()
            )
    spark = SparkSession.active()
    zip_name = f"{package.name}-{application}.zip"
    checkpoint_dir = get_checkpoint_dir(spark)
    Folder(spark, checkpoint_dir).create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{checkpoint_dir}/{zip_name}")
