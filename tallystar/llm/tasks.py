"""Run Python over Arrow batches on the executors, with bounded memory and scratch space."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import RejectedInputError
from tallystar.llm import ragged
from tallystar.session import new_scratch_path, session_settings, temporary_scratch
from tallystar.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at once. Intermediate arrays use about twenty times as much memory.
CHUNK_BYTES = 1 << 21
# Minimum size counted per row, even for empty text. This caps the number of rows in a chunk.
MIN_ROW_BYTES = 64
# Maximum Arrow batch size sent from Spark to Python. Each task holds several copies off-heap.
BATCH_BYTES = 2_000_000

# Each step materializes its result, so its shuffle files can be deleted once it has run.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library importable on the workers."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, and would otherwise hold their peak memory between tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to chunks of rows, each with about `CHUNK_BYTES` in the `text` column."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows into chunks of up to `max_bytes` of `text`. An oversized row gets its own chunk."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), MIN_ROW_BYTES
        )
        for row_slice in ragged.slice_by_weight(sizes, max_bytes):
            size = sizes[row_slice].sum()
            if buffer and size > remaining_bytes:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
            buffer.append(batch[row_slice])
            remaining_bytes -= size
    if buffer:
        yield pa.concat_batches(buffer)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate tables and shuffle files."""
    folder = new_scratch_path(spark, "result")
    with temporary_scratch(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = build()
        result.write.parquet(folder)
    return spark.read.schema(result.schema).parquet(folder)


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create an output folder and return its absolute URI. Raise if it already has data files."""
    filesystem = FileSystem(spark, location)
    if filesystem.exists(location) and filesystem.data_files(location):
        raise RejectedInputError(f"{location} is not empty")
    filesystem.make_folder(location)
    return filesystem.absolute(location)


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    Readers never see partial output from a failed task, and a retry publishes to the same path.
    """
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def prepare_workers(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES` and ship this library to the workers."""
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_modules(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        folder = create_output_folder(
            spark, new_scratch_path(spark, "code", lasting=True)
        )
        uri = f"{folder}/{_PACKAGE}-code.zip"
        FileSystem(spark, uri).create(uri, buffer.getvalue())
        spark.sparkContext.addPyFile(uri)
        _shipped_contexts.add(spark.sparkContext)


def _iter_modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
