"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.files import FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs many similar plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Set by `temporary_scratch`. Context-local, so streams sharing a session each see their own value.
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tallystar").config(map=options).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Args:
        lasting: Exclude the path from cleanup by an enclosing `temporary_scratch` block.
    """
    parent_dir = (None if lasting else _run_folder.get()) or _get_checkpoint_dir(spark)
    return f"{parent_dir}/tallystar-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Consume its DataFrames before exiting."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir) as temp_dir:
        token = _run_folder.set(temp_dir)
        try:
            yield
        finally:
            _run_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitions, so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, waiting for all to finish before raising any error."""
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallystar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
