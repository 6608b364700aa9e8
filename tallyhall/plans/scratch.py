"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhall.session import is_local_mode
from tallyhall.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_CACHE_SETTING = "spark.sql.hive.filesourcePartitionFileCacheSize"

_materialized_dfs: WeakSet[DataFrame] = WeakSet()
_scan_lock = Lock()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def mark_materialized(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` as already materialized: a plain scan that is as cheap to re-read as a checkpoint."""
    _materialized_dfs.add(rows)
    return rows


def materialize(rows: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint ``rows``, or only the given ``columns``, for a plan that reads them several times.

    DataFrames that are already materialized are not checkpointed again.
    """
    projected = rows.select(*columns) if columns else rows
    if rows in _materialized_dfs:
        return mark_materialized(projected)
    _get_checkpoint_dir(rows.sparkSession)
    return mark_materialized(projected.checkpoint())


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table, which lasts until the application exits, and read them back.

    Use this instead of `materialize` in loops: a checkpoint inherits the size estimate of its plan, which
    multiplies with every join, whereas a table gives the planner its actual size and is cheap to count.
    """
    return _read_scratch_table(
        rows.sparkSession, _write_scratch_table(rows), rows.schema
    )


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the scratch table when the block exits. It must not be read afterwards."""
    folder = _write_scratch_table(rows)
    try:
        yield _read_scratch_table(rows.sparkSession, folder, rows.schema)
    finally:
        Location(rows.sparkSession, folder).remove_scratch()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files as each action in the block ends, instead of waiting for garbage collection."""
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


class ScratchLog:
    """An append-only scratch table that lets a loop add rows without rewriting earlier batches."""

    def __init__(self, spark: SparkSession, schema: str):
        self._reader = spark.read.schema(schema)
        self._folders: list[str] = []

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a scan of the newly written batch."""
        self._folders.append(_write_scratch_table(rows))
        return mark_materialized(self._reader.parquet(self._folders[-1]))

    def read(self, skip_batches: int = 0) -> DataFrame:
        """Read all rows appended so far, excluding the first ``skip_batches`` batches."""
        return mark_materialized(self._reader.parquet(*self._folders[skip_batches:]))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _read_scratch_table(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a scratch table without the file listing cache, which would hold its listing in memory long after use."""
    with _scan_lock, _override_conf(spark, LISTING_CACHE_SETTING, "0"):
        return mark_materialized(spark.read.schema(schema).parquet(folder))


def _write_scratch_table(rows: DataFrame) -> str:
    folder = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    Location(rows.sparkSession, folder).remove_on_exit()
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temp directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (
        current_dir and current_dir.startswith(f"{Location(spark, configured_dir)}/")
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-"))
    return context.getCheckpointDir()
