"""Temporary staging tables in the shared folder configured by ``spark.checkpoint.dir``."""

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from duebook.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

OutputPath = str | os.PathLike | None

_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. The checkpoint setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='duebook-')}"


def _unique_folder(spark: SparkSession) -> Folder:
    return Folder.at(spark, get_shared_root(spark)) / f"duebook-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is deleted when the application exits."""
    return _unique_folder(spark).create_until_exit()


def resolve_output_folder(spark: SparkSession, output: OutputPath) -> Folder:
    """Return the job's output folder, or a scratch folder for a trial run if ``output`` is None."""
    return create_scratch_folder(spark) if output is None else Folder.at(spark, output)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets that option."""
    with _active_writers_lock:
        owns_setting = (
            spark in _active_writers
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _active_writers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _active_writers_lock:
            if owns_setting:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _materialize(folder: Folder, rows: DataFrame, *partition_by: str) -> DataFrame:
    with _shuffle_cleanup_enabled(folder.spark):
        return (folder / "rows").store(rows, *partition_by)


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and return the staged table.

    Unlike caching, this survives executor loss, truncates lineage and gives the planner accurate size statistics.
    Upstream shuffle files are deleted immediately, so they don't accumulate on disk over the course of a job.
    """
    return _materialize(create_scratch_folder(rows.sparkSession), rows, *partition_by)


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table when the block exits, so long-running jobs don't accumulate files."""
    with _unique_folder(rows.sparkSession).create_for_a_while() as folder:
        yield _materialize(folder, rows, *partition_by)


class IterationStager:
    """Stages each iteration of a loop, then deletes the previous one. An iteration may read only its predecessor."""

    def __init__(self):
        self._free_latest: Callable[[], object] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = _unique_folder(rows.sparkSession)
        cleanup = folder.create_until_freed()
        stored_df = _materialize(folder, rows)
        self._free_latest()
        self._free_latest = cleanup
        return stored_df
