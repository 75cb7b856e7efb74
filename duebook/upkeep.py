"""Maintenance for long-lived output folders: table compaction and finding obsolete data."""

import os
from collections.abc import Iterator

from pyspark.sql import SparkSession

from duebook.sinks.attempts import AttemptStore
from duebook.sinks.folders import Folder
from duebook.sinks.tables import STEPS, TableSet


def compact_tables(spark: SparkSession, folder: str | os.PathLike) -> None:
    """Compact each table of a merge or streaming job into a single part to speed up reads.

    If the job is running concurrently, whichever writer commits second fails, and no data is lost.
    """
    tables = TableSet(Folder.at(spark, folder))
    for table in list(tables):
        tables.compact(table)


def superseded_folders(spark: SparkSession, output: str | os.PathLike) -> list[str]:
    """List the folders under ``output`` that were superseded by newer results or orphaned by failed jobs.

    They are safe to delete once in-flight readers have finished; new readers won't need them.
    Don't delete by age alone, since a current table may consist mostly of very old parts.
    """
    return [
        folder.path for folder in _find_superseded_folders(Folder.at(spark, output))
    ]


def _find_superseded_folders(folder: Folder) -> Iterator[Folder]:
    if (folder / STEPS).exists():
        yield from TableSet(folder).superseded()
    elif AttemptStore(folder).all():
        yield from AttemptStore(folder).superseded()
    else:
        for child in folder.children():
            yield from _find_superseded_folders(child)
