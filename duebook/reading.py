"""Readers for job outputs. Only committed results are returned."""

import os

from pyspark.sql import DataFrame, SparkSession

from duebook.sinks.archive import ReportArchive, open_report_archive
from duebook.sinks.attempts import read_table
from duebook.sinks.folders import Folder
from duebook.sinks.tables import TableSet


def published_reports(spark: SparkSession, output: str | os.PathLike) -> ReportArchive:
    """Return the archive of weekly runs published under an output folder."""
    return open_report_archive(Folder.at(spark, output))


def stored_table(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a table that is fully refreshed on each run, such as ``<output>/ledger``."""
    return read_table(Folder.at(spark, path))


def stored_tables(spark: SparkSession, path: str | os.PathLike) -> dict[str, DataFrame]:
    """Read the tables of a merge, stream or model (e.g. ``<output>/payer_balance``), keyed by table name."""
    tables = TableSet(Folder.at(spark, path))
    return {table.name: tables.read(table) for table in tables}
