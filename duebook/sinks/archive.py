"""The archive of published reports, partitioned as ``run_date=<date>/attempt=<n>/report=<name>``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.session import run_concurrently
from duebook.settings import Settings
from duebook.sinks.attempts import (
    ATTEMPT,
    Attempt,
    DatePartitionedOutput,
    make_attempt_label,
)
from duebook.sinks.folders import Folder
from duebook.sinks.formats import PARQUET, FileFormat, resolve_format
from duebook.sinks.layouts import LAYOUTS

MANIFEST = "manifest"


def _report_folder(attempt: Attempt, name: str) -> Folder:
    return attempt.folder / f"report={name}"


def _report_metadata(
    name: str, formatted_df: DataFrame, file_format: FileFormat
) -> dict:
    return {
        "title": LAYOUTS[name].title,
        "format": file_format.name,
        "schema": formatted_df.schema.toDDL(),
    }


@dataclass(frozen=True)
class PublishedRun:
    """A read-only view of a committed set of reports."""

    run_date: date
    attempt: Attempt

    @cached_property
    def _reports(self) -> dict[str, dict]:
        return self.attempt.contents()["reports"]

    @property
    def names(self) -> list[str]:
        return [name for name in LAYOUTS if name in self._reports]

    def title(self, name: str) -> str:
        return self._reports[name]["title"]

    def folder(self, name: str) -> Folder:
        return _report_folder(self.attempt, name)

    def report(self, name: str) -> DataFrame:
        """Read a stored report, with its display headers as column names."""
        metadata = self._reports[name]
        return resolve_format(metadata["format"]).read(
            self.folder(name), metadata["schema"]
        )

    def manifest(self) -> DataFrame:
        folder = self.attempt.folder / MANIFEST
        return folder.spark.read.parquet(folder.path)


@dataclass
class DraftRun:
    """An uncommitted set of reports, not visible to readers until :meth:`publish`."""

    attempt: Attempt
    reports: Mapping[str, DataFrame]
    settings: Settings
    file_format: FileFormat
    _written: dict[str, dict] = field(default_factory=dict)

    def write(self, name: str) -> None:
        formatted_df = LAYOUTS[name].apply(self.reports[name], self.settings)
        self.file_format.write(formatted_df, _report_folder(self.attempt, name))
        self._written[name] = _report_metadata(name, formatted_df, self.file_format)

    def write_manifest(self, manifest_df: DataFrame) -> None:
        PARQUET.write(manifest_df, self.attempt.folder / MANIFEST)

    def publish(self, *extra_writes: Callable[[], object]) -> PublishedRun:
        """Write the remaining reports concurrently with ``extra_writes``, and commit if all of them succeed."""
        pending_writes = [
            partial(self.write, name)
            for name in self.reports
            if name not in self._written
        ]
        run_concurrently(self.attempt.folder.spark, *pending_writes, *extra_writes)
        self.attempt.complete({"reports": self._written})
        return PublishedRun(self.settings.run_date, self.attempt)


class ReportArchive:
    """Reports partitioned by run date. Republishing a date replaces that whole partition and no others."""

    def __init__(self, root: Folder):
        self._root = root
        self._dated = DatePartitionedOutput(root, "run_date")

    def draft(
        self,
        reports: Mapping[str, DataFrame],
        settings: Settings,
        file_format: FileFormat = PARQUET,
    ) -> DraftRun:
        return DraftRun(
            self._dated.on(settings.run_date).begin(), reports, settings, file_format
        )

    def run(self, run_date: date) -> PublishedRun | None:
        attempt = self._dated.on(run_date).newest()
        return attempt and PublishedRun(run_date, attempt)

    def runs(self) -> list[PublishedRun]:
        """Return the published runs, oldest first."""
        return [run for run in map(self.run, self._dated.dates()) if run]

    def newest(self) -> PublishedRun | None:
        return next(
            (run for run in map(self.run, reversed(self._dated.dates())) if run), None
        )

    def publish_series(
        self, name: str, df: DataFrame, run_dates: Sequence[date], settings: Settings
    ) -> DataFrame:
        """Publish one report for multiple dates in a single write, and return the stored rows.

        ``df`` must contain the report's columns and ``run_date``. A date without rows gets an empty report.
        """
        layout = LAYOUTS[name]
        headers = layout.headers(settings)
        label = make_attempt_label(
            max(self._dated.on(day).next_number() for day in run_dates)
        )
        formatted_df = df.select(*layout.columns, "run_date").toDF(*headers, "run_date")
        output_df = formatted_df.withColumns(
            {ATTEMPT: F.lit(label), "report": F.lit(name)}
        )
        output_df.write.mode("append").partitionBy(
            "run_date", ATTEMPT, "report"
        ).parquet(self._root.path)

        metadata = {
            "reports": {
                name: _report_metadata(name, formatted_df.drop("run_date"), PARQUET)
            }
        }
        paths = []
        for day in run_dates:
            attempt = self._dated.on(day).labelled(label)
            paths.append(_report_folder(attempt, name).create().path)
            attempt.complete(metadata)
        stored_df = (
            self._root.spark.read.schema(output_df.schema)
            .option("basePath", self._root.path)
            .parquet(*paths)
        )
        return stored_df.drop(ATTEMPT, "report").toDF(*layout.columns, "run_date")


def open_report_archive(root: Folder) -> ReportArchive:
    """Open the archive of weekly reports under an output folder."""
    return ReportArchive(root / "reports")
