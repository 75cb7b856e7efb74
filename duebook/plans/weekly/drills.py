"""Rerun, publish gate and failure recovery drills for the weekly run, using real data and the cluster's storage.

Each drill runs in a new scratch folder and returns the resulting archive state as a reader would see it.
"""

import threading
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.columns import create_literal_df
from duebook.operators.joins import union_all
from duebook.plans.weekly.run import MANIFEST_COUNTS, weekly_run
from duebook.session import map_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.archive import PublishedRun, open_report_archive
from duebook.sinks.folders import Folder
from duebook.sinks.formats import PARQUET, FileFormat
from duebook.sinks.layouts import LAYOUTS
from duebook.sinks.scratch import create_scratch_folder
from duebook.sources.schemas import WEEKLY_VIEWS
from duebook.sources.views import Source, open_views

WEEK = timedelta(weeks=1)


class SimulatedFailure(Exception):
    """Raised by the restart drill to interrupt a run deliberately."""


@dataclass(frozen=True)
class FaultInjectingFormat(FileFormat):
    """A file format that simulates a storage outage by failing every write after the first two."""

    writes_left: threading.Semaphore = field(
        default_factory=lambda: threading.Semaphore(2)
    )

    def write(self, df: DataFrame, folder: Folder) -> None:
        if not self.writes_left.acquire(blocking=False):
            raise SimulatedFailure(folder.path)
        super().write(df, folder)


def count_stored_rows(spark: SparkSession, run: PublishedRun | None) -> DataFrame:
    """Return the stored ``row_count`` of each ``report`` in a run, or null counts if ``run`` is None."""
    if run is None:
        return create_literal_df(
            spark,
            (
                {"report": name, "row_count": F.lit(None).cast("long")}
                for name in LAYOUTS
            ),
        )
    return union_all(
        run.report(name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in run.names
    )


def weekly_run_same_day_rerun(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Run last week and this week, then rerun this week with settings under which nothing is overdue.

    Shows that a rerun overwrites its own run date, even with an empty report, and leaves other dates unchanged.
    """
    views = open_views(spark, source, *WEEKLY_VIEWS)
    root = create_scratch_folder(spark)
    last_week_settings = settings.but(as_of=settings.as_of - WEEK)
    rerun_settings = settings.but(years=(settings.run_date.year,), overdue_days=365)

    def run_job(run_settings: Settings) -> None:
        weekly_run(spark, views, run_settings, root.path)

    def count_rows_for_date(run_date: date) -> DataFrame:
        counts = count_stored_rows(
            spark, open_report_archive(root).run(run_date)
        ).fillna(0)
        return counts.select(F.lit(run_date).alias("run_date"), "report", "row_count")

    map_concurrently(spark, run_job, [last_week_settings, settings])
    run_job(rerun_settings)
    return count_rows_for_date(last_week_settings.run_date).unionByName(
        count_rows_for_date(settings.run_date)
    )


def weekly_run_closed_gate(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    years_ahead: int = 4,
) -> DataFrame:
    """Run once for the current year and once for a future year with no invoices.

    Shows that a run publishes all four reports or none. ``stored_rows`` is null for an unpublished report.
    """
    views = open_views(spark, source, *WEEKLY_VIEWS)
    years = (settings.run_date.year, settings.run_date.year + years_ahead)

    def run_for_year(year: int) -> DataFrame:
        root = create_scratch_folder(spark)
        manifest = weekly_run(
            spark, views, settings.but(years=(year,)), root.path
        ).first()
        counts = ((name, manifest[column]) for name, column in MANIFEST_COUNTS.items())
        computed_counts = F.create_map(
            *(F.lit(item) for pair in counts for item in pair)
        )
        return count_stored_rows(
            spark, open_report_archive(root).run(settings.run_date)
        ).select(
            F.lit(year).alias("report_year"),
            "report",
            computed_counts[F.col("report")].cast("long").alias("computed_rows"),
            F.lit(manifest.publish).alias("publish"),
            F.col("row_count").alias("stored_rows"),
        )

    return union_all(map_concurrently(spark, run_for_year, years))


def weekly_run_restart(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Publish last week, fail this week's run after two report writes, then restart it from the beginning.

    Shows that publishing is atomic: readers see last week's reports until this week's are complete, with no cleanup needed.
    """
    views = open_views(spark, source, *WEEKLY_VIEWS)
    root = create_scratch_folder(spark)
    archive = open_report_archive(root)

    def count_latest_run_rows(stage_name: str) -> DataFrame:
        latest_run = archive.newest()
        run_date = F.lit(latest_run and latest_run.run_date).cast("date")
        counts = count_stored_rows(spark, latest_run).dropna()
        return counts.select(
            F.lit(stage_name).alias("stage"),
            "report",
            run_date.alias("run_date"),
            "row_count",
        )

    weekly_run(spark, views, settings.but(as_of=settings.as_of - WEEK), root.path)
    with suppress(SimulatedFailure):
        weekly_run(
            spark, views, settings, root.path, FaultInjectingFormat(PARQUET.name)
        )
    counts_after_failure = count_latest_run_rows("stopped")

    weekly_run(spark, views, settings, root.path)
    return counts_after_failure.unionByName(count_latest_run_rows("restarted"))
