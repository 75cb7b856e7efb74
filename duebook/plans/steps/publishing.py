"""Steps covering a run's source scans, row counts, publish gate and sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.joins import union_all
from duebook.plans.weekly.export import build_export_summary, report_bundle_export
from duebook.plans.weekly.reports import overdue_invoices
from duebook.plans.weekly.run import compute_run_manifest, prepare_run
from duebook.plans.weekly.snapshot import control_figures
from duebook.settings import STANDARD, Settings
from duebook.sinks.archive import ReportArchive
from duebook.sinks.formats import PARQUET
from duebook.sinks.layouts import LAYOUTS, OVERDUE
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.views import Source, open_views


def scan_views(spark: SparkSession, source: Source) -> DataFrame:
    """Compute control totals for every declared column of the five weekly views, to reconcile against a snapshot."""
    return control_figures(open_views(spark, source))


def agg_run_counts(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Count the lines a run would extract for each report, before invalid dates are dropped. Nothing is published."""
    manifest = compute_run_manifest(spark, source, settings).to_frame(spark)
    return manifest.select(
        "run_date", "pending_in_years", "pending_all", "collected", "unstaffed"
    )


def agg_publish_gate(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return whether a run would publish and the two counts that determine it. Nothing is published."""
    manifest = compute_run_manifest(spark, source, settings).to_frame(spark)
    return manifest.select("run_date", "overdue", "collected", "publish")


def report_layout(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Preview the export summary: each report's title, headers and cell counts."""
    reports = prepare_run(spark, source, settings).reports
    return build_export_summary(
        {
            name: LAYOUTS[name].apply(report, settings)
            for name, report in reports.items()
        }
    )


def sink_report_bundle(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Export the four reports together as Parquet and return the export summary computed from the written files."""
    return report_bundle_export(spark, source, settings, output, PARQUET.name)


def sink_run_dated(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Write only the overdue report to ``<output>/overdue`` under the run date, and return the lines of all run dates."""
    archive = ReportArchive(resolve_output_folder(spark, output) / "overdue")
    archive.draft(
        {OVERDUE.name: overdue_invoices(spark, source, settings)}, settings
    ).publish()
    return union_all(
        run.report(OVERDUE.name)
        .toDF(*OVERDUE.columns)
        .select(F.lit(run.run_date).alias("run_date"), "*")
        for run in archive.runs()
    )
