"""Export of the reports as spreadsheet-compatible files for the accountants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.joins import union_all
from duebook.operators.profiles import cell_counts
from duebook.plans.weekly.run import prepare_run
from duebook.settings import STANDARD, Settings
from duebook.sinks.archive import ReportArchive
from duebook.sinks.formats import CSV, resolve_format
from duebook.sinks.layouts import LAYOUTS
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.views import Source


def build_export_summary(formatted_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per report column with the report title, column header, and row, null and empty cell counts."""
    column_stats = union_all(
        cell_counts(report).withColumns(
            {"report": F.lit(name), "title": F.lit(LAYOUTS[name].title)}
        )
        for name, report in formatted_reports.items()
    )
    return column_stats.select(
        "report",
        "column_no",
        "title",
        "header",
        "row_count",
        "null_cells",
        "empty_cells",
    )


def report_bundle_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    file_format: str = CSV.name,
) -> DataFrame:
    """Write all four reports, including empty ones, with their headers to ``<output>/exports`` under the run date.

    Returns the export summary, computed by reading the written files back.
    """
    output_format = resolve_format(file_format)
    archive = ReportArchive(resolve_output_folder(spark, output) / "exports")
    bundle = archive.draft(
        prepare_run(spark, source, settings).reports, settings, output_format
    ).publish()
    return build_export_summary({name: bundle.report(name) for name in bundle.names})
