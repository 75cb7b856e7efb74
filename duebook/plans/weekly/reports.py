"""Standalone entry points for each weekly report."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import reports, staffing
from duebook.operators.invoices import invoice_lines, with_age
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import DatePartitionedOutput, replace_table
from duebook.sinks.folders import Folder
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.schemas import (
    ASSIGNMENTS,
    INVOICES,
    PAYERS,
    SERVICES,
    TAGS,
    TYPED_INVOICES,
    View,
)
from duebook.sources.views import Source, open_views


def build_report_lines(
    spark: SparkSession, source: Source, invoice_view: View = INVOICES
) -> DataFrame:
    """Join the invoices in the given view to their payer, service rows and tag rows."""
    views = open_views(spark, source, invoice_view, PAYERS, SERVICES, TAGS)
    return invoice_lines(
        views.table(invoice_view), views.payers, views.services, views.tags
    )


def build_report_lines_with_ages(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    invoice_view: View = INVOICES,
) -> DataFrame:
    """Build report lines with invoice ages. Ages are computed before the joins so that age filters can be pushed down."""
    views = open_views(spark, source, invoice_view, PAYERS, SERVICES, TAGS)
    return invoice_lines(
        with_age(views.table(invoice_view), settings),
        views.payers,
        views.services,
        views.tags,
    )


def rejects_folder(root: Folder, settings: Settings) -> Folder:
    """Return the run date's partition folder for lines rejected because of an unparseable issue date."""
    return (
        DatePartitionedOutput(root / "rejects", "run_date").on(settings.run_date).folder
    )


def overdue_invoices(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the overdue alert report: past-due pending invoices from the report years, one line per tag."""
    return reports.build_overdue_report(
        build_report_lines_with_ages(spark, source, settings), settings
    )


def pending_invoices(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the full aging report: pending invoices from any year. Future-dated invoices have a negative age."""
    return reports.pending_report(
        build_report_lines_with_ages(spark, source, settings), settings
    )


def collected_on_time(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the collections report: invoices from the report years that were fully or partially paid by their deadline."""
    return reports.build_collected_report(build_report_lines(spark, source), settings)


def unstaffed_services(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the staffing report: active services unassigned for longer than the gap limit, shortest gap first."""
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    return staffing.sort_by_gap(
        staffing.build_unstaffed_report(views.services, views.assignments, settings)
    )


def reject_bad_dates(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Quarantine pending lines that the aging reports skip because of an unparseable issue date, so they can be fixed."""
    rejected = reports.filter_rejected_lines(
        build_report_lines(spark, source), settings
    )
    return replace_table(
        rejects_folder(resolve_output_folder(spark, output), settings), rejected
    )


def pending_invoices_typed_dates(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the aging report from the typed view, computing ages at second precision and flagging overdue lines."""
    return reports.pending_report(
        build_report_lines_with_ages(spark, source, settings, TYPED_INVOICES),
        settings,
        flag_overdue=True,
    )


def collected_on_time_typed_dates(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Build the collections report from the typed view. A payment at any time on the deadline date is on time."""
    return reports.build_collected_report(
        build_report_lines(spark, source, TYPED_INVOICES), settings
    )
