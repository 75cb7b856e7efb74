"""Steps that transform invoices into report lines."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.text import format_client_name
from duebook.operators import reports
from duebook.operators.invoices import join_service_rows, join_tag_rows, with_payer
from duebook.plans.weekly.reports import (
    build_report_lines_with_ages,
    build_report_lines,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.layouts import OVERDUE
from duebook.sources.schemas import INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views


def join_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Join invoices to their payer's name, dropping those without a matching payer."""
    views = open_views(spark, source, INVOICES, PAYERS)
    return with_payer(views.invoices, views.payers).select("id", "os_id", "payer")


def join_service(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join invoices to services to add the client's names, producing one row per matching service row."""
    views = open_views(spark, source, INVOICES, SERVICES)
    return join_service_rows(views.invoices, views.services).select(
        "id", "service_id", "first_name", "surname"
    )


def join_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Left join invoices to tags, repeating the full amount for each tag row. Untagged invoices get a null tag."""
    views = open_views(spark, source, INVOICES, TAGS)
    return join_tag_rows(views.invoices, views.tags).select("id", "amount", "tag")


def name_display(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Format each service row's client name as in the invoice reports, with a placeholder for missing parts."""
    return open_views(spark, source).services.select(
        "service_id", format_client_name(settings.null_name_text).alias("client")
    )


def project_pending(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the extracted pending lines, before date parsing."""
    return reports.filter_pending_lines(build_report_lines(spark, source), settings)


def project_collected(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the extracted lines that were collected on time, before the report layout is applied."""
    return reports.filter_collected_lines(build_report_lines(spark, source), settings)


def project_annotation(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the extracted pending lines with a blank annotation column for the accountants."""
    return reports.with_annotation(project_pending(spark, source, settings))


def age_invoices(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    older_than: int | None = None,
) -> DataFrame:
    """Return pending lines from any year that have a parseable issue date, with their ages, in the report layout.

    If ``older_than`` is set, keep only lines older than that many days and add the blank annotation column.
    """
    lines = reports.pending_report(
        build_report_lines_with_ages(spark, source, settings), settings
    )
    if older_than is None:
        return lines
    return reports.with_annotation(lines.filter(lines.age_days > older_than)).select(
        *OVERDUE.columns
    )
