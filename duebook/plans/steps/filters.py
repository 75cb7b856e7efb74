"""Filter steps that each apply a single report rule, independently of the others."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions import rules
from duebook.functions.dates import DateField
from duebook.settings import STANDARD, Settings
from duebook.sources.views import Source, open_views


def filter_issue_year(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return invoices issued in the report years."""
    invoices = open_views(spark, source).invoices
    return invoices.filter(rules.issued_in_years(invoices, settings)).select(
        "id", "issued"
    )


def filter_status_collated(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return pending invoices, using a case- and accent-insensitive status match."""
    return (
        open_views(spark, source)
        .invoices.filter(rules.is_pending(settings))
        .select("id", "status")
    )


def filter_status_any(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return fully or partially collected invoices."""
    return (
        open_views(spark, source)
        .invoices.filter(rules.is_collected(settings))
        .select("id", "status")
    )


def filter_sent(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with any value as their sent date, valid or not."""
    return (
        open_views(spark, source).invoices.filter(rules.was_sent()).select("id", "sent")
    )


def filter_paid_in_window(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return invoices paid between their sent date and their deadline."""
    invoices = open_views(spark, source).invoices
    return invoices.filter(rules.is_paid_in_window(invoices, settings)).select(
        "id", "sent", "paid"
    )


def filter_date_present(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with a populated issue date. The others are dropped without being recorded as rejects."""
    invoices = open_views(spark, source).invoices
    return invoices.filter(DateField.of(invoices, "issued").present()).select(
        "id", "issued"
    )


def filter_overdue(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return invoices older than the overdue threshold, regardless of status."""
    invoices = open_views(spark, source).invoices
    return invoices.filter(rules.is_past_due(invoices, settings)).select("id", "issued")


def filter_service_type(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return service rows whose type requires an assignee."""
    return (
        open_views(spark, source)
        .services.filter(rules.requires_assignee(settings))
        .select("service_id", "service_type")
    )


def filter_unassigned(spark: SparkSession, source: Source) -> DataFrame:
    """Return service rows without a current assignee."""
    return (
        open_views(spark, source)
        .services.filter(rules.is_unassigned())
        .select("service_id", "client_id")
    )


def filter_active(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the rows of active services."""
    return (
        open_views(spark, source)
        .services.filter(rules.is_active(settings))
        .select("service_id", "activated")
    )


def filter_excluded_client(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return service rows, excluding those with a placeholder or missing client."""
    return (
        open_views(spark, source)
        .services.filter(rules.has_real_client(settings))
        .select("service_id", "client_id")
    )
