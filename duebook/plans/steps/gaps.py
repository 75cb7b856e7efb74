"""Steps that transform services and their assignments into the staffing report."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import format_day_first
from duebook.functions.text import format_client_name
from duebook.operators import staffing
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import ASSIGNMENTS, SERVICES
from duebook.sources.views import Source, open_views


def _load_services_and_assignment_summary(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated services, without the report's filters, and the summary of all assignments."""
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    return views.services.select(
        "service_id", "activated"
    ).distinct(), staffing.summarize_assignments(views.assignments)


def agg_latest_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest assignment end date for each service."""
    return staffing.summarize_assignments(open_views(spark, source).assignments).select(
        "service_id", "latest_end"
    )


def agg_representative_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest assignment start date for each service, the fallback when no assignment has ended."""
    return staffing.summarize_assignments(open_views(spark, source).assignments).select(
        "service_id", "earliest_start"
    )


def join_assignments(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Join each service to its assignment summary (null if it has no assignments) and compute its gap."""
    return staffing.with_gap_days(
        *_load_services_and_assignment_summary(spark, source), settings
    )


def coalesce_anchor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date each service's gap is counted from and the date displayed. They differ if no assignment has ended."""
    return join_assignments(spark, source).select(
        "service_id",
        staffing.unstaffed_since().alias("counted_from"),
        staffing.last_known_day().alias("shown"),
    )


def date_diff_days(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each service's gap in calendar days, which is negative if counted from a future date."""
    return join_assignments(spark, source, settings).select("service_id", "gap_days")


def date_format_text(spark: SparkSession, source: Source) -> DataFrame:
    """Format each service's last known date as in the staffing report."""
    formatted_date = format_day_first(staffing.last_known_day())
    return join_assignments(spark, source).select(
        "service_id", formatted_date.alias("last_end_date")
    )


def name_concat(spark: SparkSession, source: Source) -> DataFrame:
    """Format each service row's client name as in the staffing report, returning null if any part is missing."""
    return open_views(spark, source).services.select(
        "service_id", format_client_name().alias("client")
    )


def having_gap(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return services whose gap exceeds the limit, regardless of state, type or client."""
    return staffing.filter_over_gap_limit(
        *_load_services_and_assignment_summary(spark, source), settings
    ).select("service_id", "gap_days")


def sort_gap_days(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return all services whose gap exceeds the limit, sorted as in the staffing report."""
    return staffing.sort_by_gap(having_gap(spark, source, settings))
