"""How long each service has been without an assignee, and the staffing report built on that."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import format_day_first, days_until
from duebook.functions.text import format_client_name
from duebook.settings import Settings


def summarize_assignments(assignments: DataFrame) -> DataFrame:
    """One row per service: ``assignments``, ``latest_end`` and ``earliest_start``.

    Grouping comes before any join, so a service with very many assignments is reduced where they are read.
    """
    return (
        assignments.filter(F.col("service_id").isNotNull())
        .groupBy("service_id")
        .agg(
            F.count("*").alias("assignments"),
            F.max("end_date").alias("latest_end"),
            F.min("start_date").alias("earliest_start"),
        )
    )


def filter_awaiting_assignee(services: DataFrame, settings: Settings) -> DataFrame:
    """Active services of real clients that need an assignee and have none, each once."""
    in_scope = (
        rules.is_active(settings)
        & rules.has_real_client(settings)
        & rules.requires_assignee(settings)
    )
    waiting = services.filter(rules.is_unassigned() & in_scope)
    return waiting.select(
        "service_id", "client_id", "first_name", "surname", "activated"
    ).distinct()


def unstaffed_since() -> Column:
    """The day a gap is counted from: the latest end or, if no assignment ever ended, the activation."""
    return F.coalesce("latest_end", "activated")


def last_known_day() -> Column:
    """The day the report shows: the latest end or, if no assignment ever ended, the earliest start."""
    return F.coalesce("latest_end", "earliest_start")


def with_gap_days(
    services: DataFrame, summary: DataFrame, settings: Settings
) -> DataFrame:
    """Add the assignment summary and ``gap_days`` to services that occur once each."""
    history = services.join(summary, "service_id", "left")
    return history.withColumn(
        "gap_days", days_until(settings.run_date, unstaffed_since())
    )


def filter_over_gap_limit(
    services: DataFrame, summary: DataFrame, settings: Settings
) -> DataFrame:
    """Those of the services whose gap is longer than allowed."""
    return with_gap_days(services, summary, settings).filter(
        F.col("gap_days") > settings.max_gap_days
    )


def format_unstaffed_report(
    waiting: DataFrame, summary: DataFrame, settings: Settings
) -> DataFrame:
    """The staffing report's rows for services that await an assignee, in no order."""
    return filter_over_gap_limit(waiting, summary, settings).select(
        "service_id",
        format_client_name().alias("client"),
        format_day_first(last_known_day()).alias("last_end_date"),
        "gap_days",
    )


def build_unstaffed_report(
    services: DataFrame, assignments: DataFrame, settings: Settings
) -> DataFrame:
    """The whole staffing report, in no order."""
    return format_unstaffed_report(
        filter_awaiting_assignee(services, settings),
        summarize_assignments(assignments),
        settings,
    )


def sort_by_gap(report: DataFrame) -> DataFrame:
    """Ties go by service, which also lets a range of equal gaps be sorted by several tasks."""
    return report.orderBy("gap_days", "service_id")
