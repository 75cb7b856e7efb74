"""Business rules, each defined once as a predicate on the columns of :class:`duebook.Views`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import DateField
from duebook.functions.text import fold, matches_any
from duebook.settings import Settings


def has_status(settings: Settings, *statuses: str) -> Column:
    """Check whether the status is in ``statuses``. Canonical spellings skip the slower normalized comparison."""
    status = F.col("status")
    is_canonical = status.isin(*settings.standing_statuses, settings.void_status)
    return F.when(is_canonical, status.isin(*statuses)).otherwise(
        matches_any(status, statuses)
    )


def is_pending(settings: Settings) -> Column:
    return has_status(settings, settings.pending_status)


def is_collected(settings: Settings) -> Column:
    """Check whether the invoice is fully or partially paid."""
    return has_status(settings, *settings.collected_statuses)


def is_pending_or_collected(settings: Settings) -> Column:
    """Check whether the invoice is pending or collected, as opposed to void, written off or on hold."""
    return has_status(settings, *settings.standing_statuses)


def was_sent() -> Column:
    return F.col("sent").isNotNull()


def issued_in_years(invoices_df: DataFrame, settings: Settings) -> Column:
    return DateField.of(invoices_df, "issued").in_years(settings.years)


def has_invalid_issue_date(invoices_df: DataFrame) -> Column:
    """Check whether the issue date is populated but fails strict parsing."""
    issued = DateField.of(invoices_df, "issued")
    return issued.present() & issued.strict().isNull()


def is_past_due(invoices_df: DataFrame, settings: Settings) -> Column:
    """Check whether the invoice was issued more than ``overdue_days`` days ago, regardless of status."""
    return (
        DateField.of(invoices_df, "issued").age_days(settings.as_of)
        > settings.overdue_days
    )


def is_overdue(invoices_df: DataFrame, settings: Settings) -> Column:
    return (
        is_pending(settings)
        & issued_in_years(invoices_df, settings)
        & is_past_due(invoices_df, settings)
    )


def is_overdue_from_age(aged_df: DataFrame, settings: Settings) -> Column:
    """Evaluate :func:`is_overdue` using precomputed ``issue_date`` and ``age_days`` to avoid reparsing dates."""
    in_years = DateField.of(aged_df, "issued").may_be_in(settings.years) & F.year(
        "issue_date"
    ).isin(*settings.years)
    return is_pending(settings) & in_years & (F.col("age_days") > settings.overdue_days)


def first_overdue_day(issue_date: Column | str, settings: Settings) -> Column:
    return F.date_add(issue_date, settings.overdue_days + 1)


def payment_deadline(sent_date: Column | str, settings: Settings) -> Column:
    """Return the last date on which a payment counts as on time."""
    return F.date_add(sent_date, settings.collection_days)


def is_paid_in_window(invoices_df: DataFrame, settings: Settings) -> Column:
    """Check for payment between the sent date and the deadline, inclusive. A single comparison avoids parsing twice."""
    days_to_pay = F.datediff(
        DateField.of(invoices_df, "paid").lenient(),
        DateField.of(invoices_df, "sent").lenient(),
    )
    return F.floor(days_to_pay / (settings.collection_days + 1)) == 0


def is_collected_on_time(invoices_df: DataFrame, settings: Settings) -> Column:
    in_scope = (
        was_sent() & issued_in_years(invoices_df, settings) & is_collected(settings)
    )
    return in_scope & is_paid_in_window(invoices_df, settings)


def is_active(settings: Settings) -> Column:
    """Check whether the service is active. A null state yields false rather than null."""
    return F.col("state").eqNullSafe(settings.active_state)


def is_unassigned() -> Column:
    return F.col("assignee_id").isNull()


def requires_assignee(settings: Settings) -> Column:
    """Check whether the service type is non-null and not exempt from needing an assignee."""
    return F.col("service_type").isNotNull() & ~matches_any(
        "service_type", settings.excluded_types
    )


def has_real_client(settings: Settings) -> Column:
    """Check whether the service's client is non-null and not a placeholder."""
    return F.col("client_id").isNotNull() & ~F.col("client_id").isin(
        *settings.excluded_clients
    )


def normalized_service_type() -> Column:
    """Return the service type normalized for case, accents and padding, or an empty string if it is null."""
    return F.coalesce(fold("service_type"), F.lit("")).alias("service_type")
