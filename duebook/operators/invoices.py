"""Invoice enrichment joins, derived columns and the base datasets shared by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField, period_start
from duebook.functions.measures import total
from duebook.operators.columns import with_columns_evaluated_once
from duebook.operators.joins import (
    can_broadcast,
    hot_keys,
    join_with_single_shuffle,
    skew_join,
    skew_left_join,
    lookup_join,
    prefilter_by_keys,
)
from duebook.settings import Settings

_DATE_SOURCE_COLUMNS = {
    "issue_date": "issued",
    "sent_date": "sent",
    "paid_date": "paid",
}
_CLIENT_NAME_COLUMNS = ("service_id", "first_name", "surname")


def with_payer(invoices: DataFrame, payers: DataFrame, how: str = "inner") -> DataFrame:
    """Add the payer name. By default, invoices with no matching payer are dropped."""
    return invoices.join(payers, "os_id", how)


def join_service_rows(
    invoices: DataFrame, services: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the client name columns, with one output row per matching service row. Unmatched invoices are dropped."""
    return skew_join(
        invoices,
        services.select(*_CLIENT_NAME_COLUMNS),
        "service_id",
        spread_by="id",
        keys_from=keys_from,
    )


def join_tag_rows(invoices: DataFrame, tags: DataFrame) -> DataFrame:
    """Left join invoices to their tag rows. An untagged invoice yields one row with a null tag."""
    return skew_left_join(invoices, tags, "id")


def invoice_lines(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, tags: DataFrame
) -> DataFrame:
    """Build the lines for the weekly reports. Each repeats the full invoice amount, so do not sum them.

    Client and payer names widen every row, so they are joined late, with the small payer table last.
    Tags are joined after services only if they can be broadcast, or if one invoice has so many tags that its lines
    would be shuffled back into a single task. Filters on the result are pushed down to the invoice scan.
    """
    if can_broadcast(tags) or hot_keys(tags, "id"):
        lines = join_tag_rows(join_service_rows(invoices, services), tags)
    else:
        lines = join_service_rows(
            join_tag_rows(invoices, tags), services, keys_from=invoices
        )
    return with_payer(lines, payers)


def build_lines_for_subset(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, tags: DataFrame
) -> DataFrame:
    """Build invoice lines for a small subset of invoices, shuffling only the matching services and tags."""
    return invoice_lines(
        invoices,
        payers,
        prefilter_by_keys(services, invoices, "service_id"),
        prefilter_by_keys(tags, invoices, "id"),
    )


def lines_of_many(
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    tags: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Build invoice lines, shuffling the invoices once instead of twice. Filter the input, not the result.

    Hot service keys are detected from ``keys_from``, if given. The unfiltered view is faster to sample.
    """
    if can_broadcast(services) or can_broadcast(tags) or hot_keys(tags, "id"):
        return invoice_lines(invoices, payers, services, tags)
    return with_payer(
        join_with_single_shuffle(
            invoices,
            services.select(*_CLIENT_NAME_COLUMNS),
            "service_id",
            tags,
            "id",
            keys_from,
        ),
        payers,
    )


def with_service(
    df: DataFrame, services: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add the given service columns, deduplicating first so that repeated service rows cause no fan-out."""
    return lookup_join(
        df, services.select("service_id", *columns).distinct(), "service_id", how
    )


def with_age(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Add ``issue_date`` and ``age_days``; both are null unless ``issued`` passes strict date parsing.

    Strings are parsed once. Prefer calling this before any join; input that already has ``age_days`` is unchanged.
    """
    if "age_days" in invoices.columns:
        return invoices
    issued = DateField.of(invoices, "issued")
    parsed = with_columns_evaluated_once(invoices, {"issue_date": issued.strict()})
    age_start = DateField.of(parsed, "issue_date") if issued.is_text else issued
    return parsed.withColumn("age_days", age_start.age_days(settings.as_of))


def with_dates(invoices: DataFrame, *names: str) -> DataFrame:
    """Add leniently parsed ``issue_date``, ``sent_date`` and ``paid_date``, or only those in ``names``."""
    date_columns = {
        name: DateField.of(invoices, _DATE_SOURCE_COLUMNS[name]).lenient()
        for name in names or _DATE_SOURCE_COLUMNS
    }
    return with_columns_evaluated_once(invoices, date_columns)


def with_days_to_pay(invoices: DataFrame) -> DataFrame:
    """Add ``sent_date``, ``paid_date`` and ``days_to_pay``, the number of days from sending to payment."""
    parsed = with_dates(invoices, "sent_date", "paid_date")
    return parsed.withColumn("days_to_pay", F.datediff("paid_date", "sent_date"))


def with_billed_month(invoices: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the billing period; null unless the period is a valid ``MM-YYYY``."""
    return with_columns_evaluated_once(
        invoices, {"month_start": period_start("period")}
    )


def get_overdue_with_payer(
    invoices: DataFrame, payers: DataFrame, settings: Settings
) -> DataFrame:
    """Return overdue invoices with their age and payer, without joining services."""
    aged = with_age(invoices, settings)
    return with_payer(aged.filter(rules.is_overdue_from_age(aged, settings)), payers)


def get_distinct_overdue_invoices(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per invoice on the overdue report, with its age and payer."""
    return with_service(get_overdue_with_payer(invoices, payers, settings), services)


def aggregate_overdue_by_client(
    invoices: DataFrame, payers: DataFrame, services: DataFrame, settings: Settings
) -> DataFrame:
    """Return overdue ``invoices``, ``amount`` and ``max_age_days`` per client, pre-aggregating before the service join."""
    service_totals = (
        get_overdue_with_payer(invoices, payers, settings)
        .groupBy("service_id")
        .agg(*debt_aggregates())
    )
    totals_with_client = with_service(
        service_totals, services.filter(F.col("client_id").isNotNull()), "client_id"
    )
    return totals_with_client.groupBy("client_id").agg(*debt_rollup_aggregates())


def debt_aggregates() -> list[Column]:
    """Return aggregate expressions for the invoice count, total amount and maximum age."""
    return [
        F.count("*").alias("invoices"),
        total().alias("amount"),
        F.max("age_days").alias("max_age_days"),
    ]


def debt_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`debt_aggregates` results to a coarser grain."""
    return [
        F.sum("invoices").alias("invoices"),
        total().alias("amount"),
        F.max("max_age_days").alias("max_age_days"),
    ]


def filter_pending_or_collected(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return pending and collected invoices, with a ``pending`` flag.

    The status takes precedence over the dates: ``paid`` is set to null for pending invoices.
    """
    flagged = invoices.filter(rules.is_pending_or_collected(settings)).withColumn(
        "pending", rules.is_pending(settings)
    )
    return flagged.withColumn("paid", F.when(~F.col("pending"), F.col("paid")))


def get_payment_durations(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return collected invoices paid on or after their sent date, with ``days_to_pay``."""
    return with_days_to_pay(invoices.filter(rules.is_collected(settings))).filter(
        F.col("days_to_pay") >= 0
    )


def get_ledger_invoices(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return the invoices that can be posted to a payer's ledger.

    These have a payer, an amount and an issue date, and are either pending or paid in full on a
    known date no earlier than the issue date.
    """
    has_required_fields = (
        F.col("os_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("issue_date").isNotNull()
    )
    has_valid_dates = F.col("pending") | (F.col("paid_date") >= F.col("issue_date"))
    valid_invoices = with_dates(
        filter_pending_or_collected(invoices, settings), "issue_date", "paid_date"
    ).filter(has_required_fields & has_valid_dates)
    return valid_invoices.select("id", "os_id", "amount", "issue_date", "paid_date")
