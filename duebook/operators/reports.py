"""The pending, overdue and collected reports and their rejected records, built from joined invoice lines.

Each date column may be a string, date or timestamp, and the input may be a batch or streaming DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField
from duebook.functions.measures import first_matching_label
from duebook.functions.text import format_client_name
from duebook.operators.invoices import with_age
from duebook.settings import Settings
from duebook.sinks.layouts import COLLECTED, OVERDUE, PENDING

_DETAIL_COLUMNS = ("status", "period", "payer", "first_name", "surname", "notes", "tag")


def filter_pending_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the lines of pending invoices, without parsing or validating dates."""
    return lines.filter(rules.is_pending(settings)).select(
        "invoice_no", "amount", "issued", "sent", *_DETAIL_COLUMNS
    )


def filter_collected_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the lines of invoices issued in the report years and collected on time."""
    on_time_lines = lines.filter(rules.is_collected_on_time(lines, settings))
    return on_time_lines.select(
        "invoice_no", "amount", "issued", "sent", "paid", *_DETAIL_COLUMNS
    )


def with_annotation(lines: DataFrame) -> DataFrame:
    """Add the blank column that accountants fill in by hand."""
    return lines.withColumn("annotation", F.lit(""))


def with_aging_columns(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add the aging report columns, dropping lines without a parseable issue date."""
    valid_lines = with_age(lines, settings).filter(F.col("issue_date").isNotNull())
    return valid_lines.withColumns(
        {
            "sent_date": F.col("sent"),
            "client": format_client_name(settings.null_name_text),
        }
    )


def pending_report(
    lines: DataFrame, settings: Settings, flag_overdue: bool = False
) -> DataFrame:
    """Build the report of pending lines with their age, optionally flagging those also on the overdue report."""
    pending = with_aging_columns(lines.filter(rules.is_pending(settings)), settings)
    flag_columns = (
        [rules.is_overdue_from_age(pending, settings).alias("overdue")]
        if flag_overdue
        else []
    )
    return pending.select(*PENDING.columns, *flag_columns)


def build_overdue_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the report of pending lines from the report years that are past due."""
    aged = with_aging_columns(lines, settings)
    return with_annotation(
        aged.filter(rules.is_overdue_from_age(aged, settings))
    ).select(*OVERDUE.columns)


def build_collected_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the report of lines collected on time."""
    return format_collected_report(filter_collected_lines(lines, settings), settings)


def format_collected_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Format lines that were collected on time. Dates are shown as entered; timestamps are truncated to dates."""
    display_columns = {
        "issue_date": DateField.of(lines, "issued").without_time(),
        "sent_date": DateField.of(lines, "sent").without_time(),
        "paid_date": DateField.of(lines, "paid").without_time(),
        "client": format_client_name(settings.null_name_text),
    }
    return with_annotation(lines.withColumns(display_columns)).select(
        *COLLECTED.columns
    )


def filter_rejected_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return pending lines whose issue date is present but invalid, with the raw value and rejection reason."""
    issued = DateField.of(lines, "issued")
    reason = first_matching_label(
        {"text_beside_issue_date": issued.lenient().isNotNull()},
        "unreadable_issue_date",
    )
    rejected = filter_pending_lines(lines, settings).filter(
        rules.has_invalid_issue_date(lines)
    )
    return rejected.select(
        "invoice_no",
        issued.value.cast("string").alias("raw_value"),
        reason.alias("reason"),
    )
