"""Explain why records are excluded from the reports, using the same rules that build the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField
from duebook.functions.measures import first_matching_label, null_as_false
from duebook.operators.joins import lookup_join, with_match_flag
from duebook.operators.staffing import summarize_assignments, with_gap_days
from duebook.operators.tags import count_tags_per_invoice
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views


def overdue_exclusion_reasons(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the first rule that excludes each invoice from the overdue report, or its row count in that report.

    Most invoices are not pending, and those skip the joins.
    """
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES, TAGS)
    invoices = views.invoices
    is_pending = null_as_false(rules.is_pending(settings))
    not_pending = invoices.filter(~is_pending).select(
        "id", F.lit("not_pending").alias("reason")
    )

    service_row_counts = views.services.groupBy("service_id").agg(
        F.count("*").alias("service_rows")
    )
    pending = with_match_flag(
        invoices.filter(is_pending), views.payers, "os_id", "known_payer"
    )
    pending = lookup_join(pending, service_row_counts, "service_id", "left").join(
        count_tags_per_invoice(views.tags), "id", "left"
    )
    exclusion_rules = {
        "unknown_payer": ~F.col("known_payer"),
        "unknown_service": F.col("service_rows").isNull(),
        "no_date": ~DateField.of(invoices, "issued").present(),
        "bad_date": rules.has_invalid_issue_date(invoices),
        "other_year": ~rules.issued_in_years(invoices, settings),
        "not_due": ~rules.is_past_due(invoices, settings),
    }
    report_row_count = F.col("service_rows") * F.coalesce("tag_count", F.lit(1))
    pending_reasons = pending.withColumn(
        "reason", first_matching_label(exclusion_rules, "reported")
    ).select(
        "id",
        "reason",
        F.when(F.col("reason") == "reported", report_row_count)
        .otherwise(0)
        .alias("report_rows"),
    )
    return pending_reasons.unionByName(not_pending.withColumn("report_rows", F.lit(0)))


def unstaffed_exclusion_reasons(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each service's staffing gap and the first rule that excludes it from the staffing report.

    ``no_type``, ``no_client`` and ``no_date`` mark services that are excluded only because of a missing value.
    """
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    services = views.services.drop("first_name", "surname").distinct()
    exclusion_rules = {
        "inactive": ~rules.is_active(settings),
        "staffed": ~rules.is_unassigned(),
        "no_type": F.col("service_type").isNull(),
        "excluded_type": ~rules.requires_assignee(settings),
        "no_client": F.col("client_id").isNull(),
        "excluded_client": ~rules.has_real_client(settings),
        "no_date": F.col("gap_days").isNull(),
        "recent": F.col("gap_days") <= settings.max_gap_days,
    }
    return with_gap_days(
        services, summarize_assignments(views.assignments), settings
    ).select(
        "service_id",
        F.coalesce("assignments", F.lit(0)).alias("assignments"),
        "gap_days",
        first_matching_label(exclusion_rules, "reported").alias("reason"),
    )
