"""Reconciliation of staffing and billing: staffed but unbilled months, and billed but unstaffed months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import month_end, list_month_ends
from duebook.functions.dates import calendar_months_between
from duebook.functions.measures import null_as_false
from duebook.operators import coverage
from duebook.operators.invoices import with_billed_month
from duebook.operators.joins import union_all
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, SERVICES, TYPED_INVOICES
from duebook.sources.views import Source, open_views


def unbilled_service_months(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    last_month: date | None = None,
) -> DataFrame:
    """Find lost revenue: months in which a service was staffed but has no non-void invoice.

    The previous month is still being billed, so by default the check ends with the month before it.
    """
    views = open_views(spark, source, INVOICES, TYPED_INVOICES, SERVICES, ASSIGNMENTS)
    last_day = month_end(last_month) if last_month else month_end(settings.run_date, -2)
    clamped_bounds = {
        "first_day": F.greatest("first_day", F.lit(settings.first_day)),
        "last_day": F.least("last_day", F.lit(last_day)),
    }
    clients = views.services.select("service_id", "client_id").distinct()
    intervals = (
        coverage.get_staffed_intervals(views.assignments)
        .join(clients, "service_id")
        .withColumns(clamped_bounds)
    )
    start = F.col("first_day")
    end = F.col("last_day")
    month = F.col("month_start")
    staffed = (
        intervals.filter(start <= end)
        .withColumn(
            "months_on",
            F.explode(F.sequence(F.lit(0), calendar_months_between(start, end))),
        )
        .withColumn(
            "month_start", F.add_months(F.trunc(start, "month"), F.col("months_on"))
        )
        .groupBy("service_id", "month_start", "client_id")
        .agg(
            F.sum(
                F.datediff(F.least(end, F.last_day(month)), F.greatest(start, month))
                + 1
            ).alias("staffed_days")
        )
    )
    invoice_views = (views.invoices, views.typed_invoices)
    invoices = union_all(
        view.select("service_id", "period", "status") for view in invoice_views
    )
    not_void = ~null_as_false(rules.has_status(settings, settings.void_status))
    checked_periods = [
        f"{day:%m-%Y}" for day in list_month_ends(settings.first_day, last_day)
    ]
    billed = (
        invoices.filter(F.col("period").isin(checked_periods) & not_void)
        .drop("status")
        .distinct()
    )
    unbilled = staffed.withColumn("period", F.date_format(month, "MM-yyyy")).join(
        billed, billed.columns, "left_anti"
    )
    return unbilled.select(
        "service_id", "month_start", "client_id", F.col("staffed_days").cast("int")
    )


def billed_while_unstaffed(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Find pending or collected invoices that a payer could dispute because the entire billed month was unstaffed.

    Only services that require an assignee are checked. Each row includes the nearest staffed days before and after.
    """
    views = open_views(spark, source, INVOICES, SERVICES, ASSIGNMENTS)
    services = views.services.filter(
        rules.has_real_client(settings) & rules.requires_assignee(settings)
    )
    vacancies = coverage.find_vacancies(
        services.select("service_id").distinct(), views.assignments
    )
    invoices = with_billed_month(
        views.invoices.filter(rules.is_pending_or_collected(settings))
    )
    unstaffed_invoices = coverage.join_vacant_months(invoices, vacancies)
    return unstaffed_invoices.select(
        "id", "service_id", "period", "amount", "previous_end", "next_start"
    )
