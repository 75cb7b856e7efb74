"""Summary metrics for the weekly report notification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.measures import safe_divide, total
from duebook.operators import staffing
from duebook.operators.columns import create_literal_df
from duebook.operators.invoices import (
    with_age,
    with_days_to_pay,
    with_payer,
    with_service,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.layouts import (
    COLLECTED,
    LAYOUTS,
    OVERDUE,
    PENDING,
    UNSTAFFED,
    ReportLayout,
)
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, PAYERS, SERVICES
from duebook.sources.views import Source, open_views


def _report_item(layout: ReportLayout, days: Column) -> Column:
    return F.struct(F.lit(layout.name).alias("report"), days.alias("days"))


def _aggregate_items(items: DataFrame, *group_cols: str) -> DataFrame:
    return items.groupBy("report", *group_cols).agg(
        F.count("*").alias("items"),
        total().alias("amount"),
        F.sum("days").alias("days"),
        F.max("days").alias("longest"),
    )


def _build_invoice_items(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per invoice and ``report`` it qualifies for, with that report's ``days`` metric."""
    is_pending = rules.is_pending(settings)
    age_days = F.col("age_days")
    eligible_invoices = invoices.filter(
        is_pending | rules.is_collected_on_time(invoices, settings)
    )
    items = F.array(
        _report_item(OVERDUE, F.when(rules.is_overdue(invoices, settings), age_days)),
        _report_item(PENDING, F.when(is_pending, age_days)),
        _report_item(COLLECTED, F.when(~is_pending, F.col("days_to_pay"))),
    )
    enriched_invoices = with_age(with_days_to_pay(eligible_invoices), settings)
    return enriched_invoices.select(
        "os_id", "service_id", "amount", F.inline(items)
    ).filter(F.col("days").isNotNull())


def weekly_digest(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each report's invoice or service count, total amount, and mean and maximum days.

    The reports repeat an invoice for each tag, so summing their lines double-counts. The digest counts each once.
    Days are the age of a pending invoice, the days to pay of a collected invoice or the staffing gap of a service.
    """
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES, ASSIGNMENTS)
    by_service = _aggregate_items(
        with_payer(_build_invoice_items(views.invoices, settings), views.payers),
        "service_id",
    )
    unstaffed = staffing.build_unstaffed_report(
        views.services, views.assignments, settings
    )
    gap_items = unstaffed.withColumns(
        {"report": F.lit(UNSTAFFED.name), "days": F.col("gap_days"), "amount": F.lit(0)}
    )
    metrics = (
        with_service(by_service, views.services)
        .unionByName(_aggregate_items(gap_items), allowMissingColumns=True)
        .groupBy("report")
        .agg(
            F.sum("items").alias("items"),
            total().alias("amount"),
            safe_divide(F.sum("days"), F.sum("items")).alias("mean_days"),
            F.max("longest").alias("max_days"),
        )
    )
    titles = create_literal_df(
        spark,
        [{"report": name, "title": layout.title} for name, layout in LAYOUTS.items()],
    )
    digest = titles.join(metrics, "report", "left").fillna(0, ["items", "amount"])
    return digest.withColumn(
        "amount", F.when(F.col("report") != UNSTAFFED.name, F.col("amount"))
    )
