"""Reports on late payments, on-time rates and payer slowdowns."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import explode_dates, list_mondays
from duebook.functions.dates import DateField
from duebook.functions.measures import safe_divide, total
from duebook.operators.invoices import (
    filter_pending_or_collected,
    get_payment_durations,
    with_days_to_pay,
    with_payer,
    with_service,
)
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import INVOICES, PAYERS, SERVICES
from duebook.sources.views import Source, open_views

RECENT_WEEKS = 4
BASELINE_WEEKS = 26


def collected_late(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the invoices issued in the report years that were paid after their deadline, with the days late."""
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES)
    invoices = views.invoices
    payments = get_payment_durations(
        invoices.filter(rules.issued_in_years(invoices, settings)), settings
    )
    late_payments = payments.filter(F.col("days_to_pay") > settings.collection_days)
    return with_service(with_payer(late_payments, views.payers), views.services).select(
        "id",
        "invoice_no",
        "payer",
        "amount",
        "sent_date",
        rules.payment_deadline("sent_date", settings).alias("deadline"),
        "paid_date",
        (F.col("days_to_pay") - settings.collection_days).alias("days_late"),
    )


def payer_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    year: int | None = None,
) -> DataFrame:
    """Rank all payers by their on-time payment rate for the invoices sent in ``year``.

    The year defaults to the last complete one. ``unclear`` counts collected invoices whose payment date is
    missing or precedes the sent date.
    """
    views = open_views(spark, source, INVOICES, PAYERS)
    sent_in_year = DateField.of(views.invoices, "sent").in_years(
        [year or settings.run_date.year - 1]
    )
    sent_invoices = with_days_to_pay(
        filter_pending_or_collected(views.invoices.filter(sent_in_year), settings)
    )
    days = F.col("days_to_pay")
    is_pending = F.col("pending")
    metrics = {
        "sent": F.count("*"),
        "on_time": F.count_if(days.between(0, settings.collection_days)),
        "late": F.count_if(days > settings.collection_days),
        "unclear": F.count_if(~is_pending & (days.isNull() | (days < 0))),
        "unpaid": F.count_if(is_pending),
        "unpaid_amount": total(where=is_pending),
    }
    payer_metrics = sent_invoices.groupBy("os_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    scorecard = views.payers.join(payer_metrics, "os_id", "left").fillna(
        0, list(metrics)
    )
    scorecard = scorecard.withColumn("on_time_rate", safe_divide("on_time", "sent"))
    # The unpartitioned window ranks only one row per payer, regardless of the number of invoices.
    rank = F.when(
        F.col("sent") > 0,
        F.rank().over(Window.orderBy(F.desc_nulls_last("on_time_rate"))),
    )
    return scorecard.withColumn("place", rank).select(
        "os_id",
        "payer",
        "sent",
        "on_time",
        "late",
        "unclear",
        "unpaid",
        "on_time_rate",
        "unpaid_amount",
        "place",
    )


def payer_slowdown(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    factor: Fraction = Fraction(5, 4),
    min_invoices: int = 5,
) -> DataFrame:
    """For each payer and Monday, compare the mean days to pay of the last four weeks with the preceding 26 weeks.

    ``slowing`` flags a recent mean above ``factor`` times the baseline mean, provided that both windows have
    at least ``min_invoices`` payments.
    """
    payments = get_payment_durations(
        open_views(spark, source).invoices, settings
    ).filter(F.col("os_id").isNotNull())
    # Clamp payments too old for any window into a single week, so their payer still appears in the output.
    floor_date = settings.first_day - timedelta(weeks=RECENT_WEEKS + BASELINE_WEEKS + 1)
    next_monday = F.next_day(F.greatest("paid_date", F.lit(floor_date)), "Monday")
    weekly_totals = payments.groupBy("os_id", next_monday.alias("next_monday")).agg(
        F.count("*").alias("invoices"), F.sum("days_to_pay").alias("days")
    )

    def sum_over_weeks(column: str, offset_weeks: int, num_weeks: int) -> Column:
        weeks_ago = F.datediff("run_date", "next_monday") / 7
        in_range = weeks_ago.between(offset_weeks, offset_weeks + num_weeks - 1)
        return F.sum(F.when(in_range, F.col(column)).otherwise(0))

    window_totals = (
        weekly_totals.withColumn(
            "run_date",
            explode_dates(list_mondays(settings.first_day, settings.run_date)),
        )
        .groupBy("os_id", "run_date")
        .agg(
            sum_over_weeks("invoices", 0, RECENT_WEEKS).alias("recent_invoices"),
            sum_over_weeks("days", 0, RECENT_WEEKS)
            .cast("decimal(19,0)")
            .alias("recent_sum"),
            sum_over_weeks("invoices", RECENT_WEEKS, BASELINE_WEEKS).alias(
                "base_invoices"
            ),
            sum_over_weeks("days", RECENT_WEEKS, BASELINE_WEEKS)
            .cast("decimal(19,0)")
            .alias("base_sum"),
        )
    )
    recent_count = F.col("recent_invoices")
    baseline_count = F.col("base_invoices")
    is_slower = (
        F.col("recent_sum") * baseline_count * factor.denominator
        > F.col("base_sum") * recent_count * factor.numerator
    )
    return window_totals.select(
        "os_id",
        "run_date",
        recent_count,
        safe_divide("recent_sum", recent_count).alias("recent_days"),
        baseline_count,
        safe_divide("base_sum", baseline_count).alias("base_days"),
        ((F.least(recent_count, baseline_count) >= min_invoices) & is_slower).alias(
            "slowing"
        ),
    )
