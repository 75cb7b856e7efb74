"""Weekly cash collections forecast per payer."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import days_until
from duebook.functions.measures import total, integer_divide
from duebook.operators.invoices import filter_pending_or_collected, with_days_to_pay
from duebook.plans.models.results import publish
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, stage
from duebook.sources.views import Source, open_views

# Weight, in invoice-weeks at risk, of the pooled hazard rate when smoothing each payer's own rate.
PRIOR_WEIGHT = 3


def aggregate_payment_waits(
    cutoff: date, invoices: DataFrame, settings: Settings, weeks: int
) -> DataFrame:
    """Aggregate invoices sent before the cutoff by payer and full weeks outstanding (``waited``).

    Each invoice is either paid before the cutoff or right-censored (``is_open``). Only ``paid_in_week`` holds
    information from after the cutoff.
    """
    invoices_with_durations = with_days_to_pay(
        filter_pending_or_collected(
            invoices.filter(F.col("os_id").isNotNull() & (F.col("amount") > 0)),
            settings,
        )
    )
    valid_invoices = invoices_with_durations.filter(
        (F.col("sent_date") < cutoff) & (F.col("pending") | (F.col("days_to_pay") >= 0))
    )
    days_after_cutoff = -days_until(cutoff, "paid_date")
    is_open = F.col("pending") | (days_after_cutoff >= 0)
    days_outstanding = F.when(is_open, days_until(cutoff, "sent_date")).otherwise(
        F.col("days_to_pay")
    )
    return valid_invoices.groupBy(
        "os_id",
        is_open.alias("is_open"),
        integer_divide(days_outstanding, 7).alias("waited"),
        F.when(
            days_after_cutoff.between(0, 7 * weeks - 1),
            integer_divide(days_after_cutoff, 7),
        ).alias("paid_in_week"),
    ).agg(F.count("*").alias("invoices"), total().alias("amount"))


def estimate_weekly_hazards(durations: DataFrame, oldest_week: int) -> DataFrame:
    """Estimate each payer's hazard rates (``chances``): the probability an open invoice is paid at each age in weeks."""
    age = F.col("age")
    weeks_outstanding = F.col("waited")
    was_paid = ~F.col("is_open")
    max_age = F.lit(oldest_week)
    paid_at_age = (was_paid & (F.least(weeks_outstanding, max_age) == age)).cast("int")
    exposure_from_age = F.greatest(
        weeks_outstanding + was_paid.cast("int") - age, F.lit(0)
    )
    exposure_at_age = F.when(age == max_age, exposure_from_age).otherwise(
        F.least(exposure_from_age, F.lit(1))
    )
    payer_counts = (
        durations.withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
        .groupBy("os_id", "age")
        .agg(
            F.sum(F.col("invoices") * paid_at_age).alias("paid"),
            F.sum(F.col("invoices") * exposure_at_age).alias("seen"),
        )
    )
    pooled_hazards = payer_counts.groupBy("age").agg(
        (F.sum("paid") / (F.sum("seen") + 1)).alias("pooled")
    )
    smoothed_hazard = (F.col("paid") + PRIOR_WEIGHT * F.col("pooled")) / (
        F.col("seen") + PRIOR_WEIGHT
    )
    hazards_by_age = F.sort_array(
        F.collect_list(F.struct("age", smoothed_hazard.alias("chance")))
    )
    return (
        payer_counts.join(pooled_hazards, "age")
        .groupBy("os_id")
        .agg(hazards_by_age["chance"].alias("chances"))
    )


def _evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    actual = F.col("actual").cast("double")
    return forecasts.agg(
        F.count("*").alias("tested"),
        F.sqrt(F.avg((actual - F.col("forecast")) ** 2)).alias(
            "root_mean_squared_error"
        ),
        F.sqrt(F.avg(actual**2)).alias("baseline_error"),
    )


def collections_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    cutoff: date | None = None,
    weeks: int = 8,
    oldest_week: int = 52,
) -> DataFrame:
    """Forecast collections from each payer's open invoices for each week after ``cutoff``, alongside the actuals.

    Each week applies the payer's historical hazard rate for the invoice's age; ages of ``oldest_week`` and above
    share one rate. The cutoff defaults to ``weeks`` before the run date, which backtests the forecast. The baseline
    predicts zero.
    """
    cutoff = cutoff or settings.run_date - timedelta(weeks=weeks)
    durations = stage(
        aggregate_payment_waits(
            cutoff, open_views(spark, source).invoices, settings, weeks
        )
    )
    open_balances = durations.filter("is_open").join(
        estimate_weekly_hazards(durations.drop("paid_in_week"), oldest_week), "os_id"
    )

    week = F.col("week")
    future_hazards = F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)),
        lambda offset: F.col("chances")[
            F.least(F.col("waited") + offset, F.lit(oldest_week))
        ],
    )
    survival_prob = F.aggregate(
        F.slice("ahead", 1, week), F.lit(1.0), lambda acc, hazard: acc * (1 - hazard)
    )
    expected_cents = 100 * survival_prob * F.col("chance") * F.col("amount")
    forecasts = (
        open_balances.withColumn("ahead", future_hazards)
        .select("*", F.posexplode("ahead").alias("week", "chance"))
        .groupBy("os_id", F.date_add(F.lit(cutoff), 7 * week).alias("week_start"))
        .agg(
            total().alias("open_amount"),
            total(where=F.col("paid_in_week") == week).alias("actual"),
            (F.floor(F.sum(expected_cents)) / 100).alias("forecast"),
        )
    )
    return publish("collections_forecast", forecasts, _evaluate_forecasts, output)
