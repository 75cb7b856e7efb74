"""Models that predict when an invoice will be paid, using features known on its sent date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import month_end, month_start
from duebook.functions.dates import calendar_months_between
from duebook.functions.measures import null_as_false
from duebook.operators.invoices import (
    filter_pending_or_collected,
    get_payment_durations,
    with_days_to_pay,
    with_service,
)
from duebook.plans.models.factors import fit_logistic_model, fit_linear_model
from duebook.plans.models.results import evaluate_probabilities, publish
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, stage
from duebook.sources.schemas import INVOICES, SERVICES
from duebook.sources.views import Source, open_views

FACTOR_COLUMNS = ["os_id", "service_type", "sent_month"]

# The default training cutoff is this many months before the start of the run date's month.
HOLDOUT_MONTHS = 8

# Payer behavior drifts over time, so sample weights decay exponentially with this half-life.
HALF_LIFE_MONTHS = 6
MIN_WEIGHT = 0.001


def _build_examples(invoices: DataFrame, services: DataFrame) -> DataFrame:
    """Return sent invoices with the factors known on the sent date. Invoices with an unknown service are kept."""
    enriched = with_service(
        invoices, services, rules.normalized_service_type(), how="left"
    )
    examples = enriched.withColumn("sent_month", F.month("sent_date"))
    return stage(examples.select("id", "sent_date", "days_to_pay", *FACTOR_COLUMNS))


def _recency_weight(event_date: Column, cutoff: date) -> Column:
    """Return the time-decayed sample weight, as a decimal so that sums don't depend on row order."""
    weight = F.pow(
        0.5, calendar_months_between(event_date, F.lit(cutoff)) / HALF_LIFE_MONTHS
    )
    return F.greatest(weight, F.lit(MIN_WEIGHT)).cast("decimal(4,3)")


def late_payment_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that an invoice isn't collected by its deadline, alongside the actual outcome.

    Trains on invoices sent before ``cutoff``. Their deadlines take two more months to pass, so the test set
    is the invoices sent in the four months after that gap.
    """
    views = open_views(spark, source, INVOICES, SERVICES)
    cutoff = cutoff or month_start(settings.run_date, -HOLDOUT_MONTHS)
    sent_date = F.col("sent_date")
    is_train = sent_date < cutoff
    is_test = sent_date.between(month_start(cutoff, 2), month_end(cutoff, 5))
    is_late = ~null_as_false(F.col("days_to_pay").between(0, settings.collection_days))

    sent_invoices = with_days_to_pay(
        filter_pending_or_collected(views.invoices, settings)
    ).filter(is_train | is_test)
    examples = _build_examples(sent_invoices, views.services)
    model = fit_logistic_model(
        examples.filter(is_train),
        FACTOR_COLUMNS,
        is_late,
        _recency_weight(sent_date, cutoff),
    )
    predictions = model.score(examples.filter(is_test), "late_chance").select(
        "id", is_late.alias("late"), "late_chance"
    )
    return publish(
        "late_payment",
        predictions,
        lambda df: evaluate_probabilities(df, "late", "late_chance"),
        output,
    )


def days_to_pay_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the days from sending to payment for each invoice sent since ``cutoff``, alongside the actual days.

    Trains on payments made before ``cutoff``. The target is log-transformed to estimate the typical duration,
    which is robust to a few very slow payments. The baseline always predicts the training set's median.
    """
    views = open_views(spark, source, INVOICES, SERVICES)
    cutoff = cutoff or month_start(settings.run_date, -HOLDOUT_MONTHS)
    paid_date = F.date_add("sent_date", F.col("days_to_pay"))

    examples = _build_examples(
        get_payment_durations(views.invoices, settings), views.services
    )
    train_df = examples.filter(paid_date < cutoff)
    model = fit_linear_model(
        train_df,
        FACTOR_COLUMNS,
        F.log1p("days_to_pay"),
        _recency_weight(paid_date, cutoff),
    )
    predictions = model.score(
        examples.filter(F.col("sent_date") >= cutoff), "log_days"
    ).select(
        "id",
        F.col("days_to_pay").alias("actual_days"),
        F.greatest(F.expm1("log_days"), F.lit(0.0)).alias("predicted_days"),
    )

    def evaluate(df: DataFrame) -> DataFrame:
        with_baseline = df.withColumn(
            "baseline_days", train_df.agg(F.median("days_to_pay")).scalar()
        )
        return with_baseline.agg(
            F.count("*").alias("tested"),
            F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(F.col("actual_days") - F.col("baseline_days"))).alias(
                "baseline_error"
            ),
        )

    return publish("days_to_pay", predictions, evaluate, output)
