"""A model that predicts which vacancies will be hard to fill."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import month_end, month_start
from duebook.functions.measures import null_as_false
from duebook.operators.coverage import get_staffed_intervals
from duebook.plans.models.factors import fit_logistic_model
from duebook.plans.models.results import evaluate_probabilities, publish
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, stage
from duebook.sources.schemas import ASSIGNMENTS, SERVICES
from duebook.sources.views import Source, open_views

FACTOR_COLUMNS = ["service_type", "end_month", "end_quarter", "last_was_long"]

# The default training cutoff is this many months before the start of the run date's month.
HELD_OUT_MONTHS = 12


def build_vacancy_examples(
    services: DataFrame, assignments: DataFrame, settings: Settings
) -> DataFrame:
    """Return each ``end_date`` after which an active service was unstaffed, with the factors known on that date."""
    active_services = (
        services.filter(rules.is_active(settings))
        .select("service_id", rules.normalized_service_type())
        .distinct()
    )
    ended_intervals = (
        get_staffed_intervals(assignments)
        .filter(F.col("last_day").isNotNull())
        .join(active_services, "service_id")
    )
    is_refilled_in_time = F.datediff("next_start", "last_day") <= settings.max_gap_days
    return ended_intervals.select(
        "service_id",
        F.col("last_day").alias("end_date"),
        (~null_as_false(is_refilled_in_time)).alias("long_vacancy"),
        "service_type",
        F.month("last_day").alias("end_month"),
        F.quarter("last_day").alias("end_quarter"),
        (F.datediff("first_day", "previous_end") > settings.max_gap_days).alias(
            "last_was_long"
        ),
    )


def long_vacancy_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the probability that a service that loses its assignee isn't restaffed within the allowed gap.

    Trains on vacancies that opened before ``cutoff``. Their outcomes take two more months to be known, so the
    test set is the vacancies that opened in the eight months after that.
    """
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    cutoff = cutoff or month_start(settings.run_date, -HELD_OUT_MONTHS)
    examples = stage(
        build_vacancy_examples(views.services, views.assignments, settings)
    )
    end_date = F.col("end_date")

    model = fit_logistic_model(
        examples.filter(end_date < cutoff),
        FACTOR_COLUMNS,
        F.col("long_vacancy"),
        weight=F.lit(1),
    )
    test_df = examples.filter(
        end_date.between(month_start(cutoff, 2), month_end(cutoff, 9))
    )
    predictions = model.score(test_df, "long_chance").drop(*FACTOR_COLUMNS)
    return publish(
        "long_vacancy",
        predictions,
        lambda df: evaluate_probabilities(df, "long_vacancy", "long_chance"),
        output,
    )
