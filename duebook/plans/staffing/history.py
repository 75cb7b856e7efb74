"""Staffing analyses over each service's full assignment history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import days_until
from duebook.functions.measures import first_matching_label, safe_divide
from duebook.operators import coverage
from duebook.operators.staffing import summarize_assignments
from duebook.settings import STANDARD, Settings
from duebook.sources.schemas import ASSIGNMENTS, SERVICES
from duebook.sources.views import Source, open_views


def staffing_gaps(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return every unstaffed interval between a service's activation and the run date.

    A gap that extends to the run date is included only for active services, since the others have ended.
    """
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    run_date = F.lit(settings.run_date)
    services = (
        views.services.filter(F.col("activated") <= run_date)
        .select("service_id", "activated", "state")
        .distinct()
    )
    gaps = coverage.find_vacancies(services, views.assignments).withColumns(
        {
            "gap_start": F.greatest(F.date_add("previous_end", 1), "activated"),
            "gap_end": F.least(F.date_sub("next_start", 1), run_date),
        }
    )
    gap_days = F.datediff("gap_end", "gap_start") + 1
    is_ongoing = F.col("gap_end") == run_date
    return gaps.filter(
        (gap_days > 0) & (~is_ongoing | rules.is_active(settings))
    ).select(
        "service_id",
        "gap_start",
        "gap_end",
        gap_days.alias("gap_days"),
        is_ongoing.alias("ongoing"),
        (gap_days > settings.max_gap_days).alias("over_limit"),
    )


def overlapping_assignments(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Summarize overlapping assignments per service: total days, first and last date, and peak concurrency."""
    run_date = F.lit(settings.run_date)
    spans = coverage.get_headcount_spans(
        open_views(spark, source).assignments.distinct()
    )
    overlaps = spans.filter((F.col("running") > 1) & (F.col("first_day") <= run_date))
    overlaps_to_date = overlaps.withColumn("last_day", F.least("last_day", run_date))
    return overlaps_to_date.groupBy("service_id").agg(
        F.sum(F.datediff("last_day", "first_day") + 1)
        .cast("int")
        .alias("overlap_days"),
        F.min("first_day").alias("first_overlap"),
        F.max("last_day").alias("last_overlap"),
        F.max("running").alias("peak"),
    )


def daily_staffing_coverage(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Count how many of the currently active services existed and how many were staffed, by service type and day.

    Each service emits deltas only on the days it changes a count. The running totals are forward-filled at the end.
    """
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    first_day = F.lit(settings.first_day)
    run_date = F.lit(settings.run_date)
    active_services = views.services.filter(
        rules.is_active(settings) & F.col("activated").isNotNull()
    )
    services = active_services.select(
        "service_id", "activated", rules.normalized_service_type()
    ).distinct()
    timeline = services.join(
        coverage.get_staffed_intervals(views.assignments), "service_id", "left"
    )

    def make_delta(day: Column, services: int = 0, staffed: int = 0) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(services).alias("services"),
            F.lit(staffed).alias("staffed"),
        )

    effective_start = F.greatest("activated", first_day)
    is_first_row = F.col("previous_end").isNull()
    deltas = F.array(
        F.when(is_first_row, make_delta(first_day)),
        F.when(is_first_row, make_delta(effective_start, services=1)),
        F.when(
            F.col("first_day").isNotNull(),
            make_delta(F.greatest("first_day", effective_start), staffed=1),
        ),
        F.when(
            F.col("last_day").isNotNull(),
            make_delta(
                F.greatest(F.date_add("last_day", 1), effective_start), staffed=-1
            ),
        ),
    )
    daily_deltas = (
        timeline.select("service_type", F.inline(deltas))
        .filter(F.col("day") <= run_date)
        .groupBy("service_type", "day")
        .agg(F.sum("services").alias("services"), F.sum("staffed").alias("staffed"))
    )
    running_window = Window.partitionBy("service_type").orderBy("day")
    running_totals = daily_deltas.select(
        "service_type",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(running_window), 1), run_date).alias(
            "through"
        ),
        F.sum("services").over(running_window).alias("services"),
        F.sum("staffed").over(running_window).alias("staffed"),
    )
    return running_totals.select(
        "service_type",
        F.explode(F.sequence("day", "through")).alias("calendar_day"),
        "services",
        "staffed",
        safe_divide("staffed", "services").alias("coverage"),
    )


def time_to_first_assignment(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Summarize the days from activation to first assignment, by activation month and service type.

    The ``waited_over_*`` column also counts services that are still unassigned and already exceed the gap limit.
    """
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    activated_services = views.services.filter(F.col("activated") <= settings.run_date)
    services = activated_services.select(
        "service_id", "activated", rules.normalized_service_type()
    ).distinct()
    assignment_summary = summarize_assignments(
        views.assignments.filter(F.col("start_date") <= settings.run_date)
    )
    delay_days = F.datediff("earliest_start", "activated")
    wait_days = F.when(delay_days < 0, 0).otherwise(delay_days)
    exceeds_limit = (
        F.coalesce(wait_days, days_until(settings.run_date, "activated"))
        > settings.max_gap_days
    )
    return (
        services.join(assignment_summary, "service_id", "left")
        .groupBy(
            F.trunc("activated", "month").alias("activation_month"), "service_type"
        )
        .agg(
            F.count("*").alias("services"),
            F.count("earliest_start").alias("assigned"),
            F.avg(wait_days).alias("mean_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
            F.count_if(exceeds_limit).alias(f"waited_over_{settings.max_gap_days}"),
        )
    )


def assignee_mismatches(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Find services with inconsistent state, assignee and assignments, which cause false or missed staffing alerts."""
    views = open_views(spark, source, SERVICES, ASSIGNMENTS)
    current_assignments = (
        coverage.filter_valid_assignments(views.assignments)
        .filter(coverage.covers_day(settings.run_date))
        .distinct()
    )
    assignment_counts = current_assignments.groupBy("service_id").agg(
        F.count("*").alias("running")
    )
    services = views.services.select("service_id", "assignee_id", "state").distinct()
    is_active = rules.is_active(settings)
    has_assignee = ~rules.is_unassigned()
    has_assignment = F.col("running") > 0
    mismatch_conditions = {
        "assignee_without_assignment": is_active & has_assignee & ~has_assignment,
        "assignment_without_assignee": is_active & ~has_assignee & has_assignment,
        "inactive_but_staffed": ~is_active & (has_assignee | has_assignment),
    }
    return (
        services.join(assignment_counts, "service_id", "left")
        .fillna(0, "running")
        .select(
            "service_id",
            "assignee_id",
            "running",
            first_matching_label(mismatch_conditions).alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )
