"""Staffed and vacant date intervals for each service.

An assignment covers its start and end dates inclusively, and is open-ended if the end date is null. Assignments
are first aggregated to one net change per service and day, so window partitions are bounded by the number of
calendar days regardless of the assignment count. Intervals are never exploded into daily rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join


def _service_day_window() -> Window:
    return Window.partitionBy("service_id").orderBy("day")


def filter_valid_assignments(assignments: DataFrame) -> DataFrame:
    """Return assignments that have a service ID and a start date, and do not end before they start."""
    has_valid_range = F.col("end_date").isNull() | (
        F.col("end_date") >= F.col("start_date")
    )
    return assignments.filter(
        F.col("service_id").isNotNull()
        & F.col("start_date").isNotNull()
        & has_valid_range
    )


def covers_day(day: date) -> Column:
    """Return whether a valid assignment covers the given day."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") >= day)
    )


def _compute_running_headcounts(assignments: DataFrame) -> DataFrame:
    """Compute the net ``change`` and ``running`` headcount for each service and ``day`` with a start or end event."""
    start_event = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"))
    end_event = F.struct(
        F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change")
    )
    events = (
        filter_valid_assignments(assignments)
        .select("service_id", F.inline(F.array(start_event, end_event)))
        .filter(F.col("day").isNotNull())
    )
    daily_changes = events.groupBy("service_id", "day").agg(
        F.sum("change").alias("change")
    )
    return daily_changes.withColumn(
        "running", F.sum("change").over(_service_day_window())
    )


def get_headcount_spans(assignments: DataFrame) -> DataFrame:
    """Return spans of constant ``running`` headcount, from ``first_day`` to ``last_day`` (null if open-ended)."""
    last_day = F.date_sub(F.lead("day").over(_service_day_window()), 1)
    return _compute_running_headcounts(assignments).select(
        "service_id",
        F.col("day").alias("first_day"),
        last_day.alias("last_day"),
        "running",
    )


def get_staffed_intervals(assignments: DataFrame) -> DataFrame:
    """Return maximal intervals of staffed days, from ``first_day`` to ``last_day`` (null if open-ended).

    ``previous_end`` and ``next_start`` are the nearest staffed days outside the interval, or null if there are none.
    """
    headcount = F.col("running")
    previous_headcount = F.col("running") - F.col("change")
    transitions = _compute_running_headcounts(assignments).filter(
        (headcount > 0) != (previous_headcount > 0)
    )
    intervals = transitions.select(
        "service_id",
        "running",
        F.date_sub(F.lag("day").over(_service_day_window()), 1).alias("previous_end"),
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(_service_day_window()), 1).alias("last_day"),
        F.lead("day", 2).over(_service_day_window()).alias("next_start"),
    )
    return intervals.filter(headcount > 0).drop("running")


def find_vacancies(services: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per service and interval that no assignment covers. ``services`` must be unique by ID.

    ``previous_end`` and ``next_start`` are exclusive bounds; a null means that side is unbounded.
    """
    timeline = services.join(get_staffed_intervals(assignments), "service_id", "left")
    initial_vacancy = F.when(
        F.col("previous_end").isNull(),
        F.struct("previous_end", F.col("first_day").alias("next_start")),
    )
    next_vacancy = F.when(
        F.col("last_day").isNotNull(),
        F.struct(F.col("last_day").alias("previous_end"), "next_start"),
    )
    vacancies = timeline.select(
        *services.columns,
        F.explode(F.array(initial_vacancy, next_vacancy)).alias("run")
    )
    return vacancies.filter(F.col("run").isNotNull()).select(*services.columns, "run.*")


def join_vacant_months(
    df: DataFrame, vacancies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row, by ``service_id`` and ``month_start``, to the vacancy that spans its entire month.

    Vacancies that contain no full month are filtered out first, leaving few range comparisons per row.
    """
    previous_end = F.col("previous_end")
    next_start = F.col("next_start")
    month_start = F.col("month_start")
    first_vacant_month_end = F.last_day(F.add_months(previous_end, 1))
    full_month_vacancies = vacancies.filter(
        previous_end.isNull()
        | next_start.isNull()
        | (first_vacant_month_end < next_start)
    )
    covers_start = previous_end.isNull() | (previous_end < month_start)
    covers_end = next_start.isNull() | (next_start > F.last_day(month_start))
    return lookup_join(
        df,
        full_month_vacancies,
        "service_id",
        how,
        where=month_start.isNotNull() & covers_start & covers_end,
    )
