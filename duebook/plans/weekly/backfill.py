"""Backfill of the overdue report for missed Monday runs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.calendar import explode_dates, list_mondays
from duebook.functions.dates import days_until
from duebook.functions.measures import total
from duebook.operators.columns import create_literal_df
from duebook.plans.weekly.reports import overdue_invoices
from duebook.settings import STANDARD, Settings
from duebook.sinks.archive import ReportArchive
from duebook.sinks.layouts import OVERDUE
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.views import Source

HALF_YEAR = timedelta(weeks=26)


def weekly_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write the overdue report for every Monday from ``first`` to ``last`` to ``<output>/backfill``.

    The range defaults to the 26 weeks up to the run date. The views hold only current statuses, so earlier
    reports are derived from the latest one by reducing its ages, and all dates share one join and one write.
    Returns the stored row count, total amount and maximum age for each run date.
    """
    last = last or settings.run_date
    first = first or last - HALF_YEAR
    run_dates = list_mondays(first, last)
    if not run_dates:
        raise ValueError(f"there is no Monday from {first} to {last}")

    latest_report = overdue_invoices(
        spark,
        source,
        settings.but(as_of=datetime.combine(run_dates[-1], settings.as_of.time())),
    )
    backfill_df = (
        latest_report.withColumn("run_date", explode_dates(run_dates))
        .withColumn(
            "age_days", F.col("age_days") - days_until(run_dates[-1], "run_date")
        )
        .filter(F.col("age_days") > settings.overdue_days)
    )
    archive = ReportArchive(resolve_output_folder(spark, output) / "backfill")
    published_df = archive.publish_series(
        OVERDUE.name, backfill_df, run_dates, settings
    )

    date_spine = create_literal_df(spark, ({"run_date": day} for day in run_dates))
    by_date = published_df.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "run_date"
    )
    return by_date.agg(
        F.count("age_days").alias("row_count"),
        total().alias("listed_amount"),
        F.max("age_days").alias("max_age_days"),
    )
