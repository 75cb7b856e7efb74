"""The value that invoices lose to inflation while awaiting payment."""

from datetime import date
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.calendar import list_month_starts
from duebook.functions.dates import calendar_months_between
from duebook.functions.measures import safe_divide, total, integer_divide
from duebook.operators.invoices import (
    filter_pending_or_collected,
    with_billed_month,
    with_dates,
)
from duebook.operators.ordered import GroupOrdering
from duebook.settings import STANDARD, Settings
from duebook.sources.views import Source, open_views


def compute_price_index(invoices: DataFrame, months: list[date]) -> list[float]:
    """Compute a chained price index of the provider's own fees over consecutive months, with the first month at 1.

    A service's monthly fee is the maximum amount billed for that month. Each link of the chain is the lower median
    of the month-over-month fee ratios of the services billed in both months.
    """
    billed_invoices = with_billed_month(
        invoices.filter(F.col("service_id").isNotNull())
    )
    month = F.col("month_start")
    fees = (
        billed_invoices.filter(month.between(months[0], months[-1]))
        .groupBy("service_id", month)
        .agg(F.max("amount"))
    )
    fees = fees.toDF("service_id", "month_start", "fee")
    service_window = Window.partitionBy("service_id").orderBy(month)
    previous_fee = F.when(
        F.lag(month).over(service_window) == F.add_months(month, -1),
        F.lag("fee").over(service_window),
    )
    ratio_counts = (
        fees.select(month, safe_divide("fee", previous_fee).alias("rise"))
        .dropna()
        .groupBy(month, "rise")
        .count()
    )

    ordering = GroupOrdering(within=("month_start",), by=("rise",))
    count = F.col("count")
    cumulative_counts = ordering.scan(
        ordering.cut(ratio_counts),
        running={"through": count},
        overall={"services": count},
    )
    is_median = integer_divide(F.col("services") + 1, 2).between(
        F.col("through") - count + 1, F.col("through")
    )
    medians = dict(cumulative_counts.filter(is_median).select(month, "rise").collect())
    return list(
        accumulate((medians.get(month_start, 1.0) for month_start in months), mul)
    )


def late_payment_cost(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    since: date = date(2023, 1, 1),
) -> DataFrame:
    """Return the value that invoices lost to inflation while unpaid, per payer and issue month from ``since`` on.

    The loss is the drop in an invoice's real value from its issue month to its payment month or, if it is pending,
    the run date's month. Invoices paid before their issue date or after the run date are excluded.
    """
    if since > settings.run_date:
        raise ValueError("since must not lie after the run date")
    invoices = filter_pending_or_collected(
        open_views(spark, source).invoices.filter(F.col("amount") > 0), settings
    )
    price_index = F.lit(
        compute_price_index(invoices, list_month_starts(since, settings.run_date))
    )

    def price_level(month_col: str) -> Column:
        return price_index[calendar_months_between(F.lit(since), F.col(month_col))]

    issue_date = F.col("issue_date")
    is_pending = F.col("pending")
    end_date = F.when(is_pending, F.lit(settings.run_date)).otherwise(
        F.col("paid_date")
    )
    month_cols = F.trunc(issue_date, "month").alias("issue_month"), F.trunc(
        end_date, "month"
    ).alias("end_month")
    monthly_totals = (
        with_dates(
            invoices.filter(F.col("os_id").isNotNull()), "issue_date", "paid_date"
        )
        .filter(
            (issue_date >= since)
            & end_date.between(issue_date, F.lit(settings.run_date))
        )
        .groupBy("os_id", *month_cols, is_pending)
        .agg(F.count("*").alias("invoices"), total().alias("amount"))
    )
    loss = F.col("amount") * (1 - price_level("issue_month") / price_level("end_month"))
    return monthly_totals.groupBy("os_id", "issue_month").agg(
        price_level("issue_month").alias("price_level"),
        F.sum("invoices").alias("invoices"),
        total().alias("amount"),
        F.sum(F.when(is_pending, loss).otherwise(0.0)).alias("pending_loss"),
        F.sum(F.when(~is_pending, loss).otherwise(0.0)).alias("collected_loss"),
    )
