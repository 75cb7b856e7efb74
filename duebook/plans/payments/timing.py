"""Reports on the distribution of time to payment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.calendar import ONE_DAY, month_end
from duebook.functions.dates import calendar_months_between, days_until
from duebook.functions.measures import safe_divide, total
from duebook.operators.invoices import (
    get_ledger_invoices,
    filter_pending_or_collected,
    get_payment_durations,
    with_dates,
    with_days_to_pay,
)
from duebook.settings import STANDARD, Settings
from duebook.sources.views import Source, open_views

COHORT_YEARS = 3


def _payment_histogram(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Return the invoice count (``paid``) and sum of positive amounts (``weight``) per payer and ``days_to_pay``."""
    payments = get_payment_durations(
        open_views(spark, source).invoices, settings
    ).filter(F.col("os_id").isNotNull())
    return payments.groupBy("os_id", "days_to_pay").agg(
        F.count("*").alias("paid"), total(where=F.col("amount") > 0).alias("weight")
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    payer_window = Window.partitionBy("os_id")
    cumulative_count = F.sum("paid").over(payer_window.orderBy("days_to_pay"))
    return histogram.withColumns(
        {"so_far": cumulative_count, "all": F.sum("paid").over(payer_window)}
    )


def _percentile(percent: Column | int) -> Column:
    """Return the nearest-rank percentile of a histogram with cumulative counts."""
    return F.min(
        F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("days_to_pay"))
    )


def days_to_pay_percentiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    percents: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Return the exact nearest-rank percentiles, mean and amount-weighted mean of days to pay for each payer."""
    days = F.col("days_to_pay")
    by_payer = _with_cumulative_counts(
        _payment_histogram(spark, source, settings)
    ).groupBy("os_id")
    return by_payer.agg(
        F.sum("paid").alias("invoices"),
        *(_percentile(percent).alias(f"p{percent}") for percent in percents),
        safe_divide(F.sum(days * F.col("paid")), F.sum("paid")).alias("mean_days"),
        safe_divide(F.sum(days * F.col("weight")), F.sum("weight")).alias(
            "weighted_days"
        ),
    )


def approx_days_to_pay_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    percents: tuple[int, ...] = (50, 75, 90, 99),
) -> DataFrame:
    """Return quantiles of days to pay for a dashboard, per payer and overall (with a null ``os_id``).

    An error of one percentage point would be acceptable. However, days are integers, so a histogram is as
    small and as mergeable as a quantile sketch, is faster to build and is exact.
    """
    histogram = _payment_histogram(spark, source, settings)
    grouping_sets = histogram.groupingSets(
        [["os_id", "days_to_pay"], ["days_to_pay"]], "os_id", "days_to_pay"
    )
    return (
        _with_cumulative_counts(grouping_sets.agg(F.sum("paid").alias("paid")))
        .withColumn("pct", F.explode(F.lit(list(percents))))
        .groupBy("os_id", "pct")
        .agg(
            F.sum("paid").alias("invoices"),
            _percentile(F.col("pct")).alias("days_to_pay"),
        )
    )


def dispatch_delays(
    spark: SparkSession, source: Source, settings: Settings = STANDARD, days: int = 7
) -> DataFrame:
    """Summarize the office's delay from issuing to sending pending or collected invoices, per issue month.

    ``prompt`` counts those sent within ``days`` days, and ``unclear`` those with no sent date or one before issue.
    """
    invoices = with_dates(
        filter_pending_or_collected(open_views(spark, source).invoices, settings),
        "issue_date",
        "sent_date",
    )
    elapsed_days = F.datediff("sent_date", "issue_date")
    delay = F.when(elapsed_days >= 0, elapsed_days)
    issued_invoices = invoices.filter(F.col("issue_date") <= settings.run_date)
    return issued_invoices.groupBy(
        F.trunc("issue_date", "month").alias("issue_month")
    ).agg(
        F.count("*").alias("invoices"),
        F.count_if(delay <= days).alias("prompt"),
        F.count_if(delay > days).alias("delayed"),
        F.count_if(delay.isNull()).alias("unclear"),
        F.avg(delay).alias("mean_days"),
        total(where=delay > days).alias("delayed_amount"),
    )


def payment_survival_curve(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each payer's Kaplan-Meier estimate of the probability that an invoice is still unpaid, by days since sent.

    Pending invoices are right-censored at the run date rather than dropped, so slow payers don't look fast.
    """
    payer_invoices = open_views(spark, source).invoices.filter(
        F.col("os_id").isNotNull()
    )
    invoices = with_days_to_pay(filter_pending_or_collected(payer_invoices, settings))
    days_pending = days_until(settings.run_date, "sent_date")
    observed_days = F.when(F.col("pending"), days_pending).when(
        F.col("paid_date") <= settings.run_date, F.col("days_to_pay")
    )
    histogram = (
        invoices.groupBy("os_id", observed_days.alias("days_since_sent"))
        .agg(F.count("*").alias("leaving"), F.count_if(~F.col("pending")).alias("paid"))
        .filter(F.col("days_since_sent") >= 0)
    )
    payer_window = Window.partitionBy("os_id")
    risk_table = histogram.withColumn(
        "at_risk",
        F.sum("leaving").over(payer_window.orderBy(F.desc("days_since_sent"))),
    )
    survival_probability = F.product(1 - safe_divide("paid", "at_risk")).over(
        payer_window.orderBy("days_since_sent")
    )
    return risk_table.filter(F.col("paid") > 0).select(
        "os_id",
        "days_since_sent",
        "at_risk",
        "paid",
        survival_probability.alias("still_unpaid"),
    )


def collection_cohorts(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    first: date | None = None,
) -> DataFrame:
    """Return the cumulative share of the billed amount collected, per issue-month cohort and months since issue.

    Cohorts run from ``first``, by default January three years back, to the last complete month.
    """
    first = first or date(settings.run_date.year - COHORT_YEARS, 1, 1)
    last = month_end(settings.run_date + ONE_DAY, -1)
    invoices = get_ledger_invoices(open_views(spark, source).invoices, settings)
    amounts_by_delay = (
        invoices.filter(
            (F.col("amount") > 0) & F.col("issue_date").between(first, last)
        )
        .groupBy(
            F.trunc("issue_date", "month").alias("cohort"),
            calendar_months_between(F.col("issue_date"), F.col("paid_date")).alias(
                "months_to_pay"
            ),
        )
        .agg(total().alias("amount"))
    )
    month_offsets = F.sequence(
        F.lit(0), calendar_months_between(F.col("cohort"), F.lit(last))
    )
    cohorts = (
        amounts_by_delay.withColumn("months_after", F.explode(month_offsets))
        .groupBy("cohort", "months_after")
        .agg(
            total().alias("billed"),
            total(where=F.col("months_to_pay") <= F.col("months_after")).alias(
                "collected"
            ),
        )
    )
    return cohorts.withColumn("collected_share", safe_divide("collected", "billed"))
