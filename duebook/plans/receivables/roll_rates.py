"""Monthly roll rates between aging buckets, and the payment probabilities and provisions derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import explode_dates, list_month_ends
from duebook.functions.dates import days_until
from duebook.functions.measures import (
    assign_age_bucket,
    get_age_bucket_labels,
    safe_divide,
    total,
)
from duebook.operators.invoices import get_ledger_invoices
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.views import Source, open_views

AGING_BUCKET_LIMITS = (45, 90, 180)
AGING_BUCKETS = get_age_bucket_labels(AGING_BUCKET_LIMITS)
PAID = "paid"


def compute_monthly_transitions(
    invoices: DataFrame, settings: Settings, *group_columns: str
) -> DataFrame:
    """Return ``from_band`` and ``to_band`` for invoices open at each ``month_end`` whose next month is complete.

    Invoices with the same issue date and payment month have identical transitions, so each row is a cohort
    with a count of ``invoices`` and their total ``amount``.
    """
    cohorts = get_ledger_invoices(invoices, settings).groupBy(
        *group_columns, "issue_date", F.last_day("paid_date").alias("paid_by")
    )
    cohorts = cohorts.agg(F.count("*").alias("invoices"), total().alias("amount"))
    month_end = F.col("month_end")
    paid_by = F.col("paid_by")
    next_month_end = F.last_day(F.date_add(month_end, 1))

    def get_age_bucket(as_of_date: Column) -> Column:
        return assign_age_bucket(
            F.datediff(as_of_date, "issue_date"), AGING_BUCKET_LIMITS
        )

    return (
        cohorts.withColumn(
            "month_end",
            explode_dates(list_month_ends(settings.first_day, settings.run_date)[:-1]),
        )
        .filter(
            (F.col("issue_date") <= month_end)
            & (paid_by.isNull() | (paid_by > month_end))
        )
        .withColumn("from_band", get_age_bucket(month_end))
        .withColumn(
            "to_band",
            F.when(paid_by <= next_month_end, PAID).otherwise(
                get_age_bucket(next_month_end)
            ),
        )
    )


def aging_roll_rates(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """For each month end and aging bucket, return the share of open invoices that rolled to each bucket or were paid."""
    transitions = compute_monthly_transitions(
        open_views(spark, source).invoices, settings
    )
    transition_totals = transitions.groupBy("month_end", "from_band", "to_band").agg(
        F.sum("invoices").alias("invoices"), total().alias("amount")
    )
    bucket_invoice_count = F.sum("invoices").over(
        Window.partitionBy("month_end", "from_band")
    )
    return transition_totals.withColumn(
        "roll_rate", safe_divide("invoices", bucket_invoice_count)
    )


def estimate_payment_probabilities(
    invoices: DataFrame, settings: Settings, months: int, borrow: bool = False
) -> DataFrame:
    """Estimate the probability of payment within 1 to ``months`` months for each payer and aging bucket.

    Each row has the horizon (``months_ahead``), transition count (``moves``) and probability (``paid_chance``).
    A null ``os_id`` represents all payers combined. A payer's transitions across all months define a Markov chain,
    whose matrix fits in one row and is iterated there. In a bucket where the payer has no transitions, an invoice
    stays in that bucket or, with ``borrow``, falls back to the pooled transitions of all payers.
    """

    def count_transitions(from_bucket: str, to_bucket: str) -> Column:
        is_match = (F.col("from_band") == from_bucket) & (F.col("to_band") == to_bucket)
        return F.sum(F.when(is_match, F.col("invoices")).otherwise(0))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def append_next_horizon(horizons: Column, _: Column) -> Column:
        """Append each bucket's next probability: the transition-weighted mean of the previous horizon's values."""
        target_probs = F.array_append(F.element_at(horizons, -1), 1.0)

        def compute_probability(counts: Column) -> Column:
            weighted_sum = sum_array(
                F.zip_with(counts, target_probs, lambda count, prob: count * prob)
            )
            return F.coalesce(safe_divide(weighted_sum, sum_array(counts)), F.lit(0.0))

        return F.array_append(horizons, F.transform("counts", compute_probability))

    transitions = compute_monthly_transitions(invoices, settings, "os_id")
    transition_counts = transitions.groupBy("os_id", "from_band", "to_band").agg(
        F.sum("invoices").alias("invoices")
    )
    transition_counts = stage(transition_counts) if borrow else transition_counts
    count_matrix = F.array(
        *(
            F.array(
                *(
                    count_transitions(from_bucket, to_bucket)
                    for to_bucket in (*AGING_BUCKETS, PAID)
                )
            )
            for from_bucket in AGING_BUCKETS
        )
    )
    initial_probs = F.array(F.array_repeat(F.lit(0.0), len(AGING_BUCKETS))).cast(
        "array<array<double>>"
    )
    horizons = F.aggregate(
        F.sequence(F.lit(1), F.lit(months)), initial_probs, append_next_horizon
    )
    payer_matrices = transition_counts.rollup("os_id").agg(count_matrix.alias("counts"))
    if borrow:
        filled_matrix = F.zip_with(
            "counts",
            "pooled",
            lambda payer_row, pooled_row: F.when(
                sum_array(payer_row) > 0, payer_row
            ).otherwise(pooled_row),
        )
        payer_matrices = payer_matrices.withColumn(
            "pooled", transition_counts.agg(count_matrix).scalar()
        ).withColumn("counts", filled_matrix)

    probabilities = payer_matrices.select(
        "os_id", "counts", F.posexplode(horizons).alias("months_ahead", "chances")
    )
    probabilities = probabilities.select(
        "*", F.posexplode("chances").alias("band_no", "paid_chance")
    )
    return probabilities.select(
        "os_id",
        F.lit(AGING_BUCKETS)[F.col("band_no")].alias("band"),
        "months_ahead",
        sum_array(F.col("counts")[F.col("band_no")]).cast("long").alias("moves"),
        "paid_chance",
    ).filter((F.col("months_ahead") > 0) & (F.col("moves") > 0))


def collection_odds_by_horizon(
    spark: SparkSession, source: Source, settings: Settings = STANDARD, months: int = 12
) -> DataFrame:
    """Return the probability that an open invoice is paid within 1 to ``months`` months, by payer and aging bucket."""
    return estimate_payment_probabilities(
        open_views(spark, source).invoices, settings, months
    ).filter(F.col("os_id").isNotNull())


def doubtful_debt_provision(
    spark: SparkSession, source: Source, settings: Settings = STANDARD, months: int = 12
) -> DataFrame:
    """Estimate the pending amount that will not be collected within ``months`` months, by payer and aging bucket.

    Any bucket in which a payer has no history, whether the invoice's current bucket or one it may roll into, falls
    back to the pooled transitions of all payers. If no payer has history for a bucket, its payment probability is zero.
    """
    invoices = open_views(spark, source).invoices
    probabilities = stage(
        estimate_payment_probabilities(invoices, settings, months, borrow=True).filter(
            F.col("months_ahead") == months
        )
    )
    payer_probs = probabilities.select(
        "os_id", "band", F.col("paid_chance").alias("own_chance")
    )
    pooled_probs = probabilities.filter(F.col("os_id").isNull()).select(
        "band", F.col("paid_chance").alias("pooled_chance")
    )

    age_days = days_until(settings.run_date, "issue_date")
    pending = get_ledger_invoices(
        invoices.filter(rules.is_pending(settings)), settings
    ).filter(age_days >= 0)
    by_bucket = pending.groupBy(
        "os_id", assign_age_bucket(age_days, AGING_BUCKET_LIMITS).alias("band")
    )
    by_bucket = by_bucket.agg(F.count("*").alias("invoices"), total().alias("amount"))
    enriched = by_bucket.join(payer_probs, ["os_id", "band"], "left").join(
        pooled_probs, "band", "left"
    )
    payment_prob = F.coalesce("own_chance", "pooled_chance", F.lit(0.0))
    provision = F.col("amount") * (1 - payment_prob)
    return enriched.select(
        *by_bucket.columns,
        payment_prob.alias("paid_chance"),
        provision.alias("provision")
    )
