"""Audit jobs for invoice amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import is_billing_period
from duebook.functions.measures import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    null_as_false,
    integer_divide,
)
from duebook.operators.invoices import with_service
from duebook.operators.joins import lookup_join
from duebook.operators.medians import compute_lower_median
from duebook.operators.ordered import GroupOrdering
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.schemas import INVOICES, SERVICES
from duebook.sources.views import Source, open_views


def double_billing(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return pending or collected invoices that duplicate an earlier one's payer, service, period and amount.

    Each duplicate is joined only to its group's original invoice, so the cost is linear in the group size.
    """
    duplicate_keys = ["os_id", "service_id", "period", "amount"]
    invoices = open_views(spark, source).invoices.dropna(subset=["os_id", "service_id"])
    invoices = invoices.filter(
        (F.col("amount") > 0)
        & is_billing_period("period")
        & rules.is_pending_or_collected(settings)
    )
    duplicate_groups = (
        invoices.groupBy(*duplicate_keys)
        .agg(
            F.min(F.struct("id", "invoice_no")).alias("original"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    duplicates = lookup_join(invoices, stage(duplicate_groups), duplicate_keys).filter(
        F.col("id") != F.col("original.id")
    )
    return duplicates.select(
        "id",
        F.col("original.id").alias("original_id"),
        *duplicate_keys,
        "group_size",
        null_as_false(F.col("invoice_no") == F.col("original.invoice_no")).alias(
            "same_number"
        ),
    )


def amount_outliers(
    spark: SparkSession, source: Source, min_peers: int = 10, deviations: int = 5
) -> DataFrame:
    """Return invoices with an outlier amount for their service type and period, such as a misplaced decimal point.

    An outlier is more than ``deviations`` median absolute deviations (MAD) from the median. Both medians are exact.
    """
    views = open_views(spark, source, INVOICES, SERVICES)
    peer_keys = ["service_type", "period"]
    valid_invoices = views.invoices.filter(
        (F.col("amount") > 0) & is_billing_period("period")
    )
    invoices = stage(
        with_service(
            valid_invoices, views.services, rules.normalized_service_type()
        ).select("id", *peer_keys, "amount")
    )

    medians = compute_lower_median(invoices, peer_keys, "amount").filter(
        F.col("group_size") >= min_peers
    )
    medians = stage(medians.select(*peer_keys, F.col("amount").alias("median_amount")))
    abs_deviation = F.abs(F.col("amount") - F.col("median_amount")).cast(MONEY_TYPE)
    invoice_deviations = lookup_join(invoices, medians, peer_keys).withColumn(
        "deviation", abs_deviation
    )
    mad_by_group = compute_lower_median(
        invoice_deviations, [*peer_keys, "median_amount"], "deviation"
    ).filter(F.col("deviation") > 0)

    outliers = lookup_join(invoices, stage(mad_by_group), peer_keys).filter(
        abs_deviation > deviations * F.col("deviation")
    )
    return outliers.select("id", *peer_keys, "amount", "median_amount", "deviation")


def audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    points: int = 200,
) -> DataFrame:
    """Return a deterministic monetary-unit sample of pending invoices, for confirmation with the payers.

    The cumulative pending amount, ordered by id, is split into ``points`` equal intervals. Each interval's
    midpoint selects the invoice that contains it, so selection probability is proportional to amount.
    """
    amount = F.col("amount")
    population = open_views(spark, source).invoices.filter(
        (amount > 0) & rules.is_pending(settings)
    )
    id_ordering = GroupOrdering(within=(), by=("id",))
    blocks = id_ordering.cut(population.select("id", "os_id", "amount"))
    running_totals = id_ordering.scan(
        blocks, running={"running_amount": amount}, overall={"whole": amount}
    )
    running_amount = F.col("running_amount").cast(MONEY_TOTAL_TYPE)
    total_amount = F.col("whole").cast(MONEY_TOTAL_TYPE)

    def count_points_up_to(cumulative_amount: Column) -> Column:
        return integer_divide(
            2 * points * cumulative_amount + total_amount, 2 * total_amount
        )

    hits = (
        count_points_up_to(running_amount) - count_points_up_to(running_amount - amount)
    ).cast("int")
    return running_totals.select(
        "id", "os_id", "amount", running_amount, hits.alias("hits")
    ).filter(F.col("hits") > 0)
