"""Payer balance history, reconstructed from issue and payment dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.calendar import explode_dates, list_month_ends
from duebook.functions.measures import MONEY_TOTAL_TYPE, safe_divide, total
from duebook.operators.invoices import get_ledger_invoices
from duebook.operators.ordered import GroupOrdering
from duebook.settings import STANDARD, Settings
from duebook.sources.views import Source, open_views

DSO_DAYS = 90


def payer_statement(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each payer's charges and payments by date, with a running balance. Charges sort first within a day."""

    def build_entry(date_column: str, kind: str, signed_amount: Column) -> Column:
        return F.struct(
            F.col(date_column).alias("entry_date"),
            F.lit(kind).alias("kind"),
            signed_amount.alias("movement"),
        )

    invoices = get_ledger_invoices(open_views(spark, source).invoices, settings)
    amount = F.col("amount")
    charge_and_payment = F.array(
        build_entry("issue_date", "charge", amount),
        build_entry("paid_date", "payment", -amount),
    )
    entries = invoices.select("os_id", "id", F.inline(charge_and_payment)).filter(
        F.col("entry_date").isNotNull()
    )
    entry_order = GroupOrdering(within=("os_id",), by=("entry_date", "kind", "id"))
    lines = entry_order.scan(
        entry_order.cut(entries),
        running={"line_no": F.lit(1), "balance": F.col("movement")},
    )
    return lines.select(
        "os_id",
        "line_no",
        "entry_date",
        "kind",
        "id",
        "movement",
        F.col("balance").cast(MONEY_TOTAL_TYPE),
    )


def month_end_receivables(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each payer's billing, collections, open and overdue balance and days sales outstanding per month end.

    An invoice's contribution depends only on the four month ends at which its state changes, so invoices are
    pre-aggregated by those dates before being exploded across the calendar.
    """
    invoices = get_ledger_invoices(open_views(spark, source).invoices, settings)
    cohorts = invoices.groupBy(
        "os_id",
        F.last_day("issue_date").alias("issued_by"),
        F.last_day(rules.first_overdue_day("issue_date", settings)).alias("overdue_by"),
        F.last_day(F.date_add("issue_date", DSO_DAYS)).alias("old_by"),
        F.last_day("paid_date").alias("paid_by"),
    ).agg(total().alias("amount"))

    month_end = F.col("month_end")
    is_issued = F.col("issued_by") <= month_end
    is_open = is_issued & (F.col("paid_by").isNull() | (F.col("paid_by") > month_end))
    balances = (
        cohorts.withColumn(
            "month_end",
            explode_dates(list_month_ends(settings.first_day, settings.run_date)),
        )
        .groupBy("os_id", "month_end")
        .agg(
            total(where=F.col("issued_by") == month_end).alias("billed"),
            total(where=F.col("paid_by") == month_end).alias("collected"),
            total(where=is_open).alias("open_amount"),
            total(where=is_open & (F.col("overdue_by") <= month_end)).alias(
                "overdue_amount"
            ),
            total(where=is_issued & (F.col("old_by") > month_end)).alias(
                "recently_billed"
            ),
        )
    )
    dso = F.when(
        F.col("recently_billed") > 0,
        safe_divide(DSO_DAYS * F.col("open_amount"), "recently_billed"),
    )
    return balances.withColumn("dso", dso).drop("recently_billed")
