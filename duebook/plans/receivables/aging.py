"""Aging and overdue reports on current receivables, for the collections team."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField
from duebook.functions.measures import (
    assign_age_bucket,
    first_matching_label,
    safe_divide,
)
from duebook.functions.text import format_client_name
from duebook.operators import staffing
from duebook.operators.invoices import (
    debt_rollup_aggregates,
    debt_aggregates,
    aggregate_overdue_by_client,
    get_distinct_overdue_invoices,
    with_age,
    with_payer,
    with_service,
)
from duebook.operators.ordered import GroupOrdering
from duebook.operators.tags import with_tag_list
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views

AGING_BUCKET_LIMITS = (45, 90, 180, 365)

# A client falls in a tier if the higher-ranked clients hold less than this percentage of the total debt.
TIER_THRESHOLD_PERCENT = {"A": 80, "B": 95}


def aging_by_payer(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    limits: tuple[int, ...] = AGING_BUCKET_LIMITS,
) -> DataFrame:
    """Aggregate pending invoices by payer and aging bucket, with each bucket's share of the payer's balance."""
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES)
    pending = with_age(
        views.invoices.filter(rules.is_pending(settings)), settings
    ).filter(F.col("age_days").isNotNull())
    bucket = assign_age_bucket(F.col("age_days"), limits).alias("band")
    by_service = pending.groupBy("service_id", "os_id", bucket).agg(*debt_aggregates())
    by_bucket = (
        with_service(by_service, views.services)
        .groupBy("os_id", "band")
        .agg(*debt_rollup_aggregates())
    )
    share = safe_divide("amount", F.sum("amount").over(Window.partitionBy("os_id")))
    return with_payer(by_bucket, views.payers).select(
        "os_id",
        "band",
        "payer",
        "invoices",
        "amount",
        "max_age_days",
        share.alias("payer_share"),
    )


def overdue_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    per_payer: int = 20,
) -> DataFrame:
    """Return each payer's largest overdue invoices, one row per invoice, with the payer's overdue count.

    Spark keeps only each task's top ``per_payer`` rows before the shuffle, so large payers do not cause
    skew. Client names and tags are joined only for the selected invoices.
    """
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES, TAGS)
    overdue = get_distinct_overdue_invoices(
        views.invoices, views.payers, views.services, settings
    )
    overdue = stage(
        overdue.select("os_id", "id", "invoice_no", "amount", "age_days", "service_id")
    )
    priority_window = Window.partitionBy("os_id").orderBy(
        F.desc_nulls_last("amount"), F.desc("age_days"), "id"
    )
    top_invoices = overdue.withColumn(
        "priority", F.row_number().over(priority_window)
    ).filter(F.col("priority") <= per_payer)
    top_invoices = stage(
        top_invoices.join(
            overdue.groupBy("os_id").agg(F.count("*").alias("payer_overdue")), "os_id"
        )
    )

    services = views.services.join(top_invoices, "service_id", "left_semi")
    enriched = with_service(
        top_invoices,
        services,
        format_client_name(settings.null_name_text).alias("client"),
    )
    return with_tag_list(
        enriched, views.tags.join(top_invoices, "id", "left_semi")
    ).select(
        "os_id",
        "priority",
        "id",
        "invoice_no",
        "amount",
        "age_days",
        "client",
        "tags",
        "payer_overdue",
    )


def overdue_client_concentration(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Rank all clients by overdue amount, with their cumulative share and ABC tier."""
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES)
    amount = F.col("amount")
    clients = aggregate_overdue_by_client(
        views.invoices.filter(amount > 0), views.payers, views.services, settings
    )
    amount_desc_order = GroupOrdering(within=(), by=("negated", "client_id"))
    ranked = amount_desc_order.scan(
        amount_desc_order.cut(clients.withColumn("negated", -amount)),
        running={"place": F.lit(1), "amount_so_far": amount},
        overall={"debt": amount},
    )
    preceding_amount = F.col("amount_so_far") - amount
    tier = first_matching_label(
        {
            name: preceding_amount * 100 < F.col("debt") * percent
            for name, percent in TIER_THRESHOLD_PERCENT.items()
        },
        "C",
    )
    share = safe_divide("amount_so_far", "debt")
    return ranked.select(
        "client_id",
        "invoices",
        "amount",
        "place",
        share.alias("running_share"),
        tier.alias("tier"),
    )


def unsent_invoices(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return overdue invoices with a missing or unparseable sent date, which need an internal fix, not collection."""
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES)
    sent_field = DateField.of(views.invoices, "sent")
    unsent = get_distinct_overdue_invoices(
        views.invoices, views.payers, views.services, settings
    ).filter(sent_field.lenient().isNull())
    cause = first_matching_label(
        {"unreadable_date": sent_field.present()}, "never_sent"
    )
    return unsent.select(
        "id", "invoice_no", "os_id", "payer", "amount", "age_days", cause.alias("cause")
    )


def clients_at_risk(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return clients on both alert lists: those with overdue invoices and a service unstaffed past the gap limit."""
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES, ASSIGNMENTS)
    overdue_by_client = aggregate_overdue_by_client(
        views.invoices, views.payers, views.services, settings
    )
    overdue_by_client = overdue_by_client.withColumnsRenamed(
        {"invoices": "overdue_invoices", "amount": "overdue_amount"}
    )
    unassigned = staffing.filter_awaiting_assignee(views.services, settings)
    unstaffed = staffing.filter_over_gap_limit(
        unassigned, staffing.summarize_assignments(views.assignments), settings
    )
    gaps_by_client = unstaffed.groupBy("client_id").agg(
        F.count("*").alias("unstaffed_services"),
        F.max("gap_days").alias("max_gap_days"),
    )
    return overdue_by_client.join(gaps_by_client, "client_id")
