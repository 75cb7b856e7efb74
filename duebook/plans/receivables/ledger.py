"""The unified, typed invoice ledger and billing aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.measures import total
from duebook.functions.text import format_client_name, upper_unaccented
from duebook.operators.invoices import (
    filter_pending_or_collected,
    with_dates,
    with_payer,
    with_service,
)
from duebook.operators.joins import union_all
from duebook.operators.tags import with_tag_list
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import replace_table
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.schemas import INVOICES, PAYERS, SERVICES, TAGS, TYPED_INVOICES
from duebook.sources.views import Source, open_views

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def invoice_ledger(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Write the union of both invoice views to ``<output>/ledger``, partitioned by issue year, and return its rows.

    Dates are parsed, statuses are normalized and tags are collected into a list. No invoice is dropped or
    duplicated, so amounts can be summed.
    """
    views = open_views(spark, source, INVOICES, TYPED_INVOICES, PAYERS, SERVICES, TAGS)
    invoices = union_all(
        with_dates(views.table(view))
        .drop("issued", "sent", "paid")
        .withColumn("source_view", F.lit(view.name))
        for view in (INVOICES, TYPED_INVOICES)
    )
    # Names widen every row, so join them after the tags, and join the small payers table last.
    invoices = with_tag_list(invoices, views.tags)
    invoices = with_service(
        invoices,
        views.services,
        format_client_name(settings.null_name_text).alias("client"),
        how="left",
    )
    ledger = with_payer(invoices, views.payers, "left").select(
        "source_view",
        "id",
        "invoice_no",
        "amount",
        "issue_date",
        "sent_date",
        "paid_date",
        upper_unaccented("status").alias("status"),
        "os_id",
        "payer",
        "service_id",
        "client",
        "tags",
        F.year("issue_date").alias("issue_year"),
    )
    return replace_table(
        resolve_output_folder(spark, output) / "ledger", ledger, "issue_year"
    ).drop("issue_year")


def billing_cube(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Cube invoice counts, amounts and exact distinct client counts by payer, issue year and service type.

    ``rolled_up`` is the grouping ID: a bitmask of the aggregated dimensions, worth 4, 2 and 1 in that order.
    """
    views = open_views(spark, source, INVOICES, PAYERS, SERVICES)
    invoices = with_payer(
        with_dates(filter_pending_or_collected(views.invoices, settings), "issue_date"),
        views.payers,
    )
    # Services are billed monthly, so pre-aggregating by year reduces the rows before the join and the cube expansion.
    yearly_totals = invoices.groupBy(
        "os_id", F.year("issue_date").alias("issue_year"), "service_id"
    ).agg(
        F.count("*").alias("invoices"),
        total().alias("billed"),
        total(where=F.col("pending")).alias("pending_amount"),
    )
    enriched = with_service(
        yearly_totals, views.services, "client_id", rules.normalized_service_type()
    )
    dimensions = ["os_id", "issue_year", "service_type"]
    cube = enriched.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("invoices").alias("invoices"),
        total("billed").alias("billed"),
        total("pending_amount").alias("pending_amount"),
        F.count_distinct("client_id").alias("clients"),
    )
    return cube.select(
        "rolled_up", *dimensions, "invoices", "billed", "pending_amount", "clients"
    )


def client_summaries(invoices: DataFrame, services: DataFrame) -> DataFrame:
    """Return the invoice count and a HyperLogLog sketch of billed clients for each payer and issue year."""
    invoice_years = with_dates(invoices, "issue_date").select(
        "os_id", F.year("issue_date").alias("issue_year"), "service_id"
    )
    yearly_counts = (
        invoice_years.dropna().groupBy("os_id", "issue_year", "service_id").count()
    )
    billed_clients = with_service(
        yearly_counts, services.filter(F.col("client_id").isNotNull()), "client_id"
    )
    return billed_clients.groupBy("os_id", "issue_year").agg(
        F.sum("count").alias("invoices"),
        F.hll_sketch_agg("client_id", SKETCH_PRECISION).alias("client_sketch"),
    )


def merge_client_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients by payer and year, with all subtotals. Null marks a rolled-up dimension."""
    return sketches.cube("os_id", "issue_year").agg(
        F.sum("invoices").alias("invoices"),
        F.hll_sketch_estimate(F.hll_union_agg("client_sketch")).alias("clients"),
    )


def approx_billed_clients(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write compact client sketches to ``<output>/client_summaries`` and compute all totals from that table alone."""
    views = open_views(spark, source, INVOICES, SERVICES)
    sketches = client_summaries(views.invoices, views.services)
    return merge_client_sketches(
        replace_table(
            resolve_output_folder(spark, output) / "client_summaries", sketches
        )
    )
