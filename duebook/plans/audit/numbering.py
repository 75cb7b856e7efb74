"""Audit jobs for invoice numbering and chains of replacement invoices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import days_until
from duebook.functions.text import REPLACED_INVOICE_PATTERN, REPLACEMENT_PREFIX
from duebook.operators.graphs import find_chain_roots
from duebook.operators.invoices import with_dates
from duebook.operators.joins import lookup_join, with_match_flag
from duebook.operators.ordered import GroupOrdering
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.views import Source, open_views

INVOICE_NUMBER_PATTERN = r"^[0-9]{1,5}-[0-9]{1,8}\z"

# Serials have at most eight digits, so this caps both serials per block and blocks per series at 10,000.
SERIALS_PER_BLOCK = 10_000


def _finding_struct(
    first_serial: Column, last_serial: Column, kind: str, invoice_count: Column
) -> Column:
    return F.struct(
        first_serial.alias("first_serial"),
        last_serial.alias("last_serial"),
        F.lit(kind).alias("kind"),
        invoice_count.cast("long").alias("invoices"),
    )


def _gap_before(min_serial_col: str, max_serial_col: str, window: WindowSpec) -> Column:
    """Return the gap between the previous row's maximum serial and this row's minimum, or null if there is none."""
    gap_start = F.lag(max_serial_col).over(window.orderBy(min_serial_col)) + 1
    gap_end = F.col(min_serial_col) - 1
    return F.when(
        gap_start <= gap_end, _finding_struct(gap_start, gap_end, "gap", F.lit(0))
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the skipped serial ranges and the reused serials in each invoice series.

    Gaps are detected within blocks of serials and between blocks, so no single task processes a whole series.
    """
    serial, count = F.col("serial"), F.col("count")
    invoices = open_views(spark, source).invoices.filter(
        F.col("invoice_no").rlike(INVOICE_NUMBER_PATTERN)
    )
    parsed_numbers = invoices.select(
        F.substring_index("invoice_no", "-", 1).try_cast("int").alias("series"),
        F.substring_index("invoice_no", "-", -1).try_cast("long").alias("serial"),
    )
    block_id = F.floor(serial / SERIALS_PER_BLOCK)

    intra_block_gap = _gap_before(
        "serial", "serial", Window.partitionBy("series", block_id)
    )
    reuse_finding = F.when(count > 1, _finding_struct(serial, serial, "reused", count))
    serial_counts = (
        parsed_numbers.groupBy("series", "serial")
        .count()
        .withColumn("findings", F.array(intra_block_gap, reuse_finding))
    )
    intra_block_findings = serial_counts.select(
        "series", F.explode("findings").alias("finding")
    )

    block_bounds = parsed_numbers.groupBy("series", block_id).agg(
        F.min(serial).alias("lowest"), F.max(serial).alias("highest")
    )
    inter_block_gap = _gap_before("lowest", "highest", Window.partitionBy("series"))
    findings = intra_block_findings.unionByName(
        block_bounds.select("series", inter_block_gap.alias("finding"))
    )
    return findings.filter(F.col("finding").isNotNull()).select("series", "finding.*")


def find_replacement_links(invoices: DataFrame) -> DataFrame:
    """Return each replacement invoice's ``id`` with its ``parent_id`` and ``parent_issue_date``.

    The parent is the latest earlier invoice with the referenced number. References and candidate parents are
    unioned and scanned in order, which avoids a many-to-many join on heavily reused and referenced numbers.
    """
    referenced_number = F.regexp_extract("notes", REPLACED_INVOICE_PATTERN, 1)
    references = invoices.filter(F.col("notes").startswith(REPLACEMENT_PREFIX)).select(
        referenced_number.alias("invoice_no"), "id"
    )
    references = stage(references.filter(F.col("invoice_no") != ""))
    candidates = lookup_join(
        invoices, references.select("invoice_no").distinct(), "invoice_no", "left_semi"
    )
    candidate_struct = F.struct("id", "issue_date").alias("carrier")
    candidates = with_dates(candidates, "issue_date").select(
        "invoice_no", "id", candidate_struct
    )

    # An invoice's reference row sorts before its candidate row, so it can't be its own parent.
    combined = references.unionByName(candidates, allowMissingColumns=True)
    combined = combined.withColumn("carries", F.col("carrier").isNotNull())
    ordering = GroupOrdering(within=("invoice_no",), by=("id", "carries"))
    resolved = ordering.scan(
        ordering.cut(combined), previous={"parent": F.col("carrier")}
    )
    return resolved.filter(~F.col("carries") & F.col("parent").isNotNull()).select(
        "id",
        F.col("parent.id").alias("parent_id"),
        F.col("parent.issue_date").alias("parent_issue_date"),
    )


def reissue_chains(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each replacement invoice with the root of its chain and its true age, from the root's issue date."""
    links = stage(find_replacement_links(open_views(spark, source).invoices))
    parents = links.select(
        F.col("parent_id").alias("id"), "parent_issue_date"
    ).distinct()
    chains = lookup_join(
        find_chain_roots(links), parents.toDF("root_id", "root_issue_date"), "root_id"
    )
    return with_match_flag(chains, parents, "id", "replaced").select(
        "id",
        "root_id",
        "depth",
        "root_issue_date",
        days_until(settings.run_date, "root_issue_date").alias("true_age_days"),
        (~F.col("replaced")).alias("is_latest"),
    )
