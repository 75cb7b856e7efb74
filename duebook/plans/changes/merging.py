"""Tables updated incrementally from batches of the change log.

Every row is versioned by the commit time and id of its change, and the latest version wins. A merge therefore
never reads or rewrites the table, and batches may be late, duplicated or out of order.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import days_until
from duebook.operators import reports
from duebook.operators.invoices import invoice_lines, build_lines_for_subset
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_pending_version,
    get_latest_versions,
    get_initial_versions,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.layouts import PENDING
from duebook.sinks.scratch import OutputPath, resolve_output_folder, staged
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from duebook.sources.schemas import CHANGES, INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views

INVOICE_REPLICA_TABLE = TableSpec("invoices", key=("id",), version=COMMIT_ORDER)
PENDING_LINES_TABLE = TableSpec("pending_lines", key=("id",), version=COMMIT_ORDER)


def merge_change_batches(
    tables: TableSet,
    changes: DataFrame,
    period: str,
    merge_fn: Callable[[DataFrame], object],
) -> None:
    """Batch changes by the ``week`` or ``month`` received and call ``merge_fn`` on each batch's versions.

    Each batch runs in its own step. A batch merged by an earlier run is skipped unless it has new changes.
    """
    merged_batches = tables.notes.get("deliveries", {})
    batched_changes = changes.withColumn(
        "delivery", F.trunc(F.col("received_ts").cast("date"), period).cast("string")
    )
    batch_stats = (
        batched_changes.groupBy("delivery")
        .agg(F.count("*"), F.max("change_id"))
        .collect()
    )
    unmerged_batches = {
        batch_id: stats
        for batch_id, *stats in sorted(batch_stats)
        if merged_batches.get(batch_id) != stats
    }
    if not unmerged_batches:
        return
    with staged(
        changes_to_versions(
            batched_changes.filter(F.col("delivery").isin(*unmerged_batches))
        ),
        "delivery",
    ) as versions:
        for batch_id, stats in unmerged_batches.items():
            merged_batches = {**merged_batches, batch_id: stats}
            with tables.step(deliveries=merged_batches):
                merge_fn(
                    versions.filter(F.col("delivery") == batch_id).drop("delivery")
                )


def invoice_upsert(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Upsert weekly change batches into the invoice replica in ``<output>/invoice_copy`` and return it.

    The first run does a full load of the invoice view; later runs read only the change log. The result uses the
    view's column names and adds ``last_change_id``.
    """
    views = open_views(spark, source)
    tables = TableSet(resolve_output_folder(spark, output) / "invoice_copy")
    if INVOICE_REPLICA_TABLE not in tables:
        with tables.step():
            tables.replace(INVOICE_REPLICA_TABLE, get_initial_versions(views.invoices))
    merge_change_batches(
        tables,
        views.changes,
        "week",
        lambda versions: tables.add(
            INVOICE_REPLICA_TABLE, get_latest_versions(versions)
        ),
    )
    replica = tables.read(INVOICE_REPLICA_TABLE).withColumnRenamed(
        "change_id", "last_change_id"
    )
    return INVOICES.with_source_names(replica, "last_change_id")


def read_pending_report(tables: TableSet, as_of_date: date) -> DataFrame:
    """Read the aging report as of a date. Ages are derived from issue dates on read, so aging needs no rewrite."""
    lines = tables.read(PENDING_LINES_TABLE).withColumn(
        "age_days", days_until(as_of_date, "issue_date")
    )
    return lines.select("id", *PENDING.columns)


def pending_report_incremental(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    until: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the aging report in ``<output>/pending_report`` from monthly change batches.

    The first run writes the full report for the run date. A refresh joins only the changed invoices, and replaces
    or deletes all their lines. Returns the report with ages as of the date of ``until``.
    """
    views = open_views(spark, source, CHANGES, PAYERS, SERVICES, TAGS)
    until = settings.followed_until(until)
    tables = TableSet(
        resolve_output_folder(spark, output) / "pending_report"
    ).kept_under(settings.timeless())
    lookup_tables = (views.payers, views.services, views.tags)
    stored_columns = [
        "id",
        *COMMIT_ORDER,
        *(name for name in PENDING.columns if name != "age_days"),
    ]

    def upsert_batch(versions: DataFrame) -> None:
        with staged(get_latest_versions(versions)) as changed_invoices:
            lines = reports.with_aging_columns(
                build_lines_for_subset(
                    changed_invoices.filter(is_pending_version(settings)),
                    *lookup_tables
                ),
                settings,
            )
            tables.add(
                PENDING_LINES_TABLE,
                build_upsert_part(
                    changed_invoices.select("id", *COMMIT_ORDER),
                    lines.select(*stored_columns),
                ),
            )

    if PENDING_LINES_TABLE not in tables:
        initial_lines = invoice_lines(
            get_initial_versions(views.invoices).filter(is_pending_version(settings)),
            *lookup_tables
        )
        with tables.step():
            tables.replace(
                PENDING_LINES_TABLE,
                reports.with_aging_columns(initial_lines, settings).select(
                    *stored_columns
                ),
            )
    merge_change_batches(tables, views.changes, "month", upsert_batch)
    return read_pending_report(tables, until.date())
