"""Streaming versions of the overdue and staffing reports, built with the same operators as the weekly run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.functions import rules
from duebook.operators import reports, staffing
from duebook.operators.invoices import build_lines_for_subset
from duebook.operators.ranges import near_keys_of
from duebook.session import map_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, resolve_output_folder, staged
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, PAYERS, SERVICES, TAGS, View
from duebook.sources.views import Source, Views, open_views
from duebook.streaming.feeds import Feed, create_replay_feed

OVERDUE_LINES = TableSpec("overdue_lines")
REJECTS = TableSpec("rejects")
WAITING_SERVICES = TableSpec("waiting_services", sorted_by="service_id")
UNSTAFFED = TableSpec("unstaffed_services", key=("service_id",))


def _get_sorted_copy(tables: TableSet, views: Views, view: View) -> DataFrame:
    """Return a key-sorted copy of the view, stored with the report and refreshed only if the view may have changed."""
    table = TableSpec(view.name, sorted_by=view.names[0])
    fingerprint = views.fingerprint(view)
    if fingerprint is None or tables.notes.get(view.name) != fingerprint:
        with tables.step(**{view.name: fingerprint}):
            tables.replace(table, table.rearranged(views.table(view)))
    return tables.read(table)


def stream_overdue_invoices(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append to the overdue report in ``<output>/overdue_stream`` as invoice extracts arrive, and return it.

    Payers, services and tags are static during a run, and each micro-batch prunes services and tags to its own key
    ranges. Pending lines with an unparseable issue date go to a rejects table alongside the report.
    """
    views = open_views(spark, source, PAYERS, SERVICES, TAGS)
    tables = TableSet(
        resolve_output_folder(spark, output) / "overdue_stream"
    ).kept_under(settings)
    services_df, tags_df = (
        _get_sorted_copy(tables, views, view) for view in (SERVICES, TAGS)
    )

    def append_report_lines(batch_df: DataFrame) -> None:
        with staged(batch_df) as staged_df:
            services_filter, tags_filter = map_concurrently(
                spark, partial(near_keys_of, staged_df), ["service_id", "id"]
            )
            lines_df = build_lines_for_subset(
                staged_df,
                views.payers,
                services_df.filter(services_filter),
                tags_df.filter(tags_filter),
            )
            tables.add(OVERDUE_LINES, reports.build_overdue_report(lines_df, settings))
            tables.add(REJECTS, reports.filter_rejected_lines(lines_df, settings))

    feed = feed or create_replay_feed(views, INVOICES, tables.folder)
    invoices_df = feed.read(spark, INVOICES)
    is_rejected = rules.is_pending(settings) & rules.has_invalid_issue_date(invoices_df)
    feed.follow(
        invoices_df.filter(rules.is_overdue(invoices_df, settings) | is_rejected),
        tables,
        append_report_lines,
    )
    return tables.read(OVERDUE_LINES)


def stream_unstaffed_services(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the staffing report in ``<output>/unstaffed_stream`` as assignments arrive, and return it.

    The report is initialized with no assignment history. Spark's state store holds one summary per service,
    and each micro-batch upserts or deletes rows only for the affected services.
    """
    views = open_views(spark, source)
    tables = TableSet(
        resolve_output_folder(spark, output) / "unstaffed_stream"
    ).kept_under(settings)
    feed = feed or create_replay_feed(views, ASSIGNMENTS, tables.folder)
    summaries_df = staffing.summarize_assignments(feed.read(spark, ASSIGNMENTS))

    def upsert_report_rows(batch_df: DataFrame) -> None:
        with staged(batch_df) as updated_summaries_df:
            affected_services_df = tables.mentions_of(
                WAITING_SERVICES, updated_summaries_df
            )
            report_df = staffing.format_unstaffed_report(
                affected_services_df, updated_summaries_df, settings
            )
            tables.add(
                UNSTAFFED,
                build_upsert_part(affected_services_df.select("service_id"), report_df),
            )

    if UNSTAFFED not in tables:
        with tables.step():
            waiting_services_df = tables.replace(
                WAITING_SERVICES,
                staffing.filter_awaiting_assignee(views.services, settings),
            )
            empty_summaries_df = spark.createDataFrame([], summaries_df.schema).limit(0)
            tables.replace(
                UNSTAFFED,
                staffing.format_unstaffed_report(
                    waiting_services_df, empty_summaries_df, settings
                ),
            )
    feed.follow(summaries_df, tables, upsert_report_rows)
    return staffing.sort_by_gap(tables.read(UNSTAFFED))
