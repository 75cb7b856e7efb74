"""The weekly job: build the reports from a single join and publish them if the manifest allows it."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField
from duebook.functions.measures import first_matching_label
from duebook.operators import reports, staffing
from duebook.operators.columns import with_columns_evaluated_once, create_literal_df
from duebook.operators.invoices import invoice_lines, lines_of_many, with_age
from duebook.plans.weekly.reports import rejects_folder
from duebook.plans.weekly.snapshot import extract_views
from duebook.session import run_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.archive import open_report_archive
from duebook.sinks.attempts import replace_table
from duebook.sinks.folders import Folder
from duebook.sinks.formats import PARQUET, FileFormat, resolve_format
from duebook.sinks.layouts import COLLECTED, OVERDUE, PENDING, UNSTAFFED
from duebook.sinks.scratch import OutputPath, resolve_output_folder, stage
from duebook.sources.jdbc import Database
from duebook.sources.schemas import WEEKLY_VIEWS
from duebook.sources.views import Source, Views, open_views

log = logging.getLogger(__name__)

# Maps each report to the manifest column that holds its row count.
MANIFEST_COUNTS = {
    OVERDUE.name: "overdue",
    PENDING.name: "pending",
    COLLECTED.name: "collected",
    UNSTAFFED.name: "unstaffed",
}

# Numeric columns, then low-cardinality strings, then free text: this order compresses better in a shuffle.
_PASSTHROUGH_COLUMNS = (
    "id",
    "service_id",
    "os_id",
    "amount",
    "status",
    "period",
    "issued",
    "sent",
    "paid",
    "invoice_no",
    "notes",
)


@dataclass(frozen=True)
class Manifest:
    """Control totals for a run, counted in report lines.

    ``pending_all`` and ``pending_in_years`` are counted before lines with a missing or unparseable issue
    date are dropped, so comparing them with the reports shows how many lines were lost to bad dates.
    """

    run_date: date
    pending_in_years: int
    pending_all: int
    overdue: int
    pending: int
    collected: int
    unstaffed: int
    rejected: int

    @classmethod
    def of(
        cls, lines_df: DataFrame, unstaffed_df: DataFrame, settings: Settings
    ) -> "Manifest":
        """Build the manifest by counting the output of :func:`select_run_lines` and the staffing report.

        ``observe`` would avoid this small job, but in Spark 4.1 it leaves the session unable to apply MLlib models.
        """
        kind = F.col("kind")
        conditions = {
            "pending_in_years": (kind != "collected") & F.col("in_years"),
            "pending_all": kind != "collected",
            "pending": kind.isin("overdue", "waiting"),
            **{name: kind == name for name in ("overdue", "collected", "rejected")},
        }
        counts_df = lines_df.agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        line_counts, unstaffed_count = run_concurrently(
            lines_df.sparkSession, counts_df.first, unstaffed_df.count
        )
        return cls(settings.run_date, unstaffed=unstaffed_count, **line_counts.asDict())

    @property
    def publish(self) -> bool:
        """Whether to publish. The accountants only need reports if there are overdue or collected lines."""
        return self.overdue + self.collected > 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        counts = {
            name: F.lit(value).cast("long")
            for name, value in asdict(self).items()
            if name != "run_date"
        }
        return create_literal_df(
            spark, [{"run_date": self.run_date, **counts, "publish": self.publish}]
        )


@dataclass(frozen=True)
class WeeklyRun:
    """The results of a weekly run, computed but not yet published."""

    settings: Settings
    reports: dict[str, DataFrame]
    rejects: DataFrame
    manifest: Manifest

    @classmethod
    def compute(cls, views: Views, settings: Settings) -> "WeeklyRun":
        """Join the views once and stage the lines. Counts scan only the flag columns; reports filter on ``kind``.

        The lines are staged unpartitioned: partitioning by ``kind`` would need another full sort, which spills.
        """
        build_lines = partial(lines_of_many, keys_from=views.invoices)
        lines_df, unstaffed_df = run_concurrently(
            views.spark,
            lambda: stage(select_run_lines(views, settings, build_lines)),
            lambda: stage(
                staffing.build_unstaffed_report(
                    views.services, views.assignments, settings
                )
            ),
        )

        def filter_by_kind(*kinds: str) -> DataFrame:
            return lines_df.filter(F.col("kind").isin(*kinds))

        overdue_df = reports.with_annotation(
            reports.with_aging_columns(filter_by_kind("overdue"), settings)
        )
        return cls(
            settings,
            reports={
                OVERDUE.name: overdue_df.select(*OVERDUE.columns),
                PENDING.name: reports.with_aging_columns(
                    filter_by_kind("overdue", "waiting"), settings
                ).select(*PENDING.columns),
                COLLECTED.name: reports.format_collected_report(
                    filter_by_kind("collected"), settings
                ),
                UNSTAFFED.name: staffing.sort_by_gap(unstaffed_df),
            },
            rejects=reports.filter_rejected_lines(filter_by_kind("rejected"), settings),
            manifest=Manifest.of(lines_df, unstaffed_df, settings),
        )

    def deliver(self, root: Folder, file_format: FileFormat = PARQUET) -> None:
        """Publish the reports if the manifest allows it. Always write rejects, which may explain a skipped publish."""
        write_rejects = partial(
            replace_table, rejects_folder(root, self.settings), self.rejects
        )
        if not self.manifest.publish:
            write_rejects()
            log.info(
                "Nothing is overdue or collected, so no report was published: %s",
                self.manifest,
            )
            return
        draft = open_report_archive(root).draft(
            self.reports, self.settings, file_format
        )
        draft.publish(
            write_rejects,
            partial(draft.write_manifest, self.manifest.to_frame(root.spark)),
        )
        log.info("Published %s: %s", draft.attempt.folder.path, self.manifest)


def select_run_lines(
    views: Views,
    settings: Settings,
    build_lines: Callable[..., DataFrame] = invoice_lines,
) -> DataFrame:
    """Return the invoice lines that a run counts or reports, with ``kind`` and ``in_years`` columns.

    Invoices are filtered before the joins. Ages and classifications are derived afterwards to keep them out of shuffles.
    """
    invoices_df = views.invoices
    is_pending = rules.is_pending(settings)
    filtered_df = invoices_df.filter(
        is_pending | rules.is_collected_on_time(invoices_df, settings)
    ).select(*_PASSTHROUGH_COLUMNS)
    lines_df = with_age(
        build_lines(filtered_df, views.payers, views.services, views.tags), settings
    )
    kind_conditions = {
        "collected": ~is_pending,
        "overdue": rules.is_overdue_from_age(lines_df, settings),
        "waiting": F.col("issue_date").isNotNull(),
        "rejected": DateField.of(invoices_df, "issued").present(),
    }
    flag_columns = {
        "kind": first_matching_label(kind_conditions, "undated"),
        "in_years": rules.issued_in_years(invoices_df, settings),
    }
    return with_columns_evaluated_once(lines_df, flag_columns).drop(
        "id", "os_id", "service_id"
    )


def compute_run_manifest(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> Manifest:
    """Compute the manifest as a dry run, reading only the required columns and writing nothing."""
    views = open_views(spark, source, *WEEKLY_VIEWS)
    unstaffed_df = staffing.build_unstaffed_report(
        views.services, views.assignments, settings
    )
    return Manifest.of(select_run_lines(views, settings), unstaffed_df, settings)


def prepare_run(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> WeeklyRun:
    """Validate the five source views and compute a run from them, without publishing anything."""
    return WeeklyRun.compute(open_views(spark, source, *WEEKLY_VIEWS), settings)


def weekly_run(
    spark: SparkSession,
    source: Source | Database,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    file_format: str | FileFormat = PARQUET.name,
) -> DataFrame:
    """Run the weekly job and return its one-row manifest.

    The four reports and the manifest are published atomically to ``<output>/reports/run_date=<date>``.
    Lines with an unparseable issue date go to ``<output>/rejects/run_date=<date>``. A database source is first
    snapshotted to ``<output>/snapshots``, so that every report reads the same rows.
    """
    resolved_format = resolve_format(file_format)
    root = resolve_output_folder(spark, output)
    if isinstance(source, Database):
        source = extract_views(spark, source, settings, root.path)
    run = prepare_run(spark, source, settings)
    run.deliver(root, resolved_format)
    return run.manifest.to_frame(spark)
