"""Data quality checks on the source views before a run."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.operators.copies import get_duplicate_rows
from duebook.operators.invoices import with_dates
from duebook.operators.joins import union_all, with_match_flag
from duebook.session import map_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import DatePartitionedOutput, replace_table
from duebook.sinks.scratch import OutputPath, resolve_output_folder, stage
from duebook.sources.schemas import (
    ASSIGNMENTS,
    INVOICES,
    SERVICES,
    TAGS,
    TYPED_INVOICES,
    WEEKLY_VIEWS,
    View,
)
from duebook.sources.views import Source, Views, open_views


@dataclass(frozen=True)
class Findings:
    """The rules that a view was checked against, and one row per violation, labeled with ``rule_name``."""

    rule_names: tuple[str, ...]
    breaches: DataFrame

    def __add__(self, other: "Findings") -> "Findings":
        return Findings(
            self.rule_names + other.rule_names,
            self.breaches.unionByName(other.breaches),
        )


def _check_row_rules(
    view: View, df: DataFrame, failure_conditions: dict[str, Column]
) -> Findings:
    """Check all of a view's row-level rules in one pass. A condition that evaluates to null is not a violation."""
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    violations = df.withColumn("rule_name", F.explode(failed_rules)).filter(
        F.col("rule_name").isNotNull()
    )
    return Findings(
        tuple(failure_conditions), view.with_source_names(violations, "rule_name")
    )


def _with_orphan_flag(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Add an ``orphan`` column that is true when the key is null or missing from ``parent_df``.

    Only keys are shuffled to find the unmatched ones. As long as those are few, the full rows are never shuffled.
    """
    unmatched_keys = stage(
        df.select(key)
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return with_match_flag(df, unmatched_keys, key, "orphan").withColumn(
        "orphan", F.col("orphan") | F.col(key).isNull()
    )


def _check_duplicates(views: Views, view: View, rule_name: str) -> Findings:
    return Findings(
        (rule_name,),
        get_duplicate_rows(views.raw(view)).withColumn("rule_name", F.lit(rule_name)),
    )


def _check_invoices(views: Views, settings: Settings) -> Findings:
    invoices = _with_orphan_flag(views.invoices, views.services, "service_id")
    invoices = with_match_flag(invoices, views.payers, "os_id", "known_payer")
    failure_conditions = {
        "unknown_payer": ~F.col("known_payer"),
        "unknown_service": F.col("orphan"),
        "bad_amount": F.col("amount").isNull() | (F.col("amount") <= 0),
        "no_issue_date": F.col("issue_date").isNull(),
        "sent_before_issue": F.col("sent_date") < F.col("issue_date"),
        "paid_before_sent": F.col("paid_date") < F.col("sent_date"),
        "collected_undated": F.col("paid_date").isNull() & rules.is_collected(settings),
    }
    return _check_row_rules(INVOICES, with_dates(invoices), failure_conditions)


def _check_tags(views: Views, settings: Settings) -> Findings:
    invoice_ids = views.invoices.select("id").unionByName(
        views.typed_invoices.select("id")
    )
    tags = _with_orphan_flag(views.tags, invoice_ids, "id")
    return _check_row_rules(
        TAGS, tags, {"orphan_tag": F.col("orphan")}
    ) + _check_duplicates(views, TAGS, "repeated_tag")


def _check_services(views: Views, settings: Settings) -> Findings:
    return _check_duplicates(views, SERVICES, "repeated_service")


def _check_assignments(views: Views, settings: Settings) -> Findings:
    assignments = _with_orphan_flag(views.assignments, views.services, "service_id")
    failure_conditions = {
        "orphan_assignment": F.col("orphan"),
        "ends_before_start": F.col("end_date") < F.col("start_date"),
    }
    return _check_row_rules(ASSIGNMENTS, assignments, failure_conditions)


CHECKS: dict[View, Callable[[Views, Settings], Findings]] = {
    INVOICES: _check_invoices,
    TAGS: _check_tags,
    SERVICES: _check_services,
    ASSIGNMENTS: _check_assignments,
}


def source_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Find the rows that the reports would silently drop, double-count or misinterpret.

    A missing view or column, or a wrong type, raises :class:`duebook.SourceError`. Each violation is written, as
    the unchanged row with its rule name, to ``<output>/quarantine/<view>`` under the run date. Returns the checked
    and failed row counts for every rule.
    """
    views = open_views(spark, source)
    map_concurrently(
        spark,
        lambda view: view.conform(views.delivered(view), strict=True),
        (*WEEKLY_VIEWS, TYPED_INVOICES),
    )
    quarantine_root = resolve_output_folder(spark, output) / "quarantine"

    def validate_view(view: View) -> DataFrame:
        findings = CHECKS[view](views, settings)
        folder = (
            DatePartitionedOutput(quarantine_root / view.name, "run_date")
            .on(settings.run_date)
            .folder
        )
        quarantined = replace_table(folder, findings.breaches)
        checked = views.raw(view).select(F.lit(None).cast("string").alias("rule_name"))
        counts = checked.unionByName(quarantined.select("rule_name")).agg(
            F.count_if(F.col("rule_name").isNull()).alias("checked_rows"),
            *(
                F.count_if(F.col("rule_name") == name).alias(name)
                for name in findings.rule_names
            ),
        )
        return counts.unpivot(
            "checked_rows", list(findings.rule_names), "rule_name", "failed_rows"
        )

    return union_all(map_concurrently(spark, validate_view, CHECKS)).select(
        "rule_name", "checked_rows", "failed_rows"
    )
