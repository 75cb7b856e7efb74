"""Invoice history since the source snapshot, reconstructed from the change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField, timestamp_ntz_literal, seconds_between
from duebook.functions.measures import first_matching_label, null_as_false, total
from duebook.functions.text import upper_unaccented
from duebook.operators import reports
from duebook.operators.invoices import invoice_lines, with_age, with_payer
from duebook.operators.joins import lookup_join, with_match_flag
from duebook.operators.ordered import GroupOrdering
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_committed_by,
    is_collected_version,
    is_pending_version,
    get_invoices_as_of,
    get_latest_versions,
    get_initial_versions,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import replace_table
from duebook.sinks.scratch import OutputPath, resolve_output_folder, stage
from duebook.sources.schemas import CHANGES, INVOICES, PAYERS, SERVICES, TAGS
from duebook.sources.views import Source, open_views

SECONDS_PER_WEEK = 7 * 24 * 3600


def _select_statuses(versions: DataFrame, *extra_cols: str) -> DataFrame:
    status = F.when(~F.col("deleted"), upper_unaccented("status"))
    return versions.select(
        "id", *COMMIT_ORDER, "deleted", status.alias("status"), *extra_cols
    )


def get_status_intervals(
    invoices: DataFrame, changes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per interval in which an invoice existed with the same status, for invoices with changes.

    ``earlier`` holds the values of ``extra_cols`` just before the interval. Invoices with many changes are split
    across tasks to limit skew.
    """
    change_versions = stage(
        get_latest_versions(
            _select_statuses(changes_to_versions(changes), *extra_cols), "committed_ts"
        )
    )
    initial_versions = lookup_join(
        _select_statuses(get_initial_versions(invoices), *extra_cols),
        change_versions.select("id").distinct(),
        "id",
        "left_semi",
    )

    commit_ordering = GroupOrdering(within=("id",), by=("committed_ts",))
    state = F.struct("deleted", "status")
    prev_version = F.col("earlier")
    versions = commit_ordering.scan(
        commit_ordering.cut(initial_versions.unionByName(change_versions)),
        previous={"earlier": F.struct(state.alias("state"), *extra_cols)},
    )
    numbered_versions = commit_ordering.scan(
        stage(
            versions.filter(prev_version.isNull() | (prev_version.state != state)).drop(
                "change_id", *extra_cols
            )
        ),
        running={"version_no": (~F.col("deleted")).cast("int")},
        following={"valid_to": F.col("committed_ts")},
    )
    intervals = numbered_versions.filter(~F.col("deleted")).withColumnRenamed(
        "committed_ts", "valid_from"
    )
    return intervals.select(
        "id",
        F.col("version_no").cast("int"),
        "status",
        "valid_from",
        "valid_to",
        "earlier",
    )


def invoice_status_history(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write each invoice's status history (SCD Type 2) to ``<output>/status_history``.

    ``valid_from`` is null for a status already in the invoice view. ``valid_to`` is exclusive, and null for the
    current status. A change in case or accents alone doesn't start a new row; reinsertion after a delete does.
    """
    views = open_views(spark, source, INVOICES, CHANGES)
    unchanged_invoices = lookup_join(
        views.invoices, views.changes.select("id").distinct(), "id", "left_anti"
    )
    unchanged_history = unchanged_invoices.select(
        "id", F.lit(1).alias("version_no"), upper_unaccented("status").alias("status")
    )
    changed_history = get_status_intervals(views.invoices, views.changes).drop(
        "earlier"
    )
    history = changed_history.unionByName(unchanged_history, allowMissingColumns=True)
    return replace_table(
        resolve_output_folder(spark, output) / "status_history", history
    )


def bounced_payments(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each direct transition from collected back to pending, meaning a reported payment never arrived.

    The number, payer and amount come from the invoice's last collected version. ``collected_ts`` is null if the
    payment is already in the invoice view, and ``resolved_ts`` is null if the invoice is still pending.
    """
    views = open_views(spark, source, INVOICES, CHANGES, PAYERS)
    history = stage(
        get_status_intervals(
            views.invoices, views.changes, "invoice_no", "os_id", "amount"
        )
    )
    collected = history.filter(rules.is_collected(settings)).select(
        "id", "valid_from", "valid_to"
    )
    pending = history.filter(rules.is_pending(settings)).select(
        "id", "valid_from", "valid_to", "earlier"
    )
    bounces = collected.toDF("id", "collected_ts", "bounced_ts").join(
        pending.toDF("id", "bounced_ts", "resolved_ts", "earlier"), ["id", "bounced_ts"]
    )
    bounces_with_payer = with_payer(
        bounces.select("*", "earlier.*"), views.payers, "left"
    )
    return bounces_with_payer.select(
        "id",
        "invoice_no",
        "os_id",
        "payer",
        "amount",
        "collected_ts",
        "bounced_ts",
        "resolved_ts",
    )


def overdue_invoices_as_of(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    until: datetime | None = None,
) -> DataFrame:
    """Return the point-in-time overdue report as of ``until``, using the statuses in effect at that time.

    Running the standard report for another date only shifts the ages; this also reconstructs the invoices.
    """
    views = open_views(spark, source, INVOICES, CHANGES, PAYERS, SERVICES, TAGS)
    as_of_settings = settings.but(as_of=settings.followed_until(until))
    invoices = with_age(
        get_invoices_as_of(as_of_settings.as_of, views.invoices, views.changes),
        as_of_settings,
    )
    return reports.build_overdue_report(
        invoice_lines(invoices, views.payers, views.services, views.tags),
        as_of_settings,
    )


def _get_weekly_versions(versions: DataFrame, settings: Settings) -> DataFrame:
    """Return versions with the first ``week`` whose run includes them, where week 0 is ``settings.as_of``.

    ``due_week`` is the first week in which a pending version issued in the report years is overdue.
    """
    week = F.greatest(
        F.ceil(
            seconds_between(timestamp_ntz_literal(settings.as_of), "committed_ts")
            / SECONDS_PER_WEEK
        ),
        F.lit(0),
    )
    days_until_overdue = (
        settings.overdue_days
        + 1
        - DateField.of(versions, "issued").age_days(settings.as_of)
    )
    due_week = F.when(days_until_overdue <= 0, 0).otherwise(
        F.ceil(days_until_overdue / 7)
    )
    exit_reasons = {
        "deleted": F.col("deleted"),
        "collected": is_collected_version(settings),
    }
    return versions.select(
        "id",
        *COMMIT_ORDER,
        "os_id",
        "service_id",
        "amount",
        week.cast("int").alias("week"),
        F.when(
            is_pending_version(settings) & rules.issued_in_years(versions, settings),
            due_week,
        ).alias("due_week"),
        first_matching_label(exit_reasons, "other_exit").alias("way_out"),
    )


def overdue_week_over_week(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    until: datetime | None = None,
) -> DataFrame:
    """Summarize the invoices that entered, stayed on or left the overdue report in each weekly run up to ``until``.

    Each run includes the changes committed by then. Exits are split by reason and use their last reported amount.
    Versions valid for the same weeks are pre-aggregated to avoid exploding every invoice by week, and unchanged
    invoices go directly to that aggregation.
    """
    views = open_views(spark, source, INVOICES, CHANGES, PAYERS, SERVICES)
    until = settings.followed_until(until)
    num_weeks = (until - settings.as_of) // timedelta(weeks=1)
    initial_versions = _get_weekly_versions(
        get_initial_versions(views.invoices.filter(rules.is_pending(settings))),
        settings,
    )
    change_versions = changes_to_versions(
        views.changes.filter(
            is_committed_by(settings.as_of + timedelta(weeks=num_weeks))
        )
    )
    versions = with_match_flag(
        initial_versions.unionByName(_get_weekly_versions(change_versions, settings)),
        change_versions,
        "id",
        "changed",
    )
    versions = with_match_flag(versions, views.payers, "os_id", "known_payer")
    versions = with_match_flag(versions, views.services, "service_id", "known_service")
    reportable_due_week = F.when(
        F.col("known_payer") & F.col("known_service"), F.col("due_week")
    ).alias("due_week")
    versions = stage(
        versions.select(
            "id",
            *COMMIT_ORDER,
            "week",
            "amount",
            "way_out",
            reportable_due_week,
            "changed",
        )
    )

    # Only an invoice's latest version per week reaches this window, which bounds the partition size.
    invoice_window = Window.partitionBy("id").orderBy("week")
    window_cols = {
        "last_week": F.coalesce(
            F.lead("week").over(invoice_window) - 1, F.lit(num_weeks)
        ),
        "earlier_due_week": F.lag("due_week").over(invoice_window),
        "earlier_amount": F.lag("amount").over(invoice_window),
    }
    unchanged_versions = versions.filter(~F.col("changed")).withColumn(
        "last_week", F.lit(num_weeks)
    )
    pre_aggregated = (
        get_latest_versions(versions.filter("changed"), "week")
        .withColumns(window_cols)
        .unionByName(unchanged_versions, allowMissingColumns=True)
        .groupBy("week", "last_week", "due_week", "earlier_due_week", "way_out")
        .agg(
            F.count("*").alias("invoices"),
            total().alias("amount"),
            total("earlier_amount").alias("earlier_amount"),
        )
    )

    run_week = F.col("run")
    prev_due_week = F.when(
        run_week == F.col("week"), F.col("earlier_due_week")
    ).otherwise(F.col("due_week"))
    is_overdue = null_as_false(F.col("due_week") <= run_week)
    was_overdue = null_as_false(prev_due_week < run_week)
    movement = (
        F.when(is_overdue & was_overdue, "stayed")
        .when(is_overdue, "entered")
        .otherwise(F.col("way_out"))
    )
    return (
        pre_aggregated.withColumn("run", F.explode(F.sequence("week", "last_week")))
        .filter((run_week > 0) & (is_overdue | was_overdue))
        .groupBy(
            F.date_add(F.lit(settings.run_date), 7 * run_week).alias("run_date"),
            movement.alias("movement"),
        )
        .agg(
            F.sum("invoices").alias("invoices"),
            total(
                F.when(is_overdue, F.col("amount")).otherwise(F.col("earlier_amount"))
            ).alias("amount"),
        )
    )
