"""Raise one alert for each invoice that becomes overdue.

An invoice can become overdue through age alone, with no change event. Alerts are therefore stored as soon as
their timestamp is known, and count as raised once it is reached. An earlier payment retracts the alert.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField, timestamp_ntz_literal
from duebook.functions.measures import null_as_false
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_committed_by,
    is_pending_version,
    get_latest_versions,
    get_initial_versions,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from duebook.sources.schemas import CHANGES
from duebook.sources.views import Source, open_views
from duebook.streaming.feeds import Feed, create_replay_feed

DEADLINES = TableSpec("deadlines", sorted_by="id")
ALERTS = TableSpec("alerts", key=("id",))


def _with_deadlines(versions_df: DataFrame, settings: Settings) -> DataFrame:
    """Derive ``due_ts``, the midnight from which each version is overdue, or null if it never is."""
    due_day = rules.first_overdue_day(
        DateField.of(versions_df, "issued").strict(), settings
    )
    due_ts = F.when(is_pending_version(settings), due_day.cast("timestamp_ntz"))
    return versions_df.select(
        "id", *COMMIT_ORDER, due_ts.alias("due_ts"), "os_id", "amount"
    )


def compute_first_alerts(deadlines_df: DataFrame, start_ts: datetime) -> DataFrame:
    """Return when each invoice first becomes overdue, excluding those already overdue at ``start_ts``.

    That is either the commit time of a version that is already due, or a midnight at which some day's last
    version is still current. Versions can therefore be aggregated to one row per invoice and day before sorting.
    """

    def build_alert(alert_ts: Column, version: Column) -> Column:
        return F.struct(
            alert_ts.alias("alert_ts"),
            version["os_id"].alias("os_id"),
            version["amount"].alias("amount"),
        )

    valid_from = F.col("since")
    version = F.struct("since", "due_ts", "os_id", "amount")
    effective_df = get_latest_versions(
        deadlines_df.withColumn(
            "since", F.greatest("committed_ts", timestamp_ntz_literal(start_ts))
        ),
        "since",
    )
    daily_df = effective_df.groupBy("id", valid_from.cast("date").alias("day")).agg(
        F.min(valid_from).alias("first_change"),
        F.min(
            F.when(F.col("due_ts") <= valid_from, build_alert(valid_from, version))
        ).alias("on_commit"),
        F.max(version).alias("overnight"),
    )
    due_ts = F.col("overnight.due_ts")
    next_change_ts = F.lead("first_change").over(
        Window.partitionBy("id").orderBy("day")
    )
    midnight_alert = F.when(
        due_ts.isNotNull() & ~null_as_false(next_change_ts <= due_ts),
        build_alert(due_ts, F.col("overnight")),
    )
    candidates_df = daily_df.select(
        "id", F.coalesce("on_commit", midnight_alert).alias("alert")
    )
    first_alerts_df = (
        candidates_df.groupBy("id")
        .agg(F.min("alert").alias("alert"))
        .select("id", "alert.*")
    )
    return first_alerts_df.filter(F.col("alert_ts") > timestamp_ntz_literal(start_ts))


def read_raised_alerts(tables: TableSet, by: datetime) -> DataFrame:
    """Return the alerts raised at or before ``by``, flagging whether each invoice is still overdue at that time."""
    cutoff_ts = timestamp_ntz_literal(by)
    raised_df = tables.read(ALERTS).filter(F.col("alert_ts") <= cutoff_ts)
    current_df = get_latest_versions(
        tables.read(DEADLINES).filter(is_committed_by(by)).drop("os_id", "amount")
    )
    return raised_df.join(
        current_df.select(
            "id", null_as_false(F.col("due_ts") <= cutoff_ts).alias("still_overdue")
        ),
        "id",
    )


def stream_overdue_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Maintain one alert in ``<output>/overdue_alerts`` per invoice that becomes overdue after ``settings.as_of``.

    Each micro-batch recomputes the alerts of the affected invoices, so a late-arriving change corrects or
    retracts any alert it invalidates. Returns the alerts raised by ``until``.
    """
    views = open_views(spark, source)
    until = settings.followed_until(until)
    tables = TableSet(
        resolve_output_folder(spark, output) / "overdue_alerts"
    ).kept_under(settings)

    def upsert_alerts(batch_df: DataFrame) -> None:
        new_deadlines_df = tables.add(DEADLINES, batch_df)
        alerts_df = compute_first_alerts(
            tables.mentions_of(DEADLINES, new_deadlines_df), settings.as_of
        )
        tables.add(
            ALERTS,
            build_upsert_part(new_deadlines_df.select("id").distinct(), alerts_df),
        )

    if ALERTS not in tables:
        pending_df = get_initial_versions(
            views.invoices.filter(rules.is_pending(settings))
        )
        with tables.step():
            initial_deadlines_df = tables.replace(
                DEADLINES, _with_deadlines(pending_df, settings)
            )
            not_yet_due_df = initial_deadlines_df.filter(
                F.col("due_ts") > timestamp_ntz_literal(settings.as_of)
            )
            tables.replace(
                ALERTS,
                not_yet_due_df.select(
                    "id", F.col("due_ts").alias("alert_ts"), "os_id", "amount"
                ),
            )
    feed = feed or create_replay_feed(views, CHANGES, tables.folder)
    feed.follow(
        _with_deadlines(changes_to_versions(feed.read(spark, CHANGES)), settings),
        tables,
        upsert_alerts,
    )
    return read_raised_alerts(tables, until)
