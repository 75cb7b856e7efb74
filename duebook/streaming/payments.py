"""Streaming jobs that match payments to invoice sent events and sessionize payment postings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import DateField, timestamp_ntz_literal, seconds_between
from duebook.functions.measures import total
from duebook.operators.joins import lookup_join
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_collected_version,
    is_pending_version,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from duebook.sources.schemas import CHANGES
from duebook.sources.views import Source, open_views
from duebook.streaming.feeds import Feed, create_replay_feed
from duebook.streaming.landing import append_new_changes, to_landing_schema

MILESTONES = TableSpec("milestones", sorted_by="id")
MATCHES = TableSpec("matches", key=("id",))

LATE_ARRIVALS = TableSpec("late_arrivals")
POSTINGS = TableSpec("postings")
SESSIONS = TableSpec("sessions", key=("os_id", "first_ts"))


def _extract_milestones(changes_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the changes in which an invoice is either sent and pending, or ``collected``."""
    versions_df = changes_to_versions(changes_df).withColumn(
        "collected", is_collected_version(settings)
    )
    is_sent = is_pending_version(settings) & DateField.of(versions_df, "sent").present()
    return versions_df.filter(F.col("collected") | is_sent).select(
        "id", *COMMIT_ORDER, "collected", "os_id", "amount"
    )


def match_timely_collections(milestones_df: DataFrame, settings: Settings) -> DataFrame:
    """Match each invoice's first sent event to its next collection, if within ``settings.collection_days``."""
    commit_order = F.struct(*COMMIT_ORDER)
    first_sent_df = (
        milestones_df.filter(~F.col("collected"))
        .groupBy("id")
        .agg(F.min(commit_order).alias("sending"))
    )
    later_collections_df = lookup_join(
        milestones_df.filter("collected"), first_sent_df, "id"
    ).filter(commit_order > F.col("sending"))
    sent_ts = F.col("sending.committed_ts")
    collected_ts = F.col("committed_ts")
    match = F.struct(
        sent_ts.alias("sent_ts"),
        collected_ts.alias("collected_ts"),
        F.datediff(collected_ts.cast("date"), sent_ts.cast("date")).alias(
            "days_between"
        ),
        "os_id",
        "amount",
    )
    first_matches_df = (
        later_collections_df.groupBy("id")
        .agg(F.min_by(match, commit_order).alias("match"))
        .select("id", "match.*")
    )
    return first_matches_df.filter(F.col("days_between") <= settings.collection_days)


def stream_sent_to_collected(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain, in ``<output>/sent_to_collected``, the invoices with a sent event followed by an on-time collection.

    The two events may arrive in either order and with any delay. A match is retained if the payment later bounces.
    """
    tables = TableSet(
        resolve_output_folder(spark, output) / "sent_to_collected"
    ).kept_under(settings.timeless())

    def upsert_matches(batch_df: DataFrame) -> None:
        new_milestones_df = tables.add(MILESTONES, batch_df)
        matches_df = match_timely_collections(
            tables.mentions_of(MILESTONES, new_milestones_df), settings
        )
        tables.add(
            MATCHES,
            build_upsert_part(new_milestones_df.select("id").distinct(), matches_df),
        )

    feed = feed or create_replay_feed(open_views(spark, source), CHANGES, tables.folder)
    feed.follow(
        _extract_milestones(feed.read(spark, CHANGES), settings), tables, upsert_matches
    )
    return tables.read(MATCHES)


def _postings(changes_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the changes that record a payment and were committed on the payment date."""
    versions_df = changes_to_versions(changes_df).withColumn(
        "change_day", F.col("committed_ts").cast("date")
    )
    is_same_day_payment = is_collected_version(settings) & (
        DateField.of(versions_df, "paid").lenient() == F.col("change_day")
    )
    postings_df = versions_df.filter(F.col("os_id").isNotNull() & is_same_day_payment)
    return postings_df.select(*COMMIT_ORDER, "change_day", "os_id", "amount")


def _build_session_fragments(postings_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each payer's postings into tumbling windows of length ``gap``, which never span two sessions."""
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), "committed_ts")
        / gap.total_seconds()
    )
    fragments_df = postings_df.groupBy("os_id", time_bucket.alias("slot")).agg(
        F.min("committed_ts").alias("first_ts"),
        F.max("committed_ts").alias("last_ts"),
        F.count("*").alias("postings"),
        total().alias("amount"),
    )
    return fragments_df.drop("slot")


def merge_session_fragments(fragments_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each payer's session fragments that overlap or are at most ``gap`` apart.

    A payer has at most two fragments per ``gap`` interval, regardless of its number of postings.
    """
    payer_window = Window.partitionBy("os_id").orderBy("first_ts", "last_ts")
    session_expiry_ts = F.max("last_ts").over(
        payer_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    flagged_df = fragments_df.withColumn("opens", F.col("first_ts") > session_expiry_ts)
    grouped_by_session = flagged_df.withColumn(
        "session", F.count_if("opens").over(payer_window)
    ).groupBy("os_id", "session")
    return grouped_by_session.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("postings").alias("postings"),
        total().alias("amount"),
    ).drop("session")


def stream_remittance_sessions(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
    gap_minutes: int = 30,
    max_delay_hours: int = 72,
) -> DataFrame:
    """Sessionize each payer's payment postings in ``<output>/remittances``, for reconciliation with bank transfers.

    A session continues while consecutive postings are at most ``gap_minutes`` apart. It is stored as soon as its
    first posting arrives, and later arrivals may extend it or merge it with the next. Changes that arrive more
    than ``max_delay_hours`` after their commit are routed to a separate late arrivals table.
    """
    tables = TableSet(resolve_output_folder(spark, output) / "remittances")
    tables.kept_under(
        settings.timeless(), gap_minutes=gap_minutes, max_delay_hours=max_delay_hours
    )
    gap = timedelta(minutes=gap_minutes)
    is_late = F.col("received_ts") > F.col("committed_ts") + F.lit(
        timedelta(hours=max_delay_hours)
    )

    def upsert_sessions(batch_df: DataFrame) -> None:
        append_new_changes(
            tables,
            LATE_ARRIVALS,
            to_landing_schema(batch_df.filter(is_late)),
            "cambio_id",
        )
        postings_df = append_new_changes(
            tables,
            POSTINGS,
            _postings(batch_df.filter(~is_late), settings),
            "change_id",
        )
        fragments_df = _build_session_fragments(postings_df, gap)
        sessions_df = (
            tables.read(SESSIONS) if SESSIONS in tables else fragments_df.limit(0)
        )
        merge_candidates_df = sessions_df.filter(
            F.col("last_ts")
            >= postings_df.agg(F.min("committed_ts") - F.lit(gap)).scalar()
        )
        tables.add(
            SESSIONS,
            build_upsert_part(
                merge_candidates_df.select(*SESSIONS.key),
                merge_session_fragments(
                    merge_candidates_df.unionByName(fragments_df), gap
                ),
            ),
        )

    feed = feed or create_replay_feed(open_views(spark, source), CHANGES, tables.folder)
    feed.follow(feed.read(spark, CHANGES), tables, upsert_sessions)
    return tables.read(SESSIONS)
