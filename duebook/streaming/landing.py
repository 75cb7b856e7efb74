"""Ingest each change exactly once, no matter how late it or its duplicates arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import seconds_between
from duebook.operators.versions import DELETE, INSERT, UPDATE
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sinks.tables import TableSpec, TableSet
from duebook.sources.schemas import CHANGES
from duebook.sources.views import Source, open_views
from duebook.streaming.feeds import Feed, create_replay_feed

LANDED_CHANGES = TableSpec("changes", partition_by=("change_day",))

LATE_THRESHOLD_SECONDS = 3600


def arrival_delay_seconds() -> Column:
    """Return the exact delay, in seconds, between a change's commit and its arrival."""
    return seconds_between("committed_ts", "received_ts")


def to_landing_schema(changes_df: DataFrame) -> DataFrame:
    """Restore the change log's source column names and add the commit date as ``change_day``."""
    return CHANGES.with_source_names(
        changes_df.withColumn("change_day", F.col("committed_ts").cast("date")),
        "change_day",
    )


def append_new_changes(
    tables: TableSet, table: TableSpec, changes_df: DataFrame, key_column: str
) -> DataFrame:
    """Deduplicate changes, append those whose key isn't already in the table, and return the appended rows.

    Duplicates share a ``change_day``, so the anti-join only checks rows from the batch's earliest day onward.
    Unlike stateful streaming deduplication, this needs neither a watermark nor unbounded state.
    """
    new_changes_df = changes_df.distinct()
    if table in tables:
        earliest_day = changes_df.agg(F.min("change_day")).scalar()
        existing_df = tables.read(table).filter(F.col("change_day") >= earliest_day)
        new_changes_df = new_changes_df.join(
            existing_df.select(key_column), key_column, "left_anti"
        )
    return tables.add(
        table,
        (
            new_changes_df.hint("rebalance", *table.partition_by)
            if table.partition_by
            else new_changes_df
        ),
    )


def stream_change_landing(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Ingest the change stream into ``<output>/change_landing``, partitioned by commit date.

    Returns daily metrics for the landed data: change counts by operation, distinct invoices and arrival delays.
    """
    tables = TableSet(resolve_output_folder(spark, output) / "change_landing")
    feed = feed or create_replay_feed(open_views(spark, source), CHANGES, tables.folder)
    changes_df = to_landing_schema(feed.read(spark, CHANGES))
    feed.follow(
        changes_df,
        tables,
        lambda batch_df: append_new_changes(
            tables, LANDED_CHANGES, batch_df, "cambio_id"
        ),
    )

    landed_df = CHANGES.with_library_names(tables.read(LANDED_CHANGES), "change_day")
    operation = F.col("operation")
    delay_seconds = F.floor(arrival_delay_seconds()).cast("long")
    return landed_df.groupBy("change_day").agg(
        F.count("*").alias("changes"),
        F.count_if(operation == INSERT).alias("inserts"),
        F.count_if(operation == UPDATE).alias("updates"),
        F.count_if(operation == DELETE).alias("deletes"),
        F.count_distinct("id").alias("invoices"),
        F.count_if(delay_seconds > LATE_THRESHOLD_SECONDS).alias("late_changes"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
