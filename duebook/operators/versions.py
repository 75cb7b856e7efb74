"""Invoice version history and point-in-time snapshots.

A version is the state of an invoice after one change, with ``committed_ts``, ``change_id`` and ``deleted``. The
invoice view holds the initial versions. Their ``committed_ts`` and ``change_id`` are null, so they sort
before every change.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import timestamp_ntz_literal
from duebook.functions.measures import null_as_false
from duebook.settings import Settings

COMMIT_ORDER = ("committed_ts", "change_id")

# Operation codes used in the change log.
INSERT, UPDATE, DELETE = "I", "U", "D"


def get_initial_versions(invoices: DataFrame) -> DataFrame:
    null_commit_columns = {
        "committed_ts": F.lit(None).cast("timestamp_ntz"),
        "change_id": F.lit(None).cast("long"),
    }
    return invoices.withColumns({**null_commit_columns, "deleted": F.lit(False)})


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change records to versions. A delete becomes a tombstone; any other operation is a full-row upsert."""
    return changes.withColumn("deleted", F.col("operation") == DELETE).drop(
        "operation", "received_ts"
    )


def is_committed_by(as_of: datetime) -> Column:
    """Return whether the version was committed at or before ``as_of``. Always true for initial versions."""
    return F.col("committed_ts").isNull() | (
        F.col("committed_ts") <= timestamp_ntz_literal(as_of)
    )


def is_pending_version(settings: Settings) -> Column:
    """Return whether the version is pending and not deleted; never null."""
    return ~F.col("deleted") & null_as_false(rules.is_pending(settings))


def is_collected_version(settings: Settings) -> Column:
    """Return whether the version is collected and not deleted; never null."""
    return ~F.col("deleted") & null_as_false(rules.is_collected(settings))


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest committed version for each invoice, optionally also grouped by ``extra_keys``.

    Duplicate changes count once. Partial aggregation keeps one version per group in each task before the
    shuffle, regardless of how often the invoice changed.
    """
    group_columns = ("id", *extra_keys)
    payload = F.struct(
        *(name for name in versions.columns if name not in group_columns)
    )
    return (
        versions.groupBy(*group_columns)
        .agg(F.max_by(payload, F.struct(*COMMIT_ORDER)).alias("last"))
        .select(*group_columns, "last.*")
    )


def get_invoices_as_of(
    as_of: datetime, invoices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the invoice view with all changes committed at or before ``as_of`` applied."""
    changed = get_latest_versions(
        changes_to_versions(changes).filter(is_committed_by(as_of))
    )
    unchanged = invoices.join(changed, "id", "left_anti")
    return unchanged.unionByName(
        changed.filter(~F.col("deleted")).select(*invoices.columns)
    )
