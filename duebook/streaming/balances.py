"""Incrementally maintain each payer's pending balance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.measures import total
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_pending_version,
    get_latest_versions,
    get_initial_versions,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sinks.tables import TableSpec, TableSet
from duebook.sources.schemas import CHANGES
from duebook.sources.views import Source, open_views
from duebook.streaming.feeds import Feed, create_replay_feed

DEBTS = TableSpec("debts", key=("id",), version=COMMIT_ORDER, sorted_by="id")
BALANCES = TableSpec("balances")


def _extract_debts(versions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the debtor and amount for each invoice version. ``os_id`` is null unless the version is pending."""
    debtor_id = F.when(is_pending_version(settings), F.col("os_id"))
    return versions_df.select(
        "id", *COMMIT_ORDER, "deleted", debtor_id.alias("os_id"), "amount"
    )


def _ledger_entry(debt_alias: str, sign: int) -> Column:
    """Build a struct that adds the aliased debt to its payer's balance, or subtracts it if ``sign`` is negative."""
    amount = sign * F.col(f"{debt_alias}.amount")
    return F.struct(
        f"{debt_alias}.os_id", F.lit(sign).alias("invoices"), amount.alias("amount")
    )


def _build_correction_entries(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a reversal and a replacement entry for each incoming debt that is newer than the existing version."""
    joined_df = incoming_df.alias("new").join(
        get_latest_versions(existing_df).alias("old"), "id", "left"
    )
    old_order, new_order = (
        F.struct(*(f"{side}.{name}" for name in COMMIT_ORDER))
        for side in ("old", "new")
    )
    return joined_df.filter(new_order > old_order).select(
        F.inline(F.array(_ledger_entry("old", -1), _ledger_entry("new", 1)))
    )


def _aggregate_balances(entries_df: DataFrame) -> DataFrame:
    """Sum ledger entries by payer ID, including unknown IDs so that payers registered later have correct balances."""
    grouped_by_payer = entries_df.filter(F.col("os_id").isNotNull()).groupBy("os_id")
    return grouped_by_payer.agg(
        F.sum("invoices").alias("invoices"), total().alias("amount")
    )


def stream_payer_balance(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain each payer's pending invoice count and amount in ``<output>/payer_balance``, and return them.

    Balances are initialized from the invoice view, then updated with each micro-batch's deltas. An invoice
    reassigned to another payer is subtracted from the previous payer's balance.
    """
    views = open_views(spark, source)
    tables = TableSet(
        resolve_output_folder(spark, output) / "payer_balance"
    ).kept_under(settings.timeless())

    def update_balances(batch_df: DataFrame) -> None:
        previous_snapshot = tables.as_they_stand()
        incoming_df = tables.add(DEBTS, get_latest_versions(batch_df))
        corrections_df = _build_correction_entries(
            previous_snapshot.mentions_of(DEBTS, incoming_df), incoming_df
        )
        tables.replace(
            BALANCES,
            _aggregate_balances(tables.read(BALANCES).unionByName(corrections_df)),
        )

    if BALANCES not in tables:
        pending_df = get_initial_versions(
            views.invoices.filter(rules.is_pending(settings))
        )
        with tables.step():
            initial_debts_df = tables.replace(
                DEBTS, _extract_debts(pending_df, settings)
            )
            tables.replace(
                BALANCES,
                _aggregate_balances(initial_debts_df.withColumn("invoices", F.lit(1))),
            )
    feed = feed or create_replay_feed(views, CHANGES, tables.folder)
    feed.follow(
        _extract_debts(changes_to_versions(feed.read(spark, CHANGES)), settings),
        tables,
        update_balances,
    )
    balances_df = tables.read(BALANCES).withColumnsRenamed(
        {"invoices": "pending_invoices", "amount": "pending_amount"}
    )
    return views.payers.join(balances_df, "os_id", "left").fillna(0)
