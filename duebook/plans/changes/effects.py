"""Effects of each change on invoice fields and payer balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.calendar import explode_dates, list_month_starts
from duebook.functions.measures import first_matching_label, null_as_false, total
from duebook.operators.joins import lookup_join
from duebook.operators.ordered import GroupOrdering
from duebook.operators.versions import (
    COMMIT_ORDER,
    changes_to_versions,
    is_collected_version,
    is_pending_version,
    get_initial_versions,
)
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import replace_table
from duebook.sinks.scratch import OutputPath, resolve_output_folder, staged
from duebook.sources.schemas import CHANGES, INVOICES
from duebook.sources.views import Source, Views, open_views

MOVEMENT_TYPES = (
    "billed",
    "reopened",
    "collected",
    "removed",
    "transferred",
    "corrected",
)


def get_state_transitions(views: Views, state: Column) -> DataFrame:
    """Return one row per distinct change, with the invoice's ``state`` before (``old``) and after (``new``) it.

    Either is null when the invoice doesn't exist. Invoices with many changes are split across tasks to limit skew.
    """

    def select_states(invoice_versions: DataFrame) -> DataFrame:
        return invoice_versions.select(
            "id", *COMMIT_ORDER, F.when(~F.col("deleted"), state).alias("new")
        )

    commit_ordering = GroupOrdering(within=("id",), by=COMMIT_ORDER)
    with staged(
        select_states(changes_to_versions(views.changes)).distinct()
    ) as change_states:
        initial_states = lookup_join(
            select_states(get_initial_versions(views.invoices)),
            change_states.select("id").distinct(),
            "id",
            "left_semi",
        )
        versions = commit_ordering.cut(initial_states.unionByName(change_states))
    transitions = commit_ordering.scan(
        versions, previous={"before": F.struct("new")}
    ).filter(F.col("change_id").isNotNull())
    return transitions.select(
        "id", *COMMIT_ORDER, F.col("before.new").alias("old"), "new"
    )


def invoice_edit_trail(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write one row per modified field, with its old and new values as strings, to ``<output>/edit_trail``.

    A change to a nonexistent invoice produces no rows, and a delete sets every field to null. ``after_sending``
    flags edits made once the invoice had a sent date, which auditors review first.
    """
    column_names = [field.source_name for field in INVOICES.fields[1:]]
    string_values = F.array(
        *(F.col(field.name).cast("string") for field in INVOICES.fields[1:])
    )
    old = F.col("old")
    new = F.col("new")
    field_index = F.col("place")
    edits = get_state_transitions(
        open_views(spark, source, INVOICES, CHANGES), string_values
    ).filter(old.isNotNull())
    exploded_fields = edits.select(
        "*", F.posexplode(F.lit(column_names)).alias("place", "column_name")
    )
    edit_trail = exploded_fields.filter(
        ~old[field_index].eqNullSafe(new[field_index])
    ).select(
        F.col("change_id").alias("cambio_id"),
        "column_name",
        "id",
        F.col("committed_ts").alias("changed_ts"),
        old[field_index].alias("old_value"),
        new[field_index].alias("new_value"),
        new.isNull().alias("deleted"),
        null_as_false(old[INVOICES.names[1:].index("sent")] != "").alias(
            "after_sending"
        ),
    )
    return replace_table(
        resolve_output_folder(spark, output) / "edit_trail", edit_trail
    )


def receivables_rollforward(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    until: datetime | None = None,
) -> DataFrame:
    """Reconcile each payer's monthly pending balance from ``opening`` to ``closing``, exact to the cent.

    Covers the run date's month through the month of ``until``. An invoice that becomes pending is ``billed`` if
    new, otherwise ``reopened``; one that stops being pending is ``collected`` or ``removed``. One that stays pending
    is ``transferred`` between payers at its old amount, and the difference is ``corrected`` under the new payer.
    """
    views = open_views(spark, source, INVOICES, CHANGES)
    months = list_month_starts(settings.run_date, settings.followed_until(until).date())
    amount = F.coalesce("amount", F.lit(0)).alias("amount")
    status_flags = is_pending_version(settings).alias("pending"), is_collected_version(
        settings
    ).alias("paid")
    old, new = F.col("old"), F.col("new")
    was_pending = null_as_false(old.pending)
    is_pending = null_as_false(new.pending)

    def build_entry(
        conditions: dict[str, Column], version: Column, delta: Column
    ) -> Column:
        return F.struct(
            first_matching_label(conditions).alias("kind"),
            version.os_id.alias("os_id"),
            delta.alias("amount"),
        )

    entries = F.array(
        build_entry(
            {
                "transferred": was_pending & is_pending,
                "collected": was_pending & new.paid,
                "removed": was_pending,
            },
            old,
            -old.amount,
        ),
        build_entry({"transferred": was_pending & is_pending}, new, old.amount),
        build_entry(
            {"corrected": was_pending & is_pending}, new, new.amount - old.amount
        ),
        build_entry(
            {
                "billed": is_pending & old.isNull(),
                "reopened": is_pending & ~was_pending,
            },
            new,
            new.amount,
        ),
    )
    transitions = get_state_transitions(views, F.struct(*status_flags, "os_id", amount))
    movements = transitions.select(
        F.trunc(F.col("committed_ts").cast("date"), "month").alias("month"),
        F.inline(entries),
    )
    opening_entries = (
        get_initial_versions(views.invoices)
        .filter(is_pending_version(settings))
        .select("os_id", amount)
    )
    ledger = movements.filter(F.col("kind").isNotNull()).unionByName(
        opening_entries, allowMissingColumns=True
    )
    monthly_totals = ledger.groupBy("os_id", "month", "kind").agg(
        total().alias("amount")
    )

    entry_month = F.col("month")
    report_month = F.col("month_start")
    by_payer_month = monthly_totals.withColumn(
        "month_start", explode_dates(months)
    ).groupBy("os_id", "month_start")
    return by_payer_month.agg(
        total(where=~null_as_false(entry_month >= report_month)).alias("opening"),
        *(
            total(where=(entry_month == report_month) & (F.col("kind") == kind)).alias(
                kind
            )
            for kind in MOVEMENT_TYPES
        ),
        total(where=~null_as_false(entry_month > report_month)).alias("closing"),
    )
