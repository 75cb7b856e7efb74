"""Anomaly scoring to prioritize invoices for audit.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), with one histogram per peer
group. A feature's score is log2 of the ratio between the counts of the group's mode and the invoice's value.
The mode scores 0, and scores are summed, so several mild anomalies can rank as high as one severe anomaly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import calendar_months_between
from duebook.functions.measures import first_matching_label
from duebook.operators import coverage
from duebook.operators.invoices import with_billed_month, with_dates, with_service
from duebook.operators.joins import lookup_join
from duebook.operators.tags import normalize_tags, count_tags_per_invoice
from duebook.session import map_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import stage
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, SERVICES, TAGS
from duebook.sources.views import Source, Views, open_views

# Maps each feature to the columns that define its peer group.
PEER_GROUP_COLUMNS = {
    "payer": ("service",),
    "amount": ("service_type", "issue_year"),
    "billing_delay": ("service_type",),
    "sending_delay": ("stage",),
    "payment_delay": ("payer", "stage"),
    "tags": ("stage",),
    "staffing": ("service_type",),
}

# Replaces null numeric values so they are scored like any other value: anomalous only where rare.
MISSING_SENTINEL = -(2**63)


def _log2_bucket(value: Column) -> Column:
    """Return the signed log2 bucket of a value. Each bucket is twice as wide as the previous one."""
    return F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))


def build_invoice_features(views: Views, settings: Settings) -> DataFrame:
    """Return the bucketed features and peer group columns of every invoice, with no nulls."""
    vacancies = coverage.find_vacancies(
        views.services.select("service_id").distinct(), views.assignments
    )
    invoices = with_billed_month(with_dates(views.invoices))
    invoices = with_service(
        invoices, views.services, rules.normalized_service_type(), how="left"
    )
    invoices = coverage.join_vacant_months(
        invoices, vacancies.withColumn("vacant", F.lit(1)), "left"
    )
    invoices = invoices.join(
        count_tags_per_invoice(normalize_tags(views.tags)), "id", "left"
    )
    numeric_cols = {
        "service": F.col("service_id"),
        "issue_year": F.year("issue_date"),
        "payer": F.col("os_id"),
        "amount": _log2_bucket(F.col("amount")),
        "billing_delay": _log2_bucket(
            calendar_months_between(F.col("month_start"), F.col("issue_date"))
        ),
        "sending_delay": _log2_bucket(F.datediff("sent_date", "issue_date")),
        "payment_delay": _log2_bucket(F.datediff("paid_date", "sent_date")),
        "tags": _log2_bucket(F.col("tag_count")),
        "staffing": F.col("vacant"),
    }
    stage_conditions = {
        "pending": rules.is_pending(settings),
        "collected": rules.is_collected(settings),
    }
    return invoices.select(
        "id",
        first_matching_label(stage_conditions, "other").alias("stage"),
        F.coalesce("service_type", F.lit("")).alias("service_type"),
        *(
            F.coalesce(value.cast("long"), F.lit(MISSING_SENTINEL)).alias(name)
            for name, value in numeric_cols.items()
        ),
    )


def compute_rarity_scores(features: DataFrame, feature: str) -> DataFrame:
    """Return ``<feature>_score`` for each peer group and feature value, excluding the group's mode."""
    peer_keys = PEER_GROUP_COLUMNS[feature]
    value_counts = features.groupBy(*peer_keys, feature).count()
    mode_counts = value_counts.groupBy(*peer_keys).agg(
        F.max("count").alias("commonest")
    )
    non_mode_counts = lookup_join(value_counts, mode_counts, peer_keys).filter(
        F.col("count") < F.col("commonest")
    )
    return non_mode_counts.select(
        *peer_keys,
        feature,
        F.log2(F.col("commonest") / F.col("count")).alias(f"{feature}_score"),
    )


def invoice_anomaly_scores(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each invoice's total ``score``, per-feature scores and top contributing feature (``main_reason``).

    Audit in descending score order. An invoice that matches the mode on every feature scores 0 and has no reason.
    """
    features = stage(
        build_invoice_features(
            open_views(spark, source, INVOICES, TAGS, SERVICES, ASSIGNMENTS), settings
        )
    )
    scored = features
    for feature, rarity_scores in zip(
        PEER_GROUP_COLUMNS,
        map_concurrently(
            spark,
            lambda feature: stage(compute_rarity_scores(features, feature)),
            PEER_GROUP_COLUMNS,
        ),
    ):
        scored = lookup_join(
            scored, rarity_scores, [*PEER_GROUP_COLUMNS[feature], feature], "left"
        )

    scores = {
        feature: F.coalesce(f"{feature}_score", F.lit(0.0))
        for feature in PEER_GROUP_COLUMNS
    }
    max_score = F.greatest(*scores.values())
    main_reason = first_matching_label(
        {
            feature: (score > 0) & (score == max_score)
            for feature, score in scores.items()
        }
    )
    return scored.select(
        "id",
        sum(scores.values()).alias("score"),
        main_reason.alias("main_reason"),
        *(score.alias(f"{feature}_score") for feature, score in scores.items()),
    )
