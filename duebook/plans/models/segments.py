"""Payer segmentation by payment behavior, so that each segment can get its own collection policy."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.operators.invoices import filter_pending_or_collected, with_days_to_pay
from duebook.plans.models.results import get_model_tables
from duebook.settings import STANDARD, Settings
from duebook.sinks.scratch import OutputPath, resolve_output_folder, stage
from duebook.sinks.tables import TableSpec
from duebook.sources.views import Source, open_views

MEMBERS_TABLE = TableSpec("members")
SEGMENT_MEANS_TABLE = TableSpec("segment_means")

FEATURE_COLUMNS = ["mean_days", "pending_share", "partial_share"]
SEED = 1


def compute_payment_features(
    invoices: DataFrame, settings: Settings, min_payments: int
) -> DataFrame:
    """Compute the features of each payer that has at least ``min_payments`` payments with valid days to pay."""
    eligible_invoices = with_days_to_pay(
        filter_pending_or_collected(
            invoices.filter(F.col("os_id").isNotNull()), settings
        )
    )
    valid_days = F.when(F.col("days_to_pay") >= 0, F.col("days_to_pay"))
    features = eligible_invoices.groupBy("os_id").agg(
        F.count(valid_days).alias("payments"),
        F.avg(valid_days).alias("mean_days"),
        F.avg(F.col("pending").cast("int")).alias("pending_share"),
        F.avg(
            rules.has_status(settings, settings.partly_collected_status).cast("int")
        ).alias("partial_share"),
    )
    return features.filter(F.col("payments") >= min_payments).drop("payments")


def with_segment(features: DataFrame, num_segments: int) -> DataFrame:
    """Add each payer's k-means ``segment``. The features are standardized so that they carry equal weight."""
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=SEED, maxIter=100, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*features.columns, "segment")
    )


def payer_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
    segments: int = 4,
    min_payments: int = 10,
) -> DataFrame:
    """Cluster payers by their mean days to pay and their shares of pending and of partly paid invoices.

    Segment assignments, sizes and feature means are written to ``<output>/models/payer_segments``.
    """
    features = compute_payment_features(
        open_views(spark, source).invoices, settings, min_payments
    )
    features = stage(features.sortWithinPartitions("os_id"))
    tables = get_model_tables(resolve_output_folder(spark, output), "payer_segments")
    with tables.step():
        members = tables.replace(MEMBERS_TABLE, with_segment(features, segments))
        means = (F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS)
        tables.replace(
            SEGMENT_MEANS_TABLE,
            members.groupBy("segment").agg(F.count("*").alias("payers"), *means),
        )
    return members
