"""Persistence of model predictions and their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.measures import safe_divide
from duebook.sinks.folders import Folder
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sinks.tables import TableSpec, TableSet

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = TableSpec("predictions")
METRICS_TABLE = TableSpec("quality")

# Probabilities are rounded to this many decimals for ranking, so there are at most 10,001 bins.
RANKING_DECIMALS = 4


def get_model_tables(root: Folder, model_name: str) -> TableSet:
    """Return the tables that a model's latest run wrote under an output folder."""
    return TableSet(root / "models" / model_name)


def publish(
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: OutputPath,
) -> DataFrame:
    """Write the predictions together with the metrics from ``evaluate``, and return the stored predictions."""
    tables = get_model_tables(
        resolve_output_folder(predictions.sparkSession, output), model_name
    )
    with tables.step():
        stored_predictions = tables.replace(PREDICTIONS_TABLE, predictions)
        metrics = tables.replace(METRICS_TABLE, evaluate(stored_predictions))
    log.info("Quality of the %s model: %s", model_name, metrics.first().asDict())
    return stored_predictions


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics for a boolean label. Random guessing has an AUC of 0.5."""
    bins = predictions.groupBy(
        F.round(probability_col, RANKING_DECIMALS).alias("step")
    ).agg(
        F.count_if(F.col(label_col)).cast("double").alias("yes"),
        F.count_if(~F.col(label_col)).cast("double").alias("no"),
        F.sum(probability_col).alias("expected"),
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).cast("long").alias("tested"),
        safe_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("area_under_roc"),
        safe_divide(F.sum("expected"), F.sum(positives + negatives)).alias(
            "mean_chance"
        ),
        safe_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "observed_share"
        ),
    )
