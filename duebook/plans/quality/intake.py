"""Ingest views whose numeric columns arrive with types that differ from the declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import total
from duebook.operators.joins import union_all
from duebook.session import map_concurrently
from duebook.settings import STANDARD, Settings
from duebook.sinks.attempts import DatePartitionedOutput
from duebook.sinks.scratch import OutputPath, resolve_output_folder
from duebook.sources.conversion import Conversion
from duebook.sources.schemas import INVOICES, SERVICES, View
from duebook.sources.views import Source, open_views


@dataclass(frozen=True)
class ViewDelivery:
    """A full view as delivered, with the source name of the column to type-check."""

    name: str
    view: View
    column: str
    rows: DataFrame


def ingest_deliveries(
    deliveries: Sequence[ViewDelivery],
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Cast each delivery's column to its declared type, and accept the delivery if the cast is lossless.

    Output goes under the run date in ``<output>/intake/<delivery>``. An accepted delivery is written to
    ``<view>.parquet`` with its declared types. Otherwise only the rejected rows are written, unchanged, to
    ``quarantine`` with their ``refused_column``. Returns each delivery's row, null and rejected counts, and the
    sum of the values that convert.
    """
    spark = deliveries[0].rows.sparkSession
    intake_root = resolve_output_folder(spark, output) / "intake"

    def ingest_delivery(delivery: ViewDelivery) -> DataFrame:
        raw_df = delivery.rows
        column = F.col(delivery.column)
        conformed_df = delivery.view.conform(delivery.rows)
        conversion = Conversion.of(
            column,
            *(df.select(column).schema[0].dataType for df in (raw_df, conformed_df)),
        )
        attempt = (
            DatePartitionedOutput(intake_root / delivery.name, "run_date")
            .on(settings.run_date)
            .begin()
        )
        metrics_df = raw_df.agg(
            F.lit(delivery.name).alias("delivery"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_values"),
            F.count_if(conversion.refused).alias("refused_rows"),
            total(conversion.value).alias("total"),
        )
        result_df = (attempt.folder / "verdict").store(
            metrics_df.withColumn("accepted", F.col("refused_rows") == 0)
        )
        if accepted := result_df.first().accepted:
            (attempt.folder / f"{delivery.view.name}.parquet").store(conformed_df)
        else:
            rejected_df = raw_df.filter(conversion.refused).withColumn(
                "refused_column", F.lit(delivery.column)
            )
            (attempt.folder / "quarantine").store(rejected_df)
        attempt.complete({"accepted": accepted})
        return result_df

    return union_all(map_concurrently(spark, ingest_delivery, deliveries))


def source_type_conformance(
    spark: SparkSession,
    source: Source,
    settings: Settings = STANDARD,
    output: OutputPath = None,
) -> DataFrame:
    """Ingest invoice amounts and service states as their declared types, or quarantine the rows that fail the cast.

    Every job casts these columns the same way and fails on the first lossy value. This job finds all such rows.
    """
    views = open_views(spark, source)
    columns = {
        "amounts": (INVOICES, "imptotal"),
        "states": (SERVICES, "prestacion_estado"),
    }
    deliveries = [
        ViewDelivery(name, view, column, views.delivered(view))
        for name, (view, column) in columns.items()
    ]
    return ingest_deliveries(deliveries, settings, output)
