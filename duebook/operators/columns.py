"""Helpers for expensive column expressions and literal DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _literal_struct(values: Mapping[str, object]) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns, evaluating each once per row.

    After ``withColumns``, Spark inlines a column's full expression into every downstream filter that references it.
    Columns produced by a single-row generator are not inlined and still use whole-stage codegen. Filters on the
    other columns are still pushed down to the scan.
    """
    return df.select("*", F.inline(F.array(_literal_struct(columns))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as labels. Unlike ``createDataFrame``, this needs no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(_literal_struct, rows)))
    )
