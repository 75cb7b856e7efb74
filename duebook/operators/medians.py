"""Exact histogram-based medians for groups of any size, without sorting or shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.measures import integer_divide
from duebook.operators.joins import lookup_join
from duebook.sinks.scratch import stage


def compute_lower_median(
    df: DataFrame, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    """Return the lower median of ``amount_column`` for each group, with ``group_size``.

    Amounts must be non-null and non-negative. The first pass buckets them by the square root of their value in cents
    and finds the median's bucket. The second counts each amount in that bucket. For amounts up to a billion,
    each pass produces fewer than a million histogram rows per group, regardless of group size.
    """
    bucketed = df.withColumn("_bucket", F.floor(10 * F.sqrt(amount_column)))
    bucket_counts = bucketed.groupBy(*group_columns, "_bucket").count()
    bucket_counts = bucket_counts.withColumn(
        "group_size", F.sum("count").over(Window.partitionBy(*group_columns))
    )
    median_buckets = _select_bucket_at_rank(
        bucket_counts.withColumn("_rank", integer_divide(F.col("group_size") + 1, 2)),
        group_columns,
        "_bucket",
    )

    candidates = lookup_join(
        bucketed, stage(median_buckets), [*group_columns, "_bucket"]
    )
    amount_counts = candidates.groupBy(
        *group_columns, amount_column, "group_size", "_rank"
    ).count()
    return _select_bucket_at_rank(amount_counts, group_columns, amount_column).drop(
        "_rank"
    )


def _select_bucket_at_rank(
    histogram: DataFrame, group_columns: Sequence[str], bucket_column: str
) -> DataFrame:
    """Select the histogram bucket containing each group's ``_rank``, and make the rank relative to that bucket."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_columns).orderBy(bucket_column)
    ) - F.col("count")
    ranked = histogram.withColumn("_rank", F.col("_rank") - preceding_count)
    return ranked.filter(F.col("_rank").between(1, F.col("count"))).drop("count")
