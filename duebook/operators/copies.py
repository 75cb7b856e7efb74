"""Multiset operations on DataFrames: exact duplicates and row count differences. Nulls compare as equal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def get_duplicate_rows(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Return every occurrence of each row except the first. Duplicates are counted map-side, before the shuffle."""
    return replicate_rows(
        df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_surplus")),
        "_surplus",
        chunk,
    )


def replicate_rows(
    counts_df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given by its ``count_col`` column.

    Counts are split into chunks and repartitioned first, so a heavily repeated row is never expanded in a single task.
    """
    columns = counts_df.drop(count_col).columns
    remaining_counts = F.sequence(count_col, F.lit(1), F.lit(-chunk))
    chunks_df = counts_df.filter(F.col(count_col) > 0).withColumn(
        "_left", F.explode(remaining_counts)
    )
    repartitioned_df = chunks_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism, *columns, "_left"
    )
    copy_numbers = F.sequence(F.lit(1), F.least("_left", F.lit(chunk)))
    return repartitioned_df.withColumn("_copy", F.explode(copy_numbers)).select(
        *columns
    )


def count_rows_per_table(**tables: DataFrame) -> DataFrame:
    """Return the distinct rows of tables that have the same columns, with a count column named after each table."""
    union_df, *other_dfs = (
        df.withColumn("_table", F.lit(name)) for name, df in tables.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df)
    count_exprs = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return union_df.groupBy(*union_df.drop("_table").columns).agg(*count_exprs)
