"""Row-level reconciliation of a stored snapshot against its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.columns import create_literal_df
from duebook.operators.copies import count_rows_per_table
from duebook.operators.joins import union_all
from duebook.session import map_concurrently
from duebook.sources.jdbc import Database
from duebook.sources.schemas import WEEKLY_VIEWS, View
from duebook.sources.views import Source, Views, open_views


def find_mismatched_keys(snapshot: DataFrame, source: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows and return the keys that differ, with missing and extra row counts.

    The first column is used as the key.
    """
    snapshot_count = F.col("_snapshot")
    source_count = F.col("_source")
    row_counts = count_rows_per_table(_snapshot=snapshot, _source=source)
    counts_by_key = row_counts.groupBy(
        F.col(snapshot.columns[0]).alias("key_value")
    ).agg(
        F.sum(snapshot_count).alias("snapshot_rows"),
        F.sum(source_count).alias("source_rows"),
        F.sum(F.greatest(source_count - snapshot_count, F.lit(0))).alias(
            "missing_rows"
        ),
        F.sum(F.greatest(snapshot_count - source_count, F.lit(0))).alias("extra_rows"),
    )
    return counts_by_key.filter(F.col("missing_rows") + F.col("extra_rows") > 0)


def snapshot_reconciliation(
    spark: SparkSession, source: Source | Database, snapshot: str
) -> DataFrame:
    """Compare the five weekly views in the ``snapshot`` folder with their source, and return the keys that differ.

    ``missing_rows`` are only in the source and ``extra_rows`` only in the snapshot. The ``differences`` table and a
    ``views`` summary with both sides' row counts are written to ``<snapshot>/reconciliations``. If any view differs,
    all jobs reject the snapshot until a later reconciliation passes.
    """
    snapshot_views = Views.from_folder(spark, snapshot).require(*WEEKLY_VIEWS)
    attempt = snapshot_views.reconciliations.begin()

    def reconcile_view(view: View) -> tuple[DataFrame, dict]:
        source_df = (
            source.read(spark, view)
            if isinstance(source, Database)
            else open_views(spark, source).raw(view)
        )
        folder = attempt.folder / "differences" / f"view_name={view.name}"
        diff_df = folder.store(
            find_mismatched_keys(snapshot_views.raw(view), source_df)
        )
        row_count = snapshot_views.raw(view).count()
        mismatch_count, row_delta = diff_df.agg(
            F.count("*"), F.sum(F.col("missing_rows") - F.col("extra_rows"))
        ).first()
        counts = {
            "snapshot_rows": F.lit(row_count).cast("long"),
            "source_rows": F.lit(row_count + (row_delta or 0)).cast("long"),
        }
        summary = {"view_name": view.name, **counts, "agrees": not mismatch_count}
        return diff_df.select(F.lit(view.name).alias("view_name"), "*"), summary

    diff_dfs, summaries = zip(*map_concurrently(spark, reconcile_view, WEEKLY_VIEWS))
    (attempt.folder / "views").store(create_literal_df(spark, summaries))
    attempt.complete(
        {
            "differing": [
                summary["view_name"] for summary in summaries if not summary["agrees"]
            ]
        }
    )
    return union_all(diff_dfs)
