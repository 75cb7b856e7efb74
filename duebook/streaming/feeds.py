"""Streaming file sources, with exactly-once writes of each micro-batch to the output tables."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.copies import count_rows_per_table, replicate_rows
from duebook.sinks.folders import Folder
from duebook.sinks.scratch import staged
from duebook.sinks.tables import TableSet
from duebook.sources.schemas import SourceError, View
from duebook.sources.views import Views

REPLAY_BATCHES = 3

# By default, Spark silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads a view's rows from Parquet files as they arrive in a folder.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as ``"5 minutes"``. If set, the job runs until it is stopped;
            otherwise it exits after processing the available files.
        schema: Schema of the files, if it differs from the view's declared schema.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    schema: StructType | None = None

    def read(self, spark: SparkSession, view: View) -> DataFrame:
        """Return a streaming DataFrame with this library's column names."""
        reader = spark.readStream.schema(self.schema or view.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        try:
            return view.with_library_names(view.conform(reader.parquet(self.folder)))
        except AnalysisException as error:
            raise SourceError(
                f"the feed of {view.name} is missing or unreadable: {error}"
            ) from error

    def follow(
        self,
        stream_df: DataFrame,
        tables: TableSet,
        process_batch: Callable[[DataFrame], object],
    ) -> None:
        """Call ``process_batch`` on each micro-batch of a stream derived from this feed, in one ``tables`` transaction.

        Each commit records the batch ID and query ID. If Spark replays a committed batch after a restart, it is
        only written to the noop sink, which brings Spark's state store up to date.
        """
        checkpoint_dir = tables.folder / "progress"
        feed = Folder.at(tables.folder.spark, self.folder).qualified_path()
        _check_resumable(tables, checkpoint_dir, feed)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= tables.notes.get("batch", -1):
                batch_df.write.format("noop").mode("append").save()
                return
            with tables.step(
                batch=batch_id, query=_read_query_id(checkpoint_dir), feed=feed
            ):
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=checkpoint_dir.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if "batch" not in tables.notes:
            # No data has arrived yet. Process an empty batch so readers find empty tables instead of missing ones.
            with tables.step(batch=-1):
                process_batch(
                    stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(
                        0
                    )
                )


def _read_query_id(checkpoint_dir: Folder) -> str | None:
    return (
        json.loads(checkpoint_dir.read_text("metadata"))["id"]
        if (checkpoint_dir / "metadata").exists()
        else None
    )


def _check_resumable(tables: TableSet, checkpoint_dir: Folder, feed: str) -> None:
    """Raise ``SourceError`` unless the feed and Spark's checkpoint are consistent with the tables' commit metadata."""
    metadata = tables.notes
    tables_path = tables.folder.path
    if metadata.get("feed", feed) != feed:
        raise SourceError(
            f"the tables in {tables_path} follow {metadata['feed']}, not {feed}; use that feed or a new output"
        )
    last_planned_id, last_committed_id = (
        max(
            (
                int(name)
                for name in (checkpoint_dir / log_name).file_names()
                if name.isdigit()
            ),
            default=-1,
        )
        for log_name in ("offsets", "commits")
    )
    is_same_query = "query" not in metadata or metadata["query"] == _read_query_id(
        checkpoint_dir
    )
    if not (
        is_same_query
        and last_committed_id <= metadata.get("batch", -1) <= last_planned_id
    ):
        raise SourceError(
            f"{checkpoint_dir.path} doesn't belong to the tables beside it; restore both or use a new output"
        )


def create_replay_feed(
    views: Views, view: View, work_dir: Folder, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Create a feed that replays a stored view's rows, unchanged, in about ``num_batches`` micro-batches.

    Each call appends the view's new rows to a folder under ``work_dir``. New rows are detected by comparing row
    contents, so the view may be rewritten, moved or re-extracted. Raises ``SourceError`` if rows were removed.
    """
    source_df = views.raw(view)
    replay_dir = work_dir / "replay"

    def append_to_feed(new_rows_df: DataFrame, row_count: int) -> Feed:
        previous_file_count = len(_list_data_files(replay_dir))
        if row_count:
            new_rows_df.write.mode("append").option(
                "maxRecordsPerFile", math.ceil(row_count / num_batches)
            ).parquet(replay_dir.path)
        file_count = len(_list_data_files(replay_dir.create()))
        return Feed(
            replay_dir.path,
            max(1, (file_count - previous_file_count or file_count) // num_batches),
            schema=source_df.schema,
        )

    if not _list_data_files(replay_dir):
        return append_to_feed(source_df, source_df.count())
    counts_df = count_rows_per_table(
        _now=source_df,
        _fed=views.spark.read.schema(source_df.schema).parquet(replay_dir.path),
    )
    count_delta = (F.col("_now") - F.col("_fed")).alias("_gained")
    with staged(
        counts_df.select(*source_df.columns, count_delta).filter("_gained != 0")
    ) as diff_df:
        min_delta, row_count = diff_df.agg(F.min("_gained"), F.sum("_gained")).first()
        if min_delta is not None and min_delta < 0:
            raise SourceError(
                f"view {view.name} has lost rows that were streamed before; use a new output"
            )
        return append_to_feed(replicate_rows(diff_df, "_gained"), row_count or 0)


def _list_data_files(folder: Folder) -> list[str]:
    return [name for name in folder.file_names() if name.endswith(".parquet")]
