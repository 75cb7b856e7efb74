"""Load the source views as validated DataFrames, regardless of where they are stored."""

import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duebook.session import map_concurrently
from duebook.sinks.attempts import AttemptStore
from duebook.sinks.folders import Folder
from duebook.sources import schemas
from duebook.sources.schemas import LOSSY_CAST_MESSAGE, SourceError, View


class Views:
    """The billing system's views, each loaded and validated against its declared schema on first use.

    The properties return views with this library's column names. ``issued``, ``sent`` and ``paid`` hold
    unparsed source dates, which may be malformed strings. Numeric columns are cast to their declared
    types, and a view is rejected if a cast would change any value.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_view: Callable[[str], DataFrame],
        folder: str | None = None,
    ):
        self.spark = spark
        self._read = read_view
        self._folder = folder
        self._delivered: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}
        self._renamed: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Views":
        """Read views from ``<folder>/<view>.parquet``, each a file or a directory."""
        return cls(
            spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), folder
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Views":
        """Read views from the tables in a catalog namespace."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dfs_by_name: Mapping[str, DataFrame]
    ) -> "Views":
        """Wrap existing DataFrames, which must be keyed by view name and use source column names."""
        return cls(spark, dfs_by_name.__getitem__)

    def fingerprint(self, view: View) -> str | None:
        """Return a string that changes whenever the view does, or None if that would require reading the data."""
        return (
            self._folder
            and (
                Folder.at(self.spark, self._folder) / f"{view.name}.parquet"
            ).fingerprint()
        )

    @property
    def reconciliations(self) -> AttemptStore | None:
        """The store of source reconciliation results, or None if the views aren't backed by a folder."""
        return self._folder and AttemptStore(
            Folder.at(self.spark, self._folder) / "reconciliations"
        )

    def unless_refused(self) -> "Views":
        """Raise ``SourceError`` if the latest reconciliation failed. Return self if it passed or none has run."""
        latest_attempt = self.reconciliations and self.reconciliations.newest()
        if latest_attempt and (
            mismatched_views := latest_attempt.contents()["differing"]
        ):
            raise SourceError(
                f"the snapshot in {self._folder} differs from its source in {', '.join(mismatched_views)}"
            )
        return self

    def delivered(self, view: View) -> DataFrame:
        """Return the view as read from the source, without validation."""
        if view.name not in self._delivered:
            try:
                self._delivered[view.name] = self._read(view.name)
            except (AnalysisException, KeyError) as error:
                raise SourceError(
                    f"view {view.name} is missing or unreadable: {error}"
                ) from error
        return self._delivered[view.name]

    def raw(self, view: View) -> DataFrame:
        """Return the validated view with its source column names and declared types."""
        if view.name not in self._opened:
            source_df = self.delivered(view)
            conformed_df = view.conform(source_df)
            for column_name, conversion in view.conversions(source_df).items():
                if not source_df.filter(conversion.refused).isEmpty():
                    raise SourceError(
                        f"view {view.name}: column {column_name} {LOSSY_CAST_MESSAGE}"
                    )
            self._opened[view.name] = conformed_df
        return self._opened[view.name]

    def table(self, view: View) -> DataFrame:
        """Return the validated view with this library's column names."""
        if view.name not in self._renamed:
            self._renamed[view.name] = view.with_library_names(self.raw(view))
        return self._renamed[view.name]

    def require(self, *views: View) -> "Views":
        """Eagerly load and validate the views in parallel, so a bad source fails a job before it writes anything."""
        map_concurrently(
            self.spark,
            self.raw,
            [view for view in views if view.name not in self._opened],
        )
        return self

    @property
    def invoices(self) -> DataFrame:
        return self.table(schemas.INVOICES)

    @property
    def typed_invoices(self) -> DataFrame:
        return self.table(schemas.TYPED_INVOICES)

    @property
    def changes(self) -> DataFrame:
        return self.table(schemas.CHANGES)

    @property
    def tags(self) -> DataFrame:
        return self.table(schemas.TAGS)

    @property
    def payers(self) -> DataFrame:
        return self.table(schemas.PAYERS)

    @property
    def services(self) -> DataFrame:
        return self.table(schemas.SERVICES)

    @property
    def assignments(self) -> DataFrame:
        return self.table(schemas.ASSIGNMENTS)


Source = str | os.PathLike | Views


def open_views(spark: SparkSession, source: Source, *required_views: View) -> Views:
    """Resolve a job's ``source``, either a folder of Parquet views or a ``Views``, and validate the required views."""
    views = (
        source
        if isinstance(source, Views)
        else Views.from_folder(spark, os.fspath(source))
    )
    return views.unless_refused().require(*required_views)
