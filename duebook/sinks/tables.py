"""Merge-on-read Parquet tables that are updated incrementally, without full rewrites.

A transaction (a "step") writes a new part to each table it modifies, under ``<table>/part=<n>``, and then a
commit marker that lists the parts of every table. Readers use the latest marker. A job's tables are therefore
updated atomically as a set, and a failed transaction leaves only orphan files behind.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.joins import lookup_join
from duebook.operators.ranges import near_keys_of
from duebook.settings import Settings
from duebook.sinks.attempts import AttemptStore, make_attempt_label, parse_label_number
from duebook.sinks.folders import Folder

log = logging.getLogger(__name__)

STEPS = "steps"
PART = "part"
DELETED = "deleted"

# Tiered compaction: this many parts of one generation are merged into one part of the next, so a table's
# part count grows only logarithmically with the number of commits.
PARTS_PER_FOLD = 20

# A page is Parquet's smallest unit of reading, so tables used for key lookups get small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class StaleTablesError(RuntimeError):
    """Raised when another writer has committed to the tables since they were opened."""


@dataclass(frozen=True)
class TableSpec:
    """A table's merge semantics and physical layout.

    Attributes:
        key: Merge key columns. If empty, the table is append-only. Otherwise a part replaces all rows for the
            keys it contains, and a row whose ``deleted`` column is true is a tombstone that is hidden on read.
        version: Columns that order the versions of a key. If absent or tied, the later part takes precedence.
        partition_by: Partition columns within each part.
        sorted_by: An integer column that each file is sorted by, so that selective lookups can skip data.
    """

    name: str
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sorted_by: str | None = None

    def rearranged(self, df: DataFrame) -> DataFrame:
        """Repartition the rows of several parts for writing as a single compacted part."""
        return (
            df.repartitionByRange(self.sorted_by)
            if self.sorted_by
            else df.hint("rebalance", *self.partition_by)
        )


def build_upsert_part(keys_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Build a part for a keyed table that replaces all rows for the keys in ``keys_df`` with ``upserts_df``."""
    tombstones_df = keys_df.withColumn(DELETED, F.lit(True))
    return upserts_df.withColumn(DELETED, F.lit(False)).unionByName(
        tombstones_df, allowMissingColumns=True
    )


class TableSet:
    """A job's tables as of when they were opened. A commit fails if another writer has committed since."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._markers = AttemptStore(folder / STEPS)
        self._newest = self._markers.newest()
        self._state = (
            self._newest.contents()
            if self._newest
            else {"labels_used": 0, "notes": {}, "tables": {}}
        )

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self._state["tables"]

    def __iter__(self) -> Iterator[TableSpec]:
        for name, entry in self._state["tables"].items():
            columns = (
                tuple(entry[field_name])
                for field_name in ("key", "version", "partition_by")
            )
            yield TableSpec(name, *columns, entry.get("sorted_by"))

    @property
    def notes(self) -> dict:
        """Metadata recorded by the commits so far, such as processing progress."""
        return self._state["notes"]

    def kept_under(self, settings: Settings, **parameters: object) -> "TableSet":
        """Record the settings on first use and raise if they differ later, which would mix incompatible rows."""
        signature = ", ".join(
            [
                repr(settings.but(follow_weeks=0)),
                *(f"{k}={v}" for k, v in sorted(parameters.items())),
            ]
        )
        if self.notes.setdefault("settings", signature) != signature:
            raise ValueError(
                f"the tables in {self.folder.path} are kept under {self.notes['settings']}"
            )
        return self

    def as_they_stand(self) -> "TableSet":
        """Return a snapshot of the tables for reading, isolated from later writes."""
        snapshot = copy(self)
        snapshot._state = deepcopy(self._state)
        return snapshot

    @contextmanager
    def step(self, **notes: object) -> Iterator[None]:
        """Atomically commit all writes in the block together with ``notes``. Roll back on error."""
        previous_state = deepcopy(self._state)
        try:
            yield
            self.notes.update(notes)
            self._commit()
        except BaseException:
            self._state = previous_state
            raise
        log.info("Updated the tables in %s", self.folder.path)

    def replace(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows. Automatic compaction never rewrites them."""
        if table.key and DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        self._state["tables"].pop(table.name, None)
        return self._write(table, df, generation=None)

    def add(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part, compact if needed, and return the new part's stored rows."""
        stored_df = self._write(table, df, generation=0)
        parts, generation = self._parts(table), 0
        while [part["generation"] for part in parts[-PARTS_PER_FOLD:]] == [
            generation
        ] * PARTS_PER_FOLD:
            compacted_df = self._newest_mentions(table, parts[-PARTS_PER_FOLD:])
            del parts[-PARTS_PER_FOLD:]
            generation += 1
            self._write(table, table.rearranged(compacted_df), generation)
        return stored_df

    def compact(self, table: TableSpec) -> None:
        """Rewrite the table as a single part, so that reads need no join. Tombstones are retained."""
        df = self._newest_mentions(table, self._parts(table))
        with self.step():
            self.replace(table, table.rearranged(df) if table.sorted_by else df)

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table's current rows."""
        df = self._newest_mentions(table, self._parts(table))
        return df.filter(~F.col(DELETED)).drop(DELETED) if table.key else df

    def mentions(self, table: TableSpec) -> DataFrame:
        """Return the unmerged rows of all parts. For a keyed table this may include tombstones and old versions."""
        return self._scan(table, self._parts(table)).drop(PART)

    def mentions_of(self, table: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows (see :meth:`mentions`) of a sorted table whose sort key appears in ``keys_df``.

        Only the Parquet pages near those keys are read, regardless of the table's size.
        """
        pruned_df = self.mentions(table).filter(near_keys_of(keys_df, table.sorted_by))
        return lookup_join(
            pruned_df,
            keys_df.select(table.sorted_by).distinct(),
            table.sorted_by,
            "left_semi",
        )

    def superseded(self) -> list[Folder]:
        """Return old commit markers, and parts that predate the latest marker but aren't referenced by it."""
        live_paths = {
            self._path(table, part) for table in self for part in self._parts(table)
        }
        all_parts = (
            part
            for table in self
            for part in (self.folder / table.name).children(f"{PART}=")
        )
        older_parts = (
            part
            for part in all_parts
            if parse_label_number(part) < self._state["labels_used"]
        )
        return [
            *self._markers.superseded(),
            *(part for part in older_parts if part.path not in live_paths),
        ]

    def _commit(self) -> None:
        """Write the next commit marker. Markers are numbered consecutively, so concurrent writers conflict on it."""
        stale_error = StaleTablesError(
            f"the tables in {self.folder.path} were changed by another writer; open them again"
        )
        base_is_stale = (
            not self._newest.is_complete()
            if self._newest
            else self._markers.newest() is not None
        )
        if base_is_stale:
            raise stale_error
        self._state["labels_used"] += 1
        marker = self._markers.labelled(
            f"{self._newest.number + 1 if self._newest else 1:09d}"
        )
        try:
            marker.complete(self._state)
        except FileExistsError as error:
            raise stale_error from error
        self._newest = marker

    def _next_label(self) -> str:
        self._state["labels_used"] += 1
        return make_attempt_label(self._state["labels_used"])

    def _parts(self, table: TableSpec) -> list[dict]:
        return self._state["tables"][table.name]["parts"]

    def _path(self, table: TableSpec, part: dict) -> str:
        return (self.folder / table.name / f"{PART}={part['label']}").path

    def _write(
        self, table: TableSpec, df: DataFrame, generation: int | None
    ) -> DataFrame:
        default_entry = {**asdict(table), "schema": df.schema.toDDL(), "parts": []}
        entry = self._state["tables"].setdefault(table.name, default_entry)
        part = {"label": self._next_label(), "generation": generation}
        writer = df.write
        if table.sorted_by:
            writer = df.sortWithinPartitions(table.sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.parquet(
            self._path(table, part), partitionBy=list(table.partition_by) or None
        )
        entry["parts"].append(part)
        return self._scan(table, [part]).drop(PART)

    def _scan(self, table: TableSpec, parts: Sequence[dict]) -> DataFrame:
        schema = StructType.fromDDL(self._state["tables"][table.name]["schema"]).add(
            PART, "string"
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", (self.folder / table.name).path
        )
        return reader.parquet(*(self._path(table, part) for part in parts)).selectExpr(
            *schema.names
        )

    def _newest_mentions(self, table: TableSpec, parts: Sequence[dict]) -> DataFrame:
        """Keep each key's latest version. Only updates are aggregated; the bulk of the table needs just a lookup join."""
        df = self._scan(table, parts)
        if not table.key or len(parts) == 1:
            return df.drop(PART)
        is_update = (
            F.col(table.version[0]).isNotNull()
            if table.version
            else F.col(PART) != parts[0]["label"]
        )
        row_version = F.struct(*table.version, PART)
        latest_df = (
            df.filter(is_update)
            .groupBy(*table.key)
            .agg(F.max(row_version).alias("_newest"))
        )
        joined_df = lookup_join(df, latest_df, table.key, "left")
        return joined_df.filter(
            F.col("_newest").isNull() | (row_version == F.col("_newest"))
        ).drop("_newest", PART)
