"""Atomic, versioned output that never overwrites or deletes files.

Each write attempt goes to its own numbered folder and is committed by writing a completion marker last.
Readers use the highest-numbered attempt that has a marker. A rerun therefore replaces the output atomically,
even with an empty result, and a failed run leaves the last committed output in place.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from duebook.sinks.folders import Folder

ATTEMPT = "attempt"
COMPLETION_MARKER = "_COMPLETE.json"


def make_attempt_label(number: int) -> str:
    """Return a label that sorts by number. The random suffix prevents path collisions between concurrent runs."""
    return f"{number:09d}-{uuid.uuid4().hex[:8]}"


def parse_label_number(folder: Folder) -> int:
    """Parse the sequence number from a folder named ``<kind>=<label>``."""
    return int(folder.name.partition("=")[2].partition("-")[0])


@dataclass(frozen=True)
class Attempt:
    folder: Folder

    @property
    def number(self) -> int:
        return parse_label_number(self.folder)

    def is_complete(self) -> bool:
        return (self.folder / COMPLETION_MARKER).exists()

    def complete(self, metadata: dict) -> None:
        """Commit the attempt by writing ``metadata`` to its completion marker, making it visible to readers."""
        self.folder.write_text(
            COMPLETION_MARKER, json.dumps(metadata, ensure_ascii=False)
        )

    def contents(self) -> dict:
        return json.loads(self.folder.read_text(COMPLETION_MARKER))


@dataclass(frozen=True)
class AttemptStore:
    """The write attempts for a single output."""

    folder: Folder

    def all(self) -> list[Attempt]:
        """Return all attempts, including uncommitted ones, oldest first."""
        return [Attempt(child) for child in self.folder.children(f"{ATTEMPT}=")]

    def next_number(self) -> int:
        return max((attempt.number for attempt in self.all()), default=0) + 1

    def labelled(self, label: str) -> Attempt:
        return Attempt(self.folder / f"{ATTEMPT}={label}")

    def begin(self) -> Attempt:
        return self.labelled(make_attempt_label(self.next_number()))

    def newest(self) -> Attempt | None:
        """Return the latest committed attempt, or None if there is none."""
        return next(
            (attempt for attempt in reversed(self.all()) if attempt.is_complete()), None
        )

    def superseded(self) -> list[Folder]:
        """Return the folders of attempts that started before the latest committed one."""
        latest = self.newest()
        return [
            attempt.folder
            for attempt in self.all()
            if latest and attempt.number < latest.number
        ]


@dataclass(frozen=True)
class DatePartitionedOutput:
    """An output with one attempt store per date partition, under ``<root>/<column>=<date>``."""

    root: Folder
    column: str

    def on(self, day: date) -> AttemptStore:
        return AttemptStore(self.root / f"{self.column}={day.isoformat()}")

    def dates(self) -> list[date]:
        """Return all partition dates, committed or not, oldest first."""
        return [
            date.fromisoformat(child.name.partition("=")[2])
            for child in self.root.children(f"{self.column}=")
        ]


def replace_table(folder: Folder, rows: DataFrame, *partition_by: str) -> DataFrame:
    """Atomically replace the table at ``folder`` with ``rows`` and return the stored rows."""
    attempt = AttemptStore(folder).begin()
    stored_df = attempt.folder.store(rows, *partition_by)
    attempt.complete({"schema": rows.schema.toDDL()})
    return stored_df


def read_table(folder: Folder) -> DataFrame:
    """Read the latest table version committed to ``folder`` by :func:`replace_table`."""
    attempt = AttemptStore(folder).newest()
    if attempt is None:
        raise FileNotFoundError(f"there is no complete table at {folder.path}")
    return folder.spark.read.schema(attempt.contents()["schema"]).parquet(
        attempt.folder.path
    )
