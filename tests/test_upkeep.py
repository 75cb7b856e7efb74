"""Tests for table compaction and for finding superseded output folders."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from duebook import compact_tables, stored_table, stored_tables, superseded_folders
from duebook.sinks.attempts import AttemptStore, replace_table
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from tests.support.compare import to_sorted_rows

IDS_TABLE = TableSpec("ids", key=("id",))


def get_input_folders(df) -> set[str]:
    return {str(Path(unquote(urlparse(file).path)).parent) for file in df.inputFiles()}


def test_only_attempts_before_latest_completed_attempt_are_superseded(spark, output):
    table_folder = output / "results" / "run_date=2026-03-02"
    replaced_df = replace_table(table_folder, spark.range(1))
    abandoned_folder = AttemptStore(table_folder).begin().folder.create()
    replace_table(table_folder, spark.range(2))
    AttemptStore(table_folder).begin().folder.create()
    replace_table(output / "results" / "run_date=2026-02-23", spark.range(3))

    assert superseded_folders(spark, output.path) == [
        *get_input_folders(replaced_df),
        abandoned_folder.path,
    ]
    assert stored_table(spark, table_folder.path).count() == 2


def test_parts_are_superseded_only_after_compaction(spark, output):
    def get_superseded_parts() -> set[str]:
        return {
            path for path in superseded_folders(spark, output.path) if "/part=" in path
        }

    tables = TableSet(output / "job")
    with tables.step():
        tables.replace(IDS_TABLE, spark.range(3))
    with tables.step():
        tables.add(IDS_TABLE, build_upsert_part(spark.range(1), spark.range(5, 6)))
        assert get_superseded_parts() == set()
    part_folders = get_input_folders(tables.read(IDS_TABLE))
    assert len(part_folders) == 2 and get_superseded_parts() == set()

    compact_tables(spark, tables.folder.path)
    compacted_df = stored_tables(spark, tables.folder.path)[IDS_TABLE.name]
    assert (
        to_sorted_rows(compacted_df) == [(1,), (2,), (5,)]
        and len(get_input_folders(compacted_df)) == 1
    )
    assert get_superseded_parts() == part_folders
