"""Tests for stored tables updated in atomic steps, and for scratch tables."""

from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from duebook import STANDARD, StaleTablesError, stored_tables
from duebook.sinks import tables as tables_module
from duebook.sinks.scratch import IterationStager, get_shared_root, stage, staged
from duebook.sinks.tables import TableSpec, TableSet, build_upsert_part
from tests.support.compare import to_sorted_rows

LOG_TABLE = TableSpec("log", partition_by=("day",))
LINES_TABLE = TableSpec("lines", key=("id",))
VERSIONED_TABLE = TableSpec("versioned", key=("id",), version=("version",))


def test_upsert_part_replaces_all_rows_for_its_keys(spark, output):
    def make_lines_df(*rows):
        return spark.createDataFrame(list(rows), "id long, tag string")

    tables = TableSet(output)
    with tables.step():
        tables.replace(
            LINES_TABLE, make_lines_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d"))
        )
        tables.add(
            LINES_TABLE,
            build_upsert_part(
                spark.range(1, 3), make_lines_df((1, "e"), (1, "e"), (4, "f"))
            ),
        )
    assert to_sorted_rows(TableSet(output).read(LINES_TABLE)) == [
        (1, "e"),
        (1, "e"),
        (3, "d"),
        (3, "d"),
        (4, "f"),
    ]


def test_latest_version_is_retained_after_part_merges_and_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables_module, "PARTS_PER_FOLD", 2)
    rng = Random(5)
    schema = "id long, version long, deleted boolean"
    initial_rows = [(key, None, False) for key in range(12)]
    updates = [
        (rng.randint(4, 20), version, rng.random() < 0.4)
        for version in rng.sample(range(1, 100), 50)
    ]
    batches = [
        list({row[0]: row for row in updates[start::6]}.values()) for start in range(6)
    ]

    tables = TableSet(output)
    with tables.step():
        tables.replace(VERSIONED_TABLE, spark.createDataFrame(initial_rows, schema))
    for batch_index, batch in enumerate([*batches, batches[0]]):
        with tables.step():
            tables.add(VERSIONED_TABLE, spark.createDataFrame(batch, schema))
        if batch_index == 4:
            assert (
                len(
                    {
                        Path(file).parent
                        for file in tables.mentions(VERSIONED_TABLE).inputFiles()
                    }
                )
                == 3
            )
            tables.compact(VERSIONED_TABLE)

    sorted_rows = sorted(
        (row for rows in (initial_rows, *batches) for row in rows),
        key=lambda row: row[1] or 0,
    )
    latest_by_key = {key: (version, deleted) for key, version, deleted in sorted_rows}
    expected = sorted(
        (key, version)
        for key, (version, deleted) in latest_by_key.items()
        if not deleted
    )
    assert (
        to_sorted_rows(stored_tables(spark, output.path)[VERSIONED_TABLE.name])
        == expected
    )


def test_failed_step_commits_nothing(spark, output):
    df = spark.createDataFrame([(date(2026, 3, 2), 1), (None, 2)], "day date, id long")
    tables = TableSet(output)
    with tables.step(done=1):
        tables.add(LOG_TABLE, df.limit(0))
        tables.add(LOG_TABLE, df)
    with pytest.raises(KeyboardInterrupt), tables.step(done=2):
        tables.add(LOG_TABLE, df)
        tables.replace(LINES_TABLE, df)
        raise KeyboardInterrupt
    for reader in (tables, TableSet(output)):
        assert (
            reader.notes,
            LINES_TABLE in reader,
            to_sorted_rows(reader.read(LOG_TABLE)),
        ) == ({"done": 1}, False, to_sorted_rows(df))


@pytest.mark.parametrize("earlier_steps", [0, 2])
def test_stale_writer_fails_without_losing_committed_steps(
    spark, output, earlier_steps
):
    def append(tables: TableSet, number: int) -> None:
        with tables.step():
            tables.add(TableSpec("numbers"), spark.range(number, number + 1))

    for number in range(earlier_steps):
        append(TableSet(output), number)
    stale_writer = TableSet(output)
    concurrent_writer = TableSet(output)
    append(concurrent_writer, earlier_steps)
    with pytest.raises(StaleTablesError):
        append(stale_writer, 99)
    assert to_sorted_rows(stored_tables(spark, output.path)["numbers"]) == [
        (number,) for number in range(earlier_steps + 1)
    ]


def test_tables_reject_incompatible_settings(output):
    with TableSet(output).kept_under(STANDARD).step():
        pass
    TableSet(output).kept_under(
        STANDARD.but(follow_weeks=30, years=list(STANDARD.years))
    )
    with pytest.raises(ValueError, match="kept under"):
        TableSet(output).kept_under(STANDARD.but(overdue_days=30))


def test_scratch_tables_are_written_under_shared_root(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(stage(spark.range(3)))
    with staged(spark.range(3)) as df:
        temp_file = get_first_input_file(df)
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()
    stager = IterationStager()
    previous_file = get_first_input_file(stager.store(spark.range(3)))
    assert (
        get_first_input_file(stager.store(spark.range(3))).exists()
        and not previous_file.exists()
    )
    assert all(
        file.is_relative_to(urlparse(get_shared_root(spark)).path)
        for file in (retained_file, temp_file)
    )
