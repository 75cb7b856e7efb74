"""Tests for recovery from two failures: just before a step commits, and after that but before Spark checkpoints the batch."""

from collections import Counter
from pathlib import Path

import pytest

from duebook import Views, stored_tables, streaming
from duebook.plans import weekly
from duebook.sinks.attempts import Attempt
from duebook.sources.schemas import CHANGES
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.failures import FAILURE_MESSAGE
from tests.support.together import start_concurrently


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def recovered(request, spark, awkward, outputs):
    original_complete = Attempt.complete
    call_counts = Counter()

    def complete_with_injected_failures(attempt: Attempt, contents: dict) -> None:
        job_folder = Path(attempt.folder.path).parents[1]
        call_counts[job_folder] += 1
        if call_counts[job_folder] != 3:
            original_complete(attempt, contents)
        if call_counts[job_folder] in (3, 4):
            raise RuntimeError(FAILURE_MESSAGE)

    def run_with_two_restarts(name: str):
        job = getattr(streaming, name)
        for _ in range(2):
            with pytest.raises(Exception, match=FAILURE_MESSAGE):
                job(spark, awkward, output=outputs)
        return job(spark, awkward, output=outputs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Attempt, "complete", complete_with_injected_failures)
        yield from start_concurrently(request, run_with_two_restarts)
    assert not spark.streams.active


@pytest.mark.parametrize("name", ["stream_overdue_invoices"])
def test_rejected_rows_are_stored_exactly_once(
    spark, recovered, outputs, awkward, name
):
    recovered[name].result()
    assert_matches_sql_definition(
        weekly.reject_bad_dates,
        stored_tables(spark, outputs / "overdue_stream")["rejects"],
        awkward,
    )


@pytest.mark.parametrize("name", ["stream_change_landing"])
def test_raw_changes_land_exactly_once_partitioned_by_day_across_batches(
    spark, recovered, outputs, awkward, name
):
    recovered[name].result()
    landed_df = stored_tables(spark, outputs / "change_landing")["changes"]
    assert_same_rows(
        landed_df.drop("change_day"),
        Views.from_folder(spark, awkward).raw(CHANGES).distinct(),
    )
    partition_dirs = {Path(file).parent for file in landed_df.inputFiles()}
    assert all(
        partition_dir.name.startswith("change_day=") for partition_dir in partition_dirs
    )
    assert len({partition_dir.parent for partition_dir in partition_dirs}) >= 3
