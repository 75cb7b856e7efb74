"""Tests that a micro-batch's read cost depends on the keys it affects, not on the size of the stored history."""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook import streaming
from duebook.operators.ranges import find_covering_ranges, near_keys_of
from duebook.sources.schemas import CHANGES, INVOICES
from duebook.streaming.feeds import Feed
from tests.support.books import change, invoice, paid, service, write_rows


def count_rows_read(spark, log_dir: Path, action: Callable[[], object]) -> int:
    """Count the rows the action's tasks read from storage, using a Spark event log written to a new directory."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir.mkdir()
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_payer_balance,
        streaming.stream_overdue_alerts,
        streaming.stream_sent_to_collected,
        streaming.stream_overdue_invoices,
    ],
)
def test_rows_read_stay_flat_when_unrelated_history_grows_tenfold(
    spark, books, tmp_path, job
):
    def measure_small_batch_reads(history_size: int) -> int:
        feed_dir = tmp_path / f"feed-{history_size}"
        ids = range(history_size)
        if job is streaming.stream_overdue_invoices:
            source = books(
                services=map(service, ids),
                tags=({"id": i, "tag": "vieja"} for i in ids),
            )
            view = INVOICES
            old_rows = []
            new_rows = [invoice(7)]
        else:
            source, view = books(), CHANGES
            old_rows = (change(i, "2026-03-03", invoice(i, sent="hoy")) for i in ids)
            new_rows = [change(history_size, "2026-03-04", paid(7, None, None))]
        run_job = partial(
            job,
            spark,
            source,
            output=tmp_path / f"output-{history_size}",
            feed=Feed(str(feed_dir)),
        )
        write_rows(feed_dir / "old.parquet", view, old_rows)
        run_job()
        write_rows(feed_dir / "new.parquet", view, new_rows)
        return count_rows_read(spark, tmp_path / f"log-{history_size}", run_job)

    assert (
        0
        < measure_small_batch_reads(100_000)
        <= 1.2 * measure_small_batch_reads(10_000)
    )


def test_ranges_cover_every_key_and_exclude_the_widest_gaps(spark):
    keys = [-(2**63), 5, 9, 20_000, 10**9, 2**63 - 1]
    df = spark.range(1).select(F.explode(F.lit([*keys, None])).alias("id"))
    assert find_covering_ranges(df, "id", 4) == [
        (keys[0], keys[0]),
        (5, 20_000),
        (10**9, 10**9),
        (keys[-1], keys[-1]),
    ]
    assert df.filter(near_keys_of(df, "id")).count() == len(keys)
    assert df.filter(near_keys_of(df.limit(0), "id")).count() == 0
    sparse_df = spark.range(0, 10**12, 10**8)
    assert sparse_df.filter(near_keys_of(sparse_df, "id")).count() == 10_000
