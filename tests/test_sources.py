"""Tests for reading source views from files, a catalog and a database, and validating them before a run."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook import SourceError, Views
from duebook.plans import quality, weekly
from duebook.sinks.attempts import AttemptStore, read_table
from duebook.sources.conversion import Conversion
from duebook.sources.schemas import (
    ALL_VIEWS,
    AMOUNT,
    ASSIGNMENTS,
    CODE,
    INVOICES,
    SERVICES,
    TAGS,
)
from tests.support.books import assignment, invoice, make_tags
from tests.support.compare import assert_same_rows, to_sorted_rows

STATE_COLUMN = "prestacion_estado"


@pytest.fixture
def frames(spark, books) -> dict:
    views = Views.from_folder(spark, books(invoices=[invoice(1)])).require(*ALL_VIEWS)
    return {view.name: views.raw(view) for view in ALL_VIEWS}


def test_missing_view_fails_run_before_writing_output(spark, frames, output):
    del frames[ASSIGNMENTS.name]
    with pytest.raises(SourceError, match=ASSIGNMENTS.name):
        weekly.weekly_run(spark, Views.from_frames(spark, frames), output=output.path)
    assert not output.exists()


def test_missing_folder_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="missing"):
        weekly.overdue_invoices(spark, tmp_path)


def test_all_schema_mismatches_of_a_view_are_reported_together(spark, frames):
    frames[INVOICES.name] = (
        frames[INVOICES.name].drop("mes_anio").withColumn("imptotal", F.lit(1.5))
    )
    with pytest.raises(SourceError, match="imptotal is double.*mes_anio is missing"):
        quality.source_validation(spark, Views.from_frames(spark, frames))


@pytest.mark.parametrize("data_type", ["date", "timestamp", "timestamp_ntz"])
def test_source_schema_may_differ_in_column_case_integer_width_and_date_type(
    spark, frames, data_type
):
    overrides = {
        "cbteFch": F.col("cbtefch").cast(data_type),
        "os_id": F.col("os_id").cast("int"),
        "extra": F.lit(1),
    }
    frames[INVOICES.name] = frames[INVOICES.name].withColumns(overrides)
    assert to_sorted_rows(
        weekly.overdue_invoices(spark, Views.from_frames(spark, frames)), "age_days"
    ) == [(274,)]


def test_reads_views_from_catalog(spark, frames):
    for name, df in frames.items():
        df.createOrReplaceGlobalTempView(name)
    assert (
        weekly.overdue_invoices(spark, Views.from_catalog(spark, "global_temp")).count()
        == 1
    )


@pytest.mark.parametrize(
    "found, wanted, outcomes",
    [
        (
            "double",
            AMOUNT,
            {
                "0.1": "0.10",
                "-19.99": "-19.99",
                "0.125": None,
                "1e16": None,
                "NaN": None,
                "inf": None,
            },
        ),
        (
            "double",
            AMOUNT,
            {
                "1234567890123456.8": "1234567890123456.80",
                "0.30000000000000004": None,
                "1e-9": None,
            },
        ),
        ("float", AMOUNT, {"0.1": "0.10", "1234.56": "1234.56", "0.001": None}),
        (
            "decimal(38,20)",
            AMOUNT,
            {"1.5": "1.50", "1.50000000000000000001": None, "10000000000000000": None},
        ),
        ("boolean", CODE, {"true": "1", "false": "0"}),
        ("bigint", CODE, {"2147483647": "2147483647", "2147483648": None}),
        ("double", CODE, {"1.0": "1", "1.5": None}),
    ],
)
def test_numeric_conversion_accepts_only_lossless_casts(spark, found, wanted, outcomes):
    text_df = spark.range(1).select(F.explode(F.lit([*outcomes, None])).alias("text"))
    df = text_df.withColumn("number", F.col("text").cast(found))
    conversion = Conversion.of(df.number, df.schema["number"].dataType, wanted)
    converted = df.select(
        "text", conversion.value.cast("string"), conversion.refused
    ).collect()
    assert converted == [
        *((text, value, value is None) for text, value in outcomes.items()),
        (None, None, False),
    ]


@pytest.mark.parametrize("amount_type", ["double", "decimal(19,4)"])
def test_weekly_run_converts_source_types_and_fails_on_lossy_cast(
    spark, frames, output, amount_type
):
    def run_with_amount(amount: str):
        frames[INVOICES.name] = frames[INVOICES.name].withColumn(
            "imptotal", F.lit(amount).cast(amount_type)
        )
        return weekly.weekly_run(
            spark, Views.from_frames(spark, frames), output=output.path
        )

    frames[SERVICES.name] = frames[SERVICES.name].withColumn(
        "prestacion_estado", F.lit(True)
    )
    with pytest.raises(SourceError, match="imptotal has a value that would change"):
        run_with_amount("19.995")
    assert not output.exists()
    assert to_sorted_rows(run_with_amount("19.99"), "overdue", "unstaffed") == [(1, 1)]


def test_ingestion_stores_accepted_view_and_only_quarantines_rejected_view(
    spark, frames, output
):
    def get_latest_attempt_folder(delivery: str):
        return (
            AttemptStore(output / "intake" / delivery / "run_date=2026-03-02")
            .newest()
            .folder
        )

    frames[INVOICES.name] = frames[INVOICES.name].withColumn(
        "imptotal", F.explode(F.lit([2.5, 0.125, None]))
    )
    original_df, frames[SERVICES.name] = frames[SERVICES.name], frames[
        SERVICES.name
    ].withColumn(STATE_COLUMN, F.lit(True))
    metrics_df = quality.source_type_conformance(
        spark, Views.from_frames(spark, frames), output=output.path
    )
    assert to_sorted_rows(metrics_df) == [
        ("amounts", 3, 1, 1, 2.5, False),
        ("states", 1, 0, 0, 1, True),
    ]
    assert [
        child.name for child in get_latest_attempt_folder("amounts").children()
    ] == ["quarantine", "verdict"]
    quarantined_df = spark.read.parquet(
        (get_latest_attempt_folder("amounts") / "quarantine").path
    )
    assert to_sorted_rows(quarantined_df, "imptotal", "refused_column") == [
        (0.125, "imptotal")
    ]
    assert_same_rows(
        spark.read.parquet(
            (get_latest_attempt_folder("states") / f"{SERVICES.name}.parquet").path
        ),
        original_df,
    )


def test_snapshot_with_equal_counts_but_different_rows_is_rejected_until_reconciled(
    spark, books
):
    rows = {
        "invoices": [invoice(1), invoice(2, notes="")],
        "tags": make_tags(None, "a", "a", "b"),
    }
    snapshot = books(**rows)
    modified = books(
        invoices=[invoice(1), invoice(2)], tags=make_tags(None, "a", "A", "b")
    )
    diff_df = quality.snapshot_reconciliation(spark, modified, snapshot)
    assert to_sorted_rows(diff_df) == [
        (INVOICES.name, 2, 1, 1, 1, 1),
        (TAGS.name, None, 3, 3, 1, 1),
    ]
    results_df = spark.read.parquet(
        (
            Views.from_folder(spark, snapshot).reconciliations.newest().folder / "views"
        ).path
    )
    assert to_sorted_rows(results_df.filter("NOT agrees").drop("agrees")) == [
        (INVOICES.name, 2, 2),
        (TAGS.name, 3, 3),
    ]
    with pytest.raises(SourceError, match="differs from its source"):
        weekly.weekly_run(spark, snapshot)
    assert quality.snapshot_reconciliation(spark, books(**rows), snapshot).count() == 0
    assert weekly.weekly_run(spark, snapshot).first().publish


def test_quarantine_stores_invalid_rows_unchanged_with_rule_name(spark, books, output):
    source = books(
        invoices=[invoice(1), invoice(2, os_id=None, amount=0, notes=" tal cual ")]
    )
    quality.source_validation(spark, source, output=output.path)
    quarantined_df = read_table(
        output / "quarantine" / INVOICES.name / "run_date=2026-03-02"
    )
    assert to_sorted_rows(quarantined_df, "id", "rule_name") == [
        (2, "bad_amount"),
        (2, "unknown_payer"),
    ]
    original_df = spark.read.parquet(
        str(Path(source) / f"{INVOICES.name}.parquet")
    ).filter("id = 2")
    assert_same_rows(quarantined_df.drop("rule_name").distinct(), original_df)
