"""Tests that the physical plans scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from duebook import STANDARD, Views
from duebook.operators import joins
from duebook.operators.invoices import (
    invoice_lines,
    lines_of_many,
    join_service_rows,
    join_tag_rows,
    with_service,
)
from duebook.operators.joins import prefilter_by_keys
from duebook.plans import payments, receivables, staffing, steps, weekly
from duebook.plans.weekly.run import select_run_lines
from duebook.sinks.folders import Folder
from duebook.sources.schemas import ALL_VIEWS, PAYERS
from tests.support.books import invoice, service, make_tags
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_sorted_rows,
)

# Simulate large data: disable auto-broadcast and let a few thousand rows trigger skewed partition splitting.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def make_skewed_rows(spark, key: str):
    """Return a skewed DataFrame in which half of the rows have key 1."""
    df = spark.range(40_000, numPartitions=8)
    return df.select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias(key),
        F.rand(1).alias("tag"),
    )


@pytest.mark.parametrize(
    "job",
    [
        weekly.overdue_invoices,
        weekly.collected_on_time,
        weekly.unstaffed_services,
        receivables.month_end_receivables,
        receivables.billing_cube,
        payments.payer_slowdown,
        staffing.daily_staffing_coverage,
        staffing.billed_while_unstaffed,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, books, configure, plan_of, job
):
    configure(LARGE_DATA_CONFIG)
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|Broadcast|SinglePartition",
        plan_of(job(spark, books())),
    )


def test_year_filter_is_pushed_down_for_string_and_typed_dates(spark, books, plan_of):
    assert "StringStartsWith(cbtefch,2025-)" in plan_of(
        weekly.overdue_invoices(spark, books())
    )
    assert "GreaterThanOrEqual(cbtefch,2025-01-01" in plan_of(
        weekly.collected_on_time_typed_dates(spark, books())
    )


def test_analysis_prunes_columns_and_parses_each_date_once(spark, books, plan_of):
    plan = plan_of(receivables.aging_roll_rates(spark, books()))
    (columns_read,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("factura_obs|nrocomprobante|fec_envio_os", columns_read)
    assert plan.count("regexp_extract") == 2


@pytest.mark.parametrize(
    "job",
    [weekly.overdue_invoices, weekly.pending_invoices, receivables.aging_by_payer],
)
def test_aging_parses_issue_date_once(spark, books, plan_of, job):
    assert plan_of(job(spark, books())).count("regexp_extract") == 1


def test_run_counts_prune_free_text_columns_and_materialize_nothing(
    spark, books, plan_of, monkeypatch
):
    counts_df = (
        select_run_lines(Views.from_folder(spark, books()), STANDARD)
        .groupBy("kind", "in_years")
        .count()
    )
    columns_read = " ".join(re.findall("ReadSchema: (.*)", plan_of(counts_df)))
    assert not re.search(
        "factura_obs|nrocomprobante|etiqueta|alumno_nombre|os_nombre", columns_read
    )
    monkeypatch.delattr(Folder, "store")
    assert (
        steps.agg_run_counts(spark, books()).count()
        == steps.agg_publish_gate(spark, books()).count()
        == 1
    )


def test_prefilter_applies_only_when_no_shuffle_is_needed(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    large_df = make_skewed_rows(spark, "id")
    filtered_df = prefilter_by_keys(large_df, spark.range(2, 8), "id")
    assert to_sorted_rows(filtered_df, "id") == [(3,), (5,), (7,)]
    assert "hashpartitioning" not in plan_of(filtered_df)
    assert prefilter_by_keys(large_df, spark.range(1000), "id") is large_df


def test_service_join_splits_skewed_partition(spark, configure, plan_of):
    configure(LARGE_DATA_CONFIG)
    joined_df = with_service(
        make_skewed_rows(spark, "service_id"), spark.range(40_000).toDF("service_id")
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan_of(joined_df)


def test_tag_join_splits_skewed_partition(spark, configure, plan_of):
    configure(LARGE_DATA_CONFIG)
    joined_df = join_tag_rows(spark.range(40_000), make_skewed_rows(spark, "id"))
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def max_partition_size(df) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_hot_keys_are_salted_by_row_count_without_aqe(spark, configure, monkeypatch):
    configure({**LARGE_DATA_CONFIG, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "PIECE_ROWS", 1000)
    ids_df = spark.range(40_000, numPartitions=16)
    skewed_key = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 7 > 0, F.col("id"))
    invoices_df = ids_df.withColumn("service_id", skewed_key)
    services_df = ids_df.union(spark.range(2)).selectExpr(
        "id AS service_id", "'Ana' AS first_name", "'Paz' AS surname"
    )
    tags_df = ids_df.select(skewed_key.alias("id"), F.lit("igual").alias("tag"))
    for salted_df, unsalted_df in [
        (
            join_service_rows(invoices_df, services_df),
            invoices_df.join(services_df, "service_id"),
        ),
        (join_tag_rows(invoices_df, tags_df), invoices_df.join(tags_df, "id", "left")),
    ]:
        assert_same_rows(salted_df, unsalted_df)
        assert 3 * max_partition_size(salted_df) < max_partition_size(unsalted_df)


@pytest.fixture
def large_views(spark, awkward, configure) -> Views:
    """Return views of the edge-case dataset in which only the payers table is broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_dfs = {
        view.name: Views.from_folder(spark, awkward).raw(view) for view in ALL_VIEWS
    }
    return Views.from_frames(
        spark, {**raw_dfs, PAYERS.name: F.broadcast(raw_dfs[PAYERS.name])}
    )


@pytest.fixture
def stored_rows(monkeypatch) -> list:
    """Capture every DataFrame passed to ``Folder.store`` during the test so that its plan can be inspected."""
    stored_dfs, original_store = [], Folder.store

    def store_spy(folder, df, *partition_by):
        stored_dfs.append(df)
        return original_store(folder, df, *partition_by)

    monkeypatch.setattr(Folder, "store", store_spy)
    return stored_dfs


def count_shuffles_by_column(plan: str, *columns: str) -> list[int]:
    """Return, for each column, the number of shuffles in a formatted plan that include it."""
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        sum(
            bool(re.search(rf"\b{column}#", input_columns))
            for input_columns in shuffle_inputs
        )
        for column in columns
    ]


@pytest.mark.parametrize(
    "drill", [weekly.weekly_run_restart, weekly.weekly_run_same_day_rerun]
)
def test_each_run_shuffles_invoices_once(
    spark, awkward, large_views, plan_of, stored_rows, drill
):
    assert_matches_sql_definition(drill, drill(spark, large_views), awkward)
    plans = [plan_of(df) for df in stored_rows if "kind" in df.columns]
    assert [
        count_shuffles_by_column(plan, "notes", "surname", "payer", "age_days")
        for plan in plans
    ] == 3 * [[1, 1, 0, 0]]


def test_report_does_not_reshuffle_name_columns_after_join(spark, large_views, plan_of):
    assert count_shuffles_by_column(
        plan_of(weekly.pending_invoices(spark, large_views)), "surname", "payer"
    ) == [1, 0]


@pytest.mark.parametrize(
    "hot",
    [{}, {"service_id": {1: 3}}, {"id": {1: 3}}],
    ids=["even", "service", "invoice"],
)
def test_invoice_lines_match_plain_joins_with_duplicate_and_null_keys(
    spark, books, configure, monkeypatch, hot
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in ("joins", "invoices"):
        monkeypatch.setattr(
            f"duebook.operators.{module}.hot_keys", lambda df, on: hot.get(on, {})
        )
    join_keys = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 9),
        (5, None),
        (None, 1),
        (None, 1),
        (6, 1),
    ]
    source = books(
        invoices=[
            *(
                invoice(invoice_id, service_id=service_id)
                for invoice_id, service_id in join_keys
            ),
            invoice(7, os_id=9),
        ],
        services=[
            service(1),
            service(1),
            service(2, surname=None),
            service(2),
            service(3),
        ],
        tags=[
            *make_tags(1, "a", "a", None),
            *make_tags(2, None),
            *make_tags(4, "b"),
            *make_tags(None, "c"),
            *make_tags(8, "d"),
        ],
    )
    views = Views.from_folder(spark, source)
    names_df = views.services.select("service_id", "first_name", "surname")
    expected_df = (
        views.invoices.join(views.payers, "os_id")
        .join(names_df, "service_id")
        .join(views.tags, "id", "left")
    )
    for build_lines in (invoice_lines, lines_of_many):
        lines_df = build_lines(views.invoices, views.payers, views.services, views.tags)
        assert sorted(lines_df.columns) == sorted(expected_df.columns)
        assert_same_rows(lines_df.select(*expected_df.columns), expected_df)


def test_ledger_invoice_shuffles_exclude_name_columns(
    spark, awkward, large_views, plan_of, stored_rows
):
    assert_matches_sql_definition(
        receivables.invoice_ledger,
        receivables.invoice_ledger(spark, large_views),
        awkward,
    )
    (ledger_df,) = stored_rows
    invoice_shuffles = re.findall(
        r"\) Exchange\nInput .*invoice_no#.*", plan_of(ledger_df)
    )
    assert invoice_shuffles and not re.search(
        "client#|payer#", " ".join(invoice_shuffles)
    )
