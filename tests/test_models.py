"""Tests for model accuracy on held-out months, data leakage and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook import Views
from duebook.functions.dates import leading_date
from duebook.plans import models
from duebook.plans.models.factors import fit_logistic_model
from duebook.plans.models.results import METRICS_TABLE, get_model_tables
from duebook.plans.models.segments import FEATURE_COLUMNS, SEGMENT_MEANS_TABLE
from duebook.plans.models.topics import TOPIC_PHRASES_TABLE
from duebook.session import run_concurrently
from duebook.sources.schemas import ASSIGNMENTS, INVOICES, WEEKLY_VIEWS
from tests.support.books import assignment, invoice, paid, service, make_tags
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_rows
from tests.support.together import start_concurrently

PAID = "cobro_fec"
STATUS = "factura_cobro_descrip"

# Expected output of each model, excluding its prediction column.
REFERENCE_QUERIES = {
    "late_payment_model": """
        SELECT id, NOT coalesce(is_collected AND days_to_pay BETWEEN 0 AND 60, false) AS late
        FROM invoices WHERE (is_pending OR is_collected) AND sent_date BETWEEN '2025-09-01' AND '2025-12-31'
    """,
    "days_to_pay_model": """
        SELECT id, days_to_pay AS actual_days
        FROM invoices WHERE is_collected AND days_to_pay >= 0 AND sent_date >= '2025-07-01'
    """,
    "long_vacancy_model": """
        SELECT DISTINCT service_id, final_day AS end_date, NOT EXISTS (
            SELECT 1 FROM assignments AS other
            WHERE other.service_id = ended.service_id AND other.first_day - ended.final_day BETWEEN 1 AND 60
        ) AS long_vacancy
        FROM assignments AS ended JOIN services ON service_id = prestacion_id
        WHERE prestacion_estado = 1 AND final_day BETWEEN '2025-05-01' AND '2025-12-31' AND NOT EXISTS (
            SELECT 1 FROM assignments AS other
            WHERE other.service_id = ended.service_id
                AND ended.final_day + 1 BETWEEN other.first_day AND other.final_day)
    """,
    "collections_forecast": """
        SELECT os_id, DATE '2026-01-05' + 7 * week::INT AS week_start, sum(amount)::DECIMAL(28, 2) AS open_amount,
            coalesce(sum(amount) FILTER (is_collected AND (paid_date - DATE '2026-01-05') // 7 = week), 0)
                ::DECIMAL(28, 2) AS actual
        FROM invoices, range(8) AS weeks(week)
        WHERE os_id IS NOT NULL AND amount > 0 AND sent_date < '2026-01-05'
            AND (is_pending OR is_collected AND paid_date >= '2026-01-05')
        GROUP BY os_id, week
    """,
    "tag_suggestions": """
        SELECT id, count(tag)::INT AS tag_count
        FROM invoices LEFT JOIN invoice_tags USING (id) WHERE notes <> '' AND issue_date >= '2025-07-01' GROUP BY id
    """,
    "payer_segments": """
        SELECT os_id, avg(days_to_pay) FILTER (is_collected AND days_to_pay >= 0) AS mean_days,
            avg(is_pending::INT) AS pending_share, avg((plain_status = 'COBRADA PARCIAL')::INT) AS partial_share
        FROM invoices WHERE os_id IS NOT NULL AND (is_pending OR is_collected)
        GROUP BY os_id HAVING count(*) FILTER (is_collected AND days_to_pay >= 0) >= 10
    """,
}


@pytest.fixture
def seeing_and_blind(spark, sample_books, output):
    """Run a model on the sample dataset and on a copy in which ``mask_future`` has altered one view's future data."""

    def run(job, view, mask_future):
        raw_dfs = {
            weekly_view.name: Views.from_folder(spark, sample_books).raw(weekly_view)
            for weekly_view in WEEKLY_VIEWS
        }
        masked_views = Views.from_frames(
            spark, {**raw_dfs, view.name: mask_future(raw_dfs[view.name])}
        )
        return run_concurrently(
            spark,
            lambda: job(spark, sample_books, output=output.path),
            lambda: job(spark, masked_views),
        )

    return run


def read_quality_metrics(output, model_name: str):
    return get_model_tables(output, model_name).read(METRICS_TABLE).first()


def area_under_roc(labels, probabilities) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    differences = np.subtract.outer(
        probabilities[labels].to_numpy(), probabilities[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    yield from start_concurrently(
        request, lambda name: getattr(models, name)(spark, awkward).toArrow()
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_edge_case_rows_get_valid_predictions(on_awkward, awkward, name):
    result = on_awkward[name].result()
    *reference_columns, prediction_column = result.column_names
    assert_same_rows(
        result.select(reference_columns),
        run_reference_sql(REFERENCE_QUERIES[name], awkward),
    )
    predictions = result[prediction_column].to_pylist()
    assert predictions and None not in predictions
    assert all(
        0 <= value < float("inf") for value in predictions if isinstance(value, float)
    )


def test_late_payment_model_meets_auc_threshold_without_leakage(
    seeing_and_blind, output
):
    masked_paid_date = F.when(leading_date("fec_envio_os") < "2025-07-01", F.col(PAID))
    result_df, masked_df = seeing_and_blind(
        models.late_payment_model,
        INVOICES,
        lambda df: df.withColumn(PAID, masked_paid_date),
    )
    result_pdf = result_df.toPandas()
    auc = area_under_roc(result_pdf.late, result_pdf.late_chance)
    assert (
        auc >= 0.8
        and abs(result_pdf.late_chance.mean() - result_pdf.late.mean()) <= 0.05
    )
    assert read_quality_metrics(output, "late_payment").area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    assert_same_rows(masked_df.drop("late"), result_df.drop("late"))


def test_days_to_pay_model_beats_median_baseline_without_leakage(
    seeing_and_blind, sample_books, output
):
    masked_paid_date = F.when(
        leading_date(PAID) >= "2025-07-01", "2030-01-01"
    ).otherwise(F.col(PAID))
    result_df, masked_df = seeing_and_blind(
        models.days_to_pay_model,
        INVOICES,
        lambda df: df.withColumn(PAID, masked_paid_date),
    )
    result_pdf = result_df.toPandas()
    median_query = "SELECT median(days_to_pay) FROM invoices WHERE is_collected AND days_to_pay >= 0"
    ((median,),) = to_sorted_rows(
        run_reference_sql(f"{median_query} AND paid_date < '2025-07-01'", sample_books)
    )
    mae, baseline_mae = (
        (result_pdf.actual_days - prediction).abs().mean()
        for prediction in (result_pdf.predicted_days, median)
    )
    assert mae <= 0.82 * baseline_mae
    assert read_quality_metrics(output, "days_to_pay") == pytest.approx(
        (len(result_pdf), mae, baseline_mae)
    )
    assert_same_rows(
        masked_df.join(result_df, "id", "left_semi").drop("actual_days"),
        result_df.drop("actual_days"),
    )


def test_collections_forecast_beats_zero_baseline_without_leakage(
    seeing_and_blind, output
):
    paid_after_cutoff = (leading_date(PAID) >= "2026-01-05") & (
        F.col(STATUS) == "COBRADA TOTAL"
    )
    masked_status = {
        STATUS: F.when(paid_after_cutoff, "PENDIENTE").otherwise(F.col(STATUS))
    }
    result_df, masked_df = seeing_and_blind(
        models.collections_forecast, INVOICES, lambda df: df.withColumns(masked_status)
    )
    result_pdf = result_df.toPandas().astype({"actual": float, "open_amount": float})
    rmse, baseline_rmse = (
        ((result_pdf.actual - prediction) ** 2).mean() ** 0.5
        for prediction in (result_pdf.forecast, 0)
    )
    assert rmse <= 0.7 * baseline_rmse
    assert (
        result_pdf.groupby("os_id").forecast.sum()
        <= result_pdf.groupby("os_id").open_amount.first()
    ).all()
    assert read_quality_metrics(output, "collections_forecast") == pytest.approx(
        (len(result_pdf), rmse, baseline_rmse)
    )
    assert_same_rows(masked_df.drop("actual"), result_df.drop("actual"))


def test_long_vacancy_model_meets_auc_threshold_without_leakage(
    seeing_and_blind, output
):
    started_by_cutoff = F.col("asignpa_fec1") <= "2025-10-01"
    result_df, masked_df = seeing_and_blind(
        models.long_vacancy_model, ASSIGNMENTS, lambda df: df.where(started_by_cutoff)
    )
    result_pdf = result_df.toPandas()
    auc = area_under_roc(result_pdf.long_vacancy, result_pdf.long_chance)
    assert auc >= 0.72
    assert read_quality_metrics(output, "long_vacancy").area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    assert_same_rows(
        *(
            df.where("end_date < '2025-10-01'").drop("long_vacancy")
            for df in (masked_df, result_df)
        )
    )


def test_tag_suggestions_beat_most_frequent_tag_baseline(spark, sample_books, output):
    suggestions = to_sorted_rows(
        models.tag_suggestions(spark, sample_books, output=output.path).where(
            "tag_count > 0"
        )
    )
    actual_tags = set(
        to_sorted_rows(
            run_reference_sql("SELECT id, tag FROM invoice_tags", sample_books)
        )
    )
    hit_rate = np.mean(
        [(invoice_id, tag) in actual_tags for invoice_id, _, tag in suggestions]
    )
    metrics = read_quality_metrics(output, "tag_suggestions")
    assert (
        metrics.hit_rate == pytest.approx(hit_rate)
        and hit_rate >= 3 * metrics.baseline_hit_rate > 0
    )


def test_tag_suggestions_use_full_note_case_insensitively_and_only_training_tags(
    spark, books
):
    train_invoices = [
        invoice(n, issued="2025-01-01", notes="en auditoría" if n < 20 else f"nota {n}")
        for n in range(50)
    ]
    tags = [
        tag
        for n in range(50)
        for tag in make_tags(n, "auditar" if n < 20 else "revisar")
    ] + make_tags(100, "nueva")
    notes = {100: "bla " * 5000 + "AUDITORIA", 101: "¿?", 102: "desconocida"}
    holdout_invoices = [
        invoice(invoice_id, issued="2025-07-01", notes=text)
        for invoice_id, text in notes.items()
    ]
    suggestions_df = models.tag_suggestions(
        spark, books(invoices=train_invoices + holdout_invoices, tags=tags)
    )
    assert to_sorted_rows(suggestions_df) == [
        (100, 1, "AUDITAR"),
        (101, 0, "REVISAR"),
        (102, 0, "REVISAR"),
    ]


def test_payer_segments_are_compact_and_means_are_stored(spark, sample_books, output):
    payers_pdf = models.payer_segments(
        spark, sample_books, output=output.path
    ).toPandas()
    scaled_pdf = (
        payers_pdf[FEATURE_COLUMNS] - payers_pdf[FEATURE_COLUMNS].mean()
    ) / payers_pdf[FEATURE_COLUMNS].std(ddof=0)
    centroids = scaled_pdf.groupby(payers_pdf.segment).mean()
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == payers_pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum() <= 0.4 * (scaled_pdf.to_numpy() ** 2).sum()
    )

    means_pdf = (
        get_model_tables(output, "payer_segments")
        .read(SEGMENT_MEANS_TABLE)
        .orderBy("segment")
        .toPandas()
    )
    assert np.allclose(
        means_pdf[FEATURE_COLUMNS],
        payers_pdf.groupby("segment")[FEATURE_COLUMNS].mean(),
    )


def test_topics_group_co_occurring_phrases(spark, books):
    phrase_pairs = [
        ("falta la planilla", "sin sello"),
        ("en auditoría", "piden detalle"),
        ("cheque listo", "pasar a retirar"),
        ("hay un amparo", "lo ve el abogado"),
    ]
    templates = [
        "{0}. {1}",
        "{1}, {0} 4711",
        "{0}!",
        "Reemplaza a 00001-00000002. {0} - {1}",
    ]
    notes = [
        template.format(*pair) for pair in phrase_pairs for template in 5 * templates
    ] + ["algo único", "12345"]
    invoices_with_notes = [
        invoice(invoice_id, notes=note.upper() if invoice_id % 2 else note)
        for invoice_id, note in enumerate(notes)
    ]
    ignored_invoices = [
        invoice(900),
        invoice(901, notes="  "),
        paid(902, None, None, notes="sin sello"),
    ]
    topics_df = models.pending_note_topics(
        spark, books(invoices=invoices_with_notes + ignored_invoices)
    )
    assert to_sorted_rows(topics_df, "topic", "phrases", "invoices", "amount") == [
        ("(other)", [], 2, 200),
        ("CHEQUE LISTO", ["CHEQUE LISTO", "PASAR A RETIRAR"], 20, 2000),
        ("EN AUDITORIA", ["EN AUDITORIA", "PIDEN DETALLE"], 20, 2000),
        ("FALTA LA PLANILLA", ["FALTA LA PLANILLA", "SIN SELLO"], 20, 2000),
        ("HAY UN AMPARO", ["HAY UN AMPARO", "LO VE EL ABOGADO"], 20, 2000),
    ]


def test_shared_phrase_does_not_merge_two_topics(spark, books, output):
    phrase_groups = [
        [f"{prefix} {letter}" for letter in "abcdefghij"]
        for prefix in ("pago", "error", *"uvwxyz")
    ]
    notes = [
        f"{group[0]}, {phrase}"
        for group in phrase_groups
        for phrase in group[1:]
        for _ in range(10)
    ]
    notes += 30 * ["pago a, ver luego"] + 25 * ["error a, ver luego"]
    source = books(
        invoices=[
            invoice(invoice_id, notes=note) for invoice_id, note in enumerate(notes)
        ]
    )
    topics = dict(
        to_sorted_rows(
            models.pending_note_topics(spark, source, output=output.path),
            "topic",
            "phrases",
        )
    )
    assert len(topics) == 8 and topics["ERROR A"] == [
        phrase.upper() for phrase in phrase_groups[1]
    ]
    assert sorted(topics["PAGO A"]) == [
        *(phrase.upper() for phrase in phrase_groups[0]),
        "VER LUEGO",
    ]
    assert (
        get_model_tables(output, "note_topics").read(TOPIC_PHRASES_TABLE).count() == 81
    )


def test_no_response_payment_promise_and_billing_error_are_separate_topics(
    spark, sample_books
):
    topics = to_sorted_rows(
        models.pending_note_topics(spark, sample_books), "topic", "phrases"
    )
    reasons = ("NO ATIENDEN", "CHEQUE LISTO", "RAZON SOCIAL DESACTUALIZADA")
    matching_topics = {
        topic: phrases
        for topic, phrases in topics
        if any(phrase.startswith(reasons) for phrase in phrases)
    }
    assert len(matching_topics) == 3 and all(
        len(phrases) > 4 for phrases in matching_topics.values()
    )


def test_logistic_model_fits_separate_coefficient_per_payer(spark):
    train_df = spark.range(40_000).select((F.col("id") % 2000).alias("os_id"))
    model = fit_logistic_model(train_df, ["os_id"], F.col("os_id") % 2 == 1, F.lit(1))
    probabilities = dict(
        to_sorted_rows(model.score(spark.range(2001).toDF("os_id"), "chance"))
    )
    assert (
        probabilities.pop(2000) == pytest.approx(0.5, abs=0.05)
        and probabilities[35] > 0.8
        and probabilities[212] < 0.2
    )
    assert all(
        round(probability) == os_id % 2 for os_id, probability in probabilities.items()
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, books):
    anomalies = {
        "amount": {"amount": 10_000},
        "payer": {"os_id": 2},
        "billing_delay": {"period": None},
        "sending_delay": {"sent": "2025-09-02", "paid": "2025-10-02"},
        "payment_delay": {"paid": "2025-05-01"},
        "staffing": {"service_id": 2},
        "tags": {},
    }
    normal_rows = [
        paid(invoice_id, "2025-06-02", "2025-07-02") for invoice_id in range(100)
    ]
    anomalous_rows = [
        {**row, **overrides}
        for row, overrides in zip(
            normal_rows, [*anomalies.values(), {"amount": 1, "os_id": 3}]
        )
    ]
    source = books(
        invoices=anomalous_rows + normal_rows[len(anomalous_rows) :],
        tags=make_tags(6, *"abcdef"),
        services=[service(1), service(1), service(2)],
        assignments=[assignment(1, "2025-01-10")],
    )
    scores_pdf = (
        models.invoice_anomaly_scores(spark, source)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert list(scores_pdf.main_reason[:7]) == list(anomalies)
    assert scores_pdf.score.idxmax() == 7
    assert (scores_pdf.score[8:] == 0).all() and scores_pdf.main_reason[8:].isna().all()


def test_each_edge_case_invoice_is_scored_once(spark, awkward):
    scores_df = models.invoice_anomaly_scores(spark, awkward).where("score >= 0")
    assert_same_rows(
        scores_df.select("id"), run_reference_sql("SELECT id FROM invoices", awkward)
    )
