"""Forecasting and scoring models trained on the billing data.

Each predictive job trains only on data known before its ``cutoff`` and is evaluated on later data. It writes
its rows to ``<output>/models/<name>/predictions`` and its metrics, alongside a naive baseline's, to ``quality``.
"""

from duebook.plans.models.anomalies import invoice_anomaly_scores
from duebook.plans.models.cash import collections_forecast
from duebook.plans.models.payment_time import days_to_pay_model, late_payment_model
from duebook.plans.models.segments import payer_segments
from duebook.plans.models.tagging import tag_suggestions
from duebook.plans.models.topics import pending_note_topics
from duebook.plans.models.vacancies import long_vacancy_model

__all__ = [
    "collections_forecast",
    "days_to_pay_model",
    "invoice_anomaly_scores",
    "late_payment_model",
    "long_vacancy_model",
    "payer_segments",
    "pending_note_topics",
    "tag_suggestions",
]
