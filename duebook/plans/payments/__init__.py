"""Payment behavior reports. Window functions run over counts per payer and day, never over a payer's invoice rows."""

from duebook.plans.payments.inflation import late_payment_cost
from duebook.plans.payments.punctuality import (
    collected_late,
    payer_scorecard,
    payer_slowdown,
)
from duebook.plans.payments.timing import (
    approx_days_to_pay_quantiles,
    collection_cohorts,
    days_to_pay_percentiles,
    dispatch_delays,
    payment_survival_curve,
)

__all__ = [
    "approx_days_to_pay_quantiles",
    "collected_late",
    "collection_cohorts",
    "days_to_pay_percentiles",
    "dispatch_delays",
    "late_payment_cost",
    "payer_scorecard",
    "payer_slowdown",
    "payment_survival_curve",
]
