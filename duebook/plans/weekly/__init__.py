"""The weekly job: its four reports, the run that publishes them, and backfill and rerun support."""

from duebook.plans.weekly.backfill import weekly_backfill
from duebook.plans.weekly.digest import weekly_digest
from duebook.plans.weekly.drills import (
    weekly_run_closed_gate,
    weekly_run_restart,
    weekly_run_same_day_rerun,
)
from duebook.plans.weekly.export import report_bundle_export
from duebook.plans.weekly.reports import (
    collected_on_time,
    collected_on_time_typed_dates,
    overdue_invoices,
    pending_invoices,
    pending_invoices_typed_dates,
    reject_bad_dates,
    unstaffed_services,
)
from duebook.plans.weekly.run import weekly_run

__all__ = [
    "collected_on_time",
    "collected_on_time_typed_dates",
    "overdue_invoices",
    "pending_invoices",
    "pending_invoices_typed_dates",
    "reject_bad_dates",
    "report_bundle_export",
    "unstaffed_services",
    "weekly_backfill",
    "weekly_digest",
    "weekly_run",
    "weekly_run_closed_gate",
    "weekly_run_restart",
    "weekly_run_same_day_rerun",
]
