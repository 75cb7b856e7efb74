"""Change data capture (CDC) jobs on the invoice change log: incremental tables and historical reports."""

from duebook.plans.changes.effects import invoice_edit_trail, receivables_rollforward
from duebook.plans.changes.history import (
    bounced_payments,
    invoice_status_history,
    overdue_invoices_as_of,
    overdue_week_over_week,
)
from duebook.plans.changes.merging import invoice_upsert, pending_report_incremental

__all__ = [
    "bounced_payments",
    "invoice_edit_trail",
    "invoice_status_history",
    "invoice_upsert",
    "overdue_invoices_as_of",
    "overdue_week_over_week",
    "pending_report_incremental",
    "receivables_rollforward",
]
