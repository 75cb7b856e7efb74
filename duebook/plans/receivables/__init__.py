"""Accounts receivable reports. Each invoice is counted once, regardless of how many tags it has."""

from duebook.plans.receivables.aging import (
    aging_by_payer,
    clients_at_risk,
    overdue_client_concentration,
    overdue_worklist,
    unsent_invoices,
)
from duebook.plans.receivables.balances import month_end_receivables, payer_statement
from duebook.plans.receivables.ledger import (
    approx_billed_clients,
    billing_cube,
    invoice_ledger,
)
from duebook.plans.receivables.remarks import (
    approx_frequent_pending_notes,
    overdue_by_tag,
    tag_pairs,
)
from duebook.plans.receivables.roll_rates import (
    aging_roll_rates,
    collection_odds_by_horizon,
    doubtful_debt_provision,
)

__all__ = [
    "aging_by_payer",
    "aging_roll_rates",
    "approx_billed_clients",
    "approx_frequent_pending_notes",
    "billing_cube",
    "clients_at_risk",
    "collection_odds_by_horizon",
    "doubtful_debt_provision",
    "invoice_ledger",
    "month_end_receivables",
    "overdue_by_tag",
    "overdue_client_concentration",
    "overdue_worklist",
    "payer_statement",
    "tag_pairs",
    "unsent_invoices",
]
