"""Audit jobs: duplicate detection, numbering gaps, amount outliers, sampling and invoice age masked by reissues."""

from duebook.plans.audit.amounts import amount_outliers, audit_sample, double_billing
from duebook.plans.audit.clients import duplicate_client_clusters
from duebook.plans.audit.numbering import invoice_number_gaps, reissue_chains

__all__ = [
    "amount_outliers",
    "audit_sample",
    "double_billing",
    "duplicate_client_clusters",
    "invoice_number_gaps",
    "reissue_chains",
]
