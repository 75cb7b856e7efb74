"""Data quality checks on the source data, and the impact of its issues on the weekly reports."""

from duebook.plans.quality.exclusions import (
    overdue_exclusion_reasons,
    unstaffed_exclusion_reasons,
)
from duebook.plans.quality.intake import source_type_conformance
from duebook.plans.quality.reconciliation import snapshot_reconciliation
from duebook.plans.quality.spellings import date_text_audit, status_spelling_audit
from duebook.plans.quality.validation import source_validation

__all__ = [
    "date_text_audit",
    "overdue_exclusion_reasons",
    "snapshot_reconciliation",
    "source_type_conformance",
    "source_validation",
    "status_spelling_audit",
    "unstaffed_exclusion_reasons",
]
