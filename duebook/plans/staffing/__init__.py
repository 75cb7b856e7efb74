"""Reports on staff assignment history and how it reconciles with billing."""

from duebook.plans.staffing.billing import (
    billed_while_unstaffed,
    unbilled_service_months,
)
from duebook.plans.staffing.history import (
    assignee_mismatches,
    daily_staffing_coverage,
    overlapping_assignments,
    staffing_gaps,
    time_to_first_assignment,
)

__all__ = [
    "assignee_mismatches",
    "billed_while_unstaffed",
    "daily_staffing_coverage",
    "overlapping_assignments",
    "staffing_gaps",
    "time_to_first_assignment",
    "unbilled_service_months",
]
