"""Individual steps of the weekly reports, each run in isolation over a full view to trace a report line's lineage.

The steps call the same rules and operators as the reports.
"""

from duebook.plans.steps.dates import (
    date_add_days,
    date_age_days,
    date_as_of,
    date_drop_time,
    date_parse_lenient,
    date_parse_strict,
    date_year,
)
from duebook.plans.steps.filters import (
    filter_active,
    filter_date_present,
    filter_excluded_client,
    filter_issue_year,
    filter_overdue,
    filter_paid_in_window,
    filter_sent,
    filter_service_type,
    filter_status_any,
    filter_status_collated,
    filter_unassigned,
)
from duebook.plans.steps.gaps import (
    agg_latest_end,
    agg_representative_start,
    coalesce_anchor,
    date_diff_days,
    date_format_text,
    having_gap,
    join_assignments,
    name_concat,
    sort_gap_days,
)
from duebook.plans.steps.lines import (
    age_invoices,
    join_payer,
    join_service,
    join_tags,
    name_display,
    project_annotation,
    project_collected,
    project_pending,
)
from duebook.plans.steps.publishing import (
    agg_publish_gate,
    agg_run_counts,
    report_layout,
    scan_views,
    sink_report_bundle,
    sink_run_dated,
)

__all__ = [
    "age_invoices",
    "agg_latest_end",
    "agg_publish_gate",
    "agg_representative_start",
    "agg_run_counts",
    "coalesce_anchor",
    "date_add_days",
    "date_age_days",
    "date_as_of",
    "date_diff_days",
    "date_drop_time",
    "date_format_text",
    "date_parse_lenient",
    "date_parse_strict",
    "date_year",
    "filter_active",
    "filter_date_present",
    "filter_excluded_client",
    "filter_issue_year",
    "filter_overdue",
    "filter_paid_in_window",
    "filter_sent",
    "filter_service_type",
    "filter_status_any",
    "filter_status_collated",
    "filter_unassigned",
    "having_gap",
    "join_assignments",
    "join_payer",
    "join_service",
    "join_tags",
    "name_concat",
    "name_display",
    "project_annotation",
    "project_collected",
    "project_pending",
    "report_layout",
    "scan_views",
    "sink_report_bundle",
    "sink_run_dated",
    "sort_gap_days",
]
