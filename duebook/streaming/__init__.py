"""Streaming jobs that update their results incrementally.

Each is a function of ``(spark, source, settings, output, feed)``, like the batch jobs. It resumes from the
checkpoint of the last run with the same ``output``, processes the new rows, and returns the stored result.
Without a ``feed``, it replays the rows added to the stored view. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""

from duebook.streaming.alerts import stream_overdue_alerts
from duebook.streaming.balances import stream_payer_balance
from duebook.streaming.landing import stream_change_landing
from duebook.streaming.payments import (
    stream_remittance_sessions,
    stream_sent_to_collected,
)
from duebook.streaming.reports import stream_overdue_invoices, stream_unstaffed_services

__all__ = [
    "stream_change_landing",
    "stream_overdue_alerts",
    "stream_overdue_invoices",
    "stream_payer_balance",
    "stream_remittance_sessions",
    "stream_sent_to_collected",
    "stream_unstaffed_services",
]
