"""Atomic writers that never expose partial output to readers when a job fails or is rerun."""
