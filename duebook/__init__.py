"""Spark jobs for a care provider's receivables and staffing reports."""

from duebook.reading import published_reports, stored_table, stored_tables
from duebook.session import build_session
from duebook.settings import STANDARD, Settings
from duebook.sinks.tables import StaleTablesError
from duebook.sources.schemas import SourceError
from duebook.sources.views import Views
from duebook.upkeep import compact_tables, superseded_folders

__all__ = [
    "STANDARD",
    "Settings",
    "SourceError",
    "StaleTablesError",
    "Views",
    "build_session",
    "compact_tables",
    "published_reports",
    "stored_table",
    "stored_tables",
    "superseded_folders",
]
