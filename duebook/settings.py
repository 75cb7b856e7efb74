"""Job configuration: the as-of timestamp and the business rules."""

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """The as-of timestamp and business rule parameters for a job.

    Attributes:
        as_of: The timezone-naive reference timestamp for all age and gap calculations.
        years: Issue years that the overdue and collections reports cover.
        overdue_days: A pending invoice is overdue once it is older than this.
        collection_days: A payment is on time up to this many days after the invoice was sent.
        max_gap_days: A service is reported once it is unstaffed for longer than this.
        excluded_types: Service types that need no assignee.
        excluded_clients: Placeholder client ids that don't represent a real person.
        null_name_text: Text shown in the invoice reports for a null name component.
        annotation_header: Header of the blank column that accountants fill in by hand.
        follow_weeks: Weeks of change log to process after ``as_of`` when a job is given no ``until``.
    """

    as_of: datetime
    years: tuple[int, ...] = (2025, 2026)
    overdue_days: int = 45
    collection_days: int = 60
    max_gap_days: int = 60
    excluded_types: tuple[str, ...] = ("TERAPIAS",)
    excluded_clients: tuple[int, ...] = (522,)
    null_name_text: str = "None"
    annotation_header: str = "Anotación"
    follow_weeks: int = 13

    # The billing system's codes for invoice statuses and for an active service.
    pending_status: str = "PENDIENTE"
    collected_statuses: tuple[str, ...] = ("COBRADA TOTAL", "COBRADA PARCIAL")
    partly_collected_status: str = "COBRADA PARCIAL"
    void_status: str = "ANULADA"
    active_state: int = 1

    def __post_init__(self) -> None:
        for name in (
            "years",
            "excluded_types",
            "excluded_clients",
            "collected_statuses",
        ):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must have no time zone, like the timestamps in the views"
            )
        if not self.years:
            raise ValueError("years must name at least one year")
        for name in ("overdue_days", "collection_days", "max_gap_days", "follow_weeks"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    @property
    def standing_statuses(self) -> tuple[str, ...]:
        return (*self.collected_statuses, self.pending_status)

    @property
    def first_day(self) -> date:
        """Start date of the daily, weekly and monthly series: 1 January of the earliest year."""
        return date(min(self.years), 1, 1)

    def followed_until(self, until: datetime | None = None) -> datetime:
        """Return the cutoff timestamp for processing the change log."""
        if until is None:
            return self.as_of + timedelta(weeks=self.follow_weeks)
        if until.tzinfo is not None or until < self.as_of:
            raise ValueError(
                "until must have no time zone and must not lie before as_of"
            )
        return until

    def timeless(self) -> "Settings":
        """Return a copy with a constant ``as_of``, for comparing the settings of results that contain no ages."""
        return self.but(as_of=datetime.min)

    def but(self, **changes) -> "Settings":
        """Return a copy with the given fields overridden."""
        return replace(self, **changes)


# The default as_of is fixed, so a job called without settings is reproducible.
# The CLI passes the current time instead.
STANDARD = Settings(as_of=datetime(2026, 3, 2, 11))
