"""Date parsing for string, date and timestamp columns. Malformed strings yield null instead of raising an error."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from duebook.functions.measures import as_column

# A plain cast would also accept "2025", "2025-03" and the year 0000.
_ISO_DATE_PATTERN = "((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
_BILLING_PERIOD_PATTERN = r"^(0[1-9]|1[0-2])-[0-9]{4}\z"


def whole_date(text: Column | str) -> Column:
    """Parse a string that is exactly a ``YYYY-M-D`` date; return null otherwise."""
    return F.try_to_date(F.regexp_extract(text, rf"^{_ISO_DATE_PATTERN}\z", 1))


def leading_date(text: Column | str) -> Column:
    """Parse the ``YYYY-M-D`` date at the start of a string, ignoring leading spaces.

    A plain cast is several times faster than the regex, so it is tried first where it is safe: on strings
    that start with a four-digit year and contain a second hyphen.
    """
    starts_with_year = as_column(text).between("1000", "9999") & (
        F.instr(text, "-") == 5
    )
    fast_path = F.when(
        starts_with_year & (F.locate("-", text, 6) > 0), F.try_to_date(text)
    )
    return F.coalesce(
        fast_path, F.try_to_date(F.regexp_extract(text, f"^ *{_ISO_DATE_PATTERN}", 1))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of time zone settings."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def days_until(end_date: date, start: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end_date``; negative if ``start`` is later."""
    return F.datediff(F.lit(end_date), start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds between two wall-clock timestamps, regardless of the session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def format_day_first(date_col: Column | str) -> Column:
    """Format a date as ``DD-MM-YYYY``, the format used in accounting."""
    return F.date_format(date_col, "dd-MM-yyyy")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_billing_period(text: Column | str) -> Column:
    """Check whether the string is exactly ``MM-YYYY`` with a month from 01 to 12."""
    return F.regexp_like(text, F.lit(_BILLING_PERIOD_PATTERN))


def period_start(text: Column | str) -> Column:
    """Return the first day of an ``MM-YYYY`` billing period, or null for any other value."""
    month, year = (
        F.substring_index(text, "-", index).try_cast("int") for index in (1, -1)
    )
    return F.when(
        is_billing_period(text) & (year > 0), F.make_date(year, month, F.lit(1))
    )


@dataclass(frozen=True)
class DateField:
    """A date column stored as a string, date or timestamp. The type is resolved once, from the schema."""

    value: Column
    data_type: DataType

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> "DateField":
        data_type = df.schema[col_name].dataType
        if isinstance(data_type, TimestampType):
            return cls(F.col(col_name).cast("timestamp_ntz"), TimestampNTZType())
        return cls(F.col(col_name), data_type)

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    def present(self) -> Column:
        """Check whether the value is non-null and non-empty, even if it can't be parsed."""
        return (
            self.value.isNotNull() & (self.value != "")
            if self.is_text
            else self.value.isNotNull()
        )

    def lenient(self) -> Column:
        """Convert to a date, ignoring any trailing characters."""
        return leading_date(self.value) if self.is_text else self.value.cast("date")

    def strict(self) -> Column:
        """Convert to a date. Strings that contain anything besides the date yield null."""
        return whole_date(self.value) if self.is_text else self.value.cast("date")

    def without_time(self) -> Column:
        """Truncate timestamps to dates. Strings and dates are unchanged."""
        return self.value if self.is_text else self.value.cast("date")

    def age_days(self, as_of: datetime) -> Column:
        """Return the full 24-hour days elapsed at ``as_of``; -1 for values up to one day after it."""
        if not isinstance(self.data_type, TimestampNTZType):
            return days_until(as_of.date(), self.strict())
        # Shift so that a time of day later than as_of's rolls over to the next date, reducing the age by one day.
        rest_of_day = datetime.combine(as_of.date(), time.max) - as_of
        return days_until(as_of.date(), (self.value + F.lit(rest_of_day)).cast("date"))

    def in_years(self, years: Iterable[int]) -> Column:
        """Check whether the date falls in one of ``years``."""
        years = sorted(set(years))
        return (
            self.may_be_in(years) & F.year(self.lenient()).isin(*years)
            if self.is_text
            else self.may_be_in(years)
        )

    def may_be_in(self, years: Iterable[int]) -> Column:
        """Return a pre-filter for ``years`` that has no false negatives and supports Parquet and JDBC pushdown."""
        years = sorted(set(years))
        if self.is_text:
            prefixes = [*(f"{year:04d}-" for year in years), " "]
            return reduce(or_, (self.value.startswith(prefix) for prefix in prefixes))

        def year_start(year: int) -> Column:
            return F.lit(f"{year:04d}-01-01").cast(self.data_type)

        return reduce(
            or_,
            (
                (self.value >= year_start(year)) & (self.value < year_start(year + 1))
                for year in years
            ),
        )
