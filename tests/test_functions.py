"""Tests that compare column expressions with pure Python reference implementations."""

import re
import unicodedata
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from duebook import STANDARD
from duebook.functions import calendar
from duebook.functions.dates import (
    DateField,
    leading_date,
    period_start,
    seconds_between,
    whole_date,
)
from duebook.functions.measures import assign_age_bucket
from duebook.functions.text import format_client_name, fold, matches_any


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def reference_date(match: re.Match | None) -> date | None:
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


# Synthetic inputs: every combination of well-formed and malformed date components.
DATE_STRINGS = [
    "".join(parts)
    for parts in product(
        ["", " ", "\t", "+", "-", "\x7f"],
        ["2024", "2025", "0001", "0000", "025", "02025", "20255", "２０２５"],
        ["", "-", "-0", "-2", "-02", "-12", "-13", "-002", "/02"],
        ["", "-", "-0", "-1", "-01", "-7", "-29", "-31", "-123"],
        ["", " ", "\n", "T", "x", "-1", " 10:30:00"],
    )
]


def test_whole_date_requires_full_match(spark):
    expected = [
        reference_date(re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII))
        for text in DATE_STRINGS
    ]
    assert evaluate(spark, whole_date, DATE_STRINGS) == expected


def test_leading_date_ignores_leading_spaces_and_trailing_text(spark):
    expected = [
        reference_date(re.match(r" *(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII))
        for text in DATE_STRINGS
    ]
    assert evaluate(spark, leading_date, DATE_STRINGS) == expected


@pytest.mark.parametrize(
    "as_of",
    [datetime(2026, 3, 2, 11), datetime(2026, 3, 9), datetime(2026, 3, 8, 2, 30)],
)
def test_timestamp_age_counts_whole_elapsed_days(spark, as_of):
    offsets = [
        timedelta(days, microseconds=micros)
        for days in (-46, -1, 0, 1)
        for micros in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        [(as_of + offset,) for offset in offsets], "issued timestamp_ntz"
    )
    ages = (
        df.select(DateField.of(df, "issued").age_days(as_of))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert ages == [(-offset).days for offset in offsets]


@pytest.mark.parametrize("data_type", ["string", "date", "timestamp_ntz", "timestamp"])
def test_year_filter_supports_every_date_type(spark, data_type):
    days = [
        "2023-06-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
        " 2025-12-31 23:59:59",
        "2026-01-01",
    ]
    df = spark.createDataFrame([(day,) for day in days], "day string").select(
        F.col("day").cast(data_type)
    )
    assert df.filter(DateField.of(df, "day").in_years([2025, 2023])).count() == 3


def test_seconds_between_ignores_dst_transitions(spark):
    dst_interval = (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30))
    df = spark.createDataFrame(
        [dst_interval], "earlier timestamp_ntz, later timestamp_ntz"
    )
    assert df.select(seconds_between("earlier", "later")).first()[0] == 7200


def test_period_start_requires_mm_yyyy_format(spark):
    periods = ["03-2025", "3-2025", "13-2025", "03-2025\n", "03/2025", "01-0000", None]
    assert evaluate(spark, period_start, periods) == [date(2025, 3, 1), *6 * [None]]


def test_matching_ignores_case_and_accents_but_not_spaces(spark):
    spellings = {
        "pendiénte": True,
        "PÉNDIENTE": True,
        "PENDIENTE ": False,
        " PENDIENTE": False,
        None: None,
    }
    assert evaluate(
        spark, lambda text: matches_any(text, ["PENDIENTE"]), spellings
    ) == list(spellings.values())


def test_fold_matches_unicode_nfd_normalization(spark):
    texts = [
        " Núñez ",
        "Núñez",
        "güero\t",
        "Nguyễn",
        "Ångström",
        "çà",
        "Ελένη",
        "Ø",
        "📎 sí",
        "",
    ]
    decomposed = (unicodedata.normalize("NFD", text.upper()) for text in texts)
    expected = [
        "".join(char for char in text if not unicodedata.combining(char)).strip(" ")
        for text in decomposed
    ]
    assert evaluate(spark, fold, texts) == expected


def test_null_name_part_uses_placeholder_or_returns_null(spark):
    df = spark.createDataFrame([("Gil", None)], "surname string, first_name string")
    assert tuple(
        df.select(format_client_name("None"), format_client_name()).first()
    ) == ("Gil, None", None)


def test_age_bucket_bounds_are_inclusive(spark):
    buckets = evaluate(
        spark,
        lambda age: assign_age_bucket(age, (45, 90)),
        [-1, 0, 45, 46, 90, 91, None],
        "int",
    )
    assert buckets == ["future", "0-45", "0-45", "46-90", "46-90", "over_90", None]


def test_calendar_handles_year_boundaries_and_leap_days():
    assert calendar.month_start(date(2026, 3, 2), -8) == date(2025, 7, 1)
    assert calendar.month_end(date(2023, 12, 31), 2) == date(2024, 2, 29)
    assert calendar.list_month_ends(date(2025, 12, 31), date(2026, 2, 27)) == [
        date(2025, 12, 31),
        date(2026, 1, 31),
    ]
    assert calendar.list_mondays(date(2026, 2, 22), date(2026, 3, 2)) == [
        date(2026, 2, 23),
        date(2026, 3, 2),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"years": ()},
        {"overdue_days": -1},
        {"as_of": datetime(2026, 3, 2, tzinfo=timezone.utc)},
    ],
)
def test_settings_reject_invalid_values(mistake):
    with pytest.raises(ValueError):
        STANDARD.but(**mistake)
