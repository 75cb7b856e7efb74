"""Aggregation, ratio and labelling expressions shared by all reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def as_column(col_or_name: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of the amounts that satisfy ``where``. Nulls are ignored and an empty sum is 0."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def get_age_bucket_labels(upper_bounds: Sequence[int]) -> list[str]:
    """Return the age bucket labels for ``upper_bounds``: ``(45, 90)`` gives 0-45, 46-90 and over_90."""
    lower_bounds = [0, *(upper + 1 for upper in upper_bounds)]
    return [
        *(f"{lower}-{upper}" for lower, upper in zip(lower_bounds, upper_bounds)),
        f"over_{upper_bounds[-1]}",
    ]


def assign_age_bucket(age_days: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the bucket label for an age, or ``future`` if the age is negative."""
    *bounded_labels, overflow_label = get_age_bucket_labels(upper_bounds)
    conditions = {
        label: age_days <= upper for label, upper in zip(bounded_labels, upper_bounds)
    }
    return first_matching_label(
        {"future": age_days < 0, **conditions, overflow_label: age_days.isNotNull()}
    )
