"""Key-range predicates for data skipping on sorted tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

# Keys are bucketed by their high bits, using the smallest shift that yields at most _MAX_CELLS buckets.
_BIT_SHIFTS = (12, 22, 32, 42, 52)
_MAX_CELLS = 4096


def find_covering_ranges(
    rows: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges covering every non-null integer ``key``, split at the widest gaps."""
    keys = rows.select(key).dropna()
    for shift in _BIT_SHIFTS:
        bucket_bounds = keys.groupBy(F.shiftright(key, shift)).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        buckets = bucket_bounds.orderBy("low").take(_MAX_CELLS + 1)
        if len(buckets) <= _MAX_CELLS:
            break
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    split_points = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(buckets)]
    return [
        (buckets[start].low, buckets[stop - 1].high)
        for start, stop in zip(split_points, split_points[1:])
        if buckets
    ]


def near_keys_of(rows: DataFrame, key: str) -> Column:
    """Build a range predicate that matches a superset of the keys in ``rows`` and lets Parquet skip files and pages."""
    return F.expr(
        _build_or_predicate(
            [
                f"{key} BETWEEN {low}L AND {high}L"
                for low, high in find_covering_ranges(rows, key)
            ]
        )
    )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])}) OR ({_build_or_predicate(conditions[middle:])})"
