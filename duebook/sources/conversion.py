"""Lossless casts of numeric columns to their declared types."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
)

_INTEGRAL_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


@dataclass(frozen=True)
class Conversion:
    """A checked numeric cast. ``value`` is null where the input is null or ``refused`` flags a lossy cast."""

    value: Column
    refused: Column

    @classmethod
    def of(
        cls, column: Column, source_type: DataType, target_type: DataType
    ) -> "Conversion":
        """Build a cast that rejects values that need rounding, overflow or aren't finite. Booleans cast to 1 and 0.

        A floating-point value is treated as the shortest decimal that round-trips to it.
        """
        candidates = [column.try_cast(target_type)]
        if isinstance(source_type, (FloatType, DoubleType)):
            scales = range(
                target_type.scale + 1 if isinstance(target_type, DecimalType) else 1
            )
            candidates = [
                column.try_cast(DecimalType(38, scale)).try_cast(target_type)
                for scale in scales
            ]
        value = F.coalesce(
            *(
                F.when(candidate.try_cast(source_type) == column, candidate)
                for candidate in candidates
            )
        )
        return cls(value, column.isNotNull() & value.isNull())


def is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a plain cast to ``target_type`` preserves every value of ``source_type``."""
    if not isinstance(target_type, NumericType) or isinstance(source_type, BooleanType):
        return True
    if isinstance(target_type, DecimalType):
        source_type = (
            DecimalType(_INTEGRAL_PRECISION[source_type])
            if source_type in _INTEGRAL_PRECISION
            else source_type
        )
        scale_fits = (
            isinstance(source_type, DecimalType)
            and source_type.scale <= target_type.scale
        )
        return (
            scale_fits
            and source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
    return (
        source_type in _INTEGRAL_PRECISION
        and _INTEGRAL_PRECISION[source_type] <= _INTEGRAL_PRECISION[target_type]
    )
