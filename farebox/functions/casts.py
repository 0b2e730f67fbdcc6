"""Checked casts used by cleaning.

A value that does not fit its clean type stops the job with an error naming
the column and the value, rather than being silently truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UINT32_MAX = 4294967295
UINT8_MAX = 255


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """True when a value is null, or NaN for float columns."""
    if _is_float(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _whole_in_range(col: Column, dtype: T.DataType, upper: int) -> Column:
    in_range = (col >= F.lit(0)) & (col <= F.lit(upper))
    if _is_fractional(dtype):
        return in_range & (col == F.floor(col))
    return in_range


def whole_in_range(col: Column, dtype: T.DataType, upper: int) -> Column:
    """True when a present value is a whole number in 0..upper; null for a missing one (null or NaN)."""
    if _is_float(dtype):
        return F.when(~F.isnan(col), _whole_in_range(col, dtype, upper))
    if isinstance(dtype, T.StringType):
        num = F.try_cast(col, "double")
        return F.coalesce(_whole_in_range(num, T.DoubleType(), upper) & ~F.isnan(num), F.lit(False))
    return _whole_in_range(col, dtype, upper)


def _checked(col: Column, dtype: T.DataType, name: str, upper: int, target: str) -> Column:
    fail = F.raise_error(
        F.concat(F.lit(f"{name}: value out of range 0..{upper} or not whole: "), col.cast("string"))
    )
    missing = is_missing(col, dtype)
    return (
        F.when(missing, F.lit(None).cast(target))
        .when(whole_in_range(col, dtype, upper), col.cast(target))
        .otherwise(fail.cast(target))
    )


def checked_unsigned_id(col: Column, dtype: T.DataType, name: str) -> Column:
    """Cast an id column to bigint, failing outside 0..4294967295 or on fractions."""
    return _checked(col, dtype, name, UINT32_MAX, "bigint")


def checked_small_code(col: Column, dtype: T.DataType, name: str) -> Column:
    """Cast a code column to smallint, failing outside 0..255 or on fractions."""
    return _checked(col, dtype, name, UINT8_MAX, "smallint")


def float_measure(col: Column, dtype: T.DataType) -> Column:
    """Narrow a measure to float; NaN becomes null so sums skip it."""
    if _is_float(dtype):
        return F.when(~F.isnan(col), col.cast("float"))
    return col.cast("float")
