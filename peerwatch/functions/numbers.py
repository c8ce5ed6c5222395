"""Division, clamping and rounding that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quotient of exact inputs is within a few units in the last place (ULPs) of its true value.
# Scaling by this factor corrects exact ties that floating-point error left just below the midpoint.
_TIE_GUARD = 1 + 1e-15


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_double(value: Column | str) -> Column:
    """Cast to double, the output type for exact decimal sums."""
    return as_column(value).cast("double")


def zero_if_missing(value: Column | str) -> Column:
    """Cast to double, replacing null and NaN with 0."""
    zero = F.lit(0.0)
    return F.coalesce(F.nanvl(as_double(value), zero), zero)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_sum(value: Column | str) -> Column:
    """Sum as two-place decimals so row order cannot affect the result, then cast to double."""
    return as_double(total(as_column(value).cast("decimal(28,2)")))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 where the result is undefined."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_half_away(value: Column | str, places: int) -> Column:
    """Round half away from zero and return a double. Used for output metrics."""
    number = as_double(value)
    has_spare_precision = F.abs(number) < 10.0 ** (12 - places)
    return F.round(
        F.when(has_spare_precision, number * _TIE_GUARD).otherwise(number), places
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even by scaling, applying `rint` and unscaling. Used for scores."""
    scale = 10.0**places
    return F.rint(value * scale) / scale
