"""Column expressions for durations, unit conversions and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, fill_null, to_column

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
MEGABYTE = 1024**2
GIGABYTE = 1024**3


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start``, or 0 if either is null or the difference is negative."""
    return F.greatest(F.try_subtract(end, start), F.lit(0))


def safe_int_count(number: ColumnOrName) -> Column:
    """Cast a count to int, returning 0 if it is null or overflows."""
    return fill_null(to_column(number).try_cast("int"), 0)


def round_down(number: ColumnOrName, step: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    number = to_column(number)
    return number - F.pmod(number, F.lit(step))


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", round_down(number, divisor), F.lit(divisor))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if either input is null or the denominator is zero."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two integers to two decimals (ties away from zero), or null if undefined.

    Scale before dividing to avoid floating-point error: as doubles, 100500 / 1000 is exactly 100.5,
    whereas 1005 / 1000 is just below 1.005 and would round down.
    """
    return F.round(F.try_divide(to_column(numerator) * 100.0, denominator)) / 100


def convert_units(amount: ColumnOrName, unit: int) -> Column:
    """Convert ``amount`` to a larger ``unit`` (e.g. ms to minutes), rounded to two decimals."""
    return rounded_ratio(amount, F.lit(unit))


def exceeds_fraction(
    part: ColumnOrName, total: ColumnOrName, threshold: float
) -> Column:
    """Check whether ``part / total`` is strictly greater than ``threshold``."""
    return safe_ratio(part, total) > threshold


def parse_size_mb(size_setting: ColumnOrName, default_unit: str = "m") -> Column:
    """Parse a size like ``4g`` or ``512mb`` to MB, or null. Unitless sizes use ``default_unit``."""
    lowered = F.lower(size_setting)
    pattern = r"^([0-9]+)(b|[kmgt]b?|)\z"
    number, unit = (F.regexp_extract(lowered, pattern, group) for group in (1, 2))
    unit_prefix = F.left(F.concat(unit, F.lit(default_unit)), F.lit(1))
    return number.try_cast("double") * F.pow(
        1024.0, F.position(unit_prefix, F.lit("bkmgt")) - 3
    )
