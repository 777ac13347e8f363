"""Division, rounding and statistics helpers that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "decimal(32,6)"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a finite number."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def nan_to_null(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def percentage(part: Column, total: Column) -> Column:
    return safe_divide(part * 100, total)


def safe_integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient truncated to an integer, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def rounded_ratio(dividend: Column, count: Column, digits: int = 2) -> Column:
    """Round ``dividend / count`` half away from zero to ``digits`` decimal places. Return null if ``count`` is zero.

    Uses a single integer division, because rounding an already computed quotient would cause
    double rounding and could be off by a cent near a tie.
    """
    scale_factor = 10**digits
    decimal_dividend = dividend.try_cast(_WIDE_DECIMAL)
    adjusted_dividend = decimal_dividend * (2 * scale_factor) + F.when(
        decimal_dividend < 0, -count
    ).otherwise(count)
    return (
        F.try_divide(
            adjusted_dividend - F.try_mod(adjusted_dividend, count * 2), count * 2
        ).cast("double")
        / scale_factor
    )


def rounded_mean(value: Column | str, digits: int = 2) -> Column:
    """Compute the group mean of the non-null values, rounded with ``rounded_ratio``."""
    return rounded_ratio(F.sum(value), F.count(value), digits)


def money_mean(amount: Column | str) -> Column:
    """Compute the unrounded group mean of amounts with cent precision.

    Equal means produce identical doubles, so they tie in rankings.
    """
    return safe_divide(F.sum(amount) * 100, F.count(amount) * 100)


def money_total(amount: Column | str) -> Column:
    """Compute the exact group sum, treating null amounts as 0."""
    return F.coalesce(F.sum(amount), F.lit(0))


def varies(column: str) -> Column:
    """Check whether a column has more than one distinct value in the group.

    Variance is unreliable for this check because floating-point error means it is rarely exactly 0.
    """
    return F.min(column) < F.max(column)


def correlation(y: str, x: str) -> Column:
    """Compute the group's Pearson correlation of two non-null columns. Return null if either is constant."""
    return F.when(
        varies(x) & varies(y),
        F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x)),
    )
