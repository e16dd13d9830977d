"""Parse numbers and accounting-style amounts as exact decimals. Invalid input returns null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column
from tidymill.functions.text import matches_pattern

UNSIGNED_NUMBER_PATTERN = r"[0-9]{1,12}+(?:\.[0-9]{1,6}+)?+"

NUMBER_TYPE = "decimal(18,6)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Distinct ratios of 28-digit totals differ within the first 56 decimal places (seven groups of eight digits).
_RATIO_DIGIT_GROUPS = 7
_DIGIT_GROUP_BASE = 10**8


def is_number(text: ColumnOrName) -> Column:
    """Check whether text is a plain number such as ``-12.5``. ``1,200`` and ``1e3`` are rejected."""
    return matches_pattern(text, f"-?{UNSIGNED_NUMBER_PATTERN}")


def number(text: ColumnOrName) -> Column:
    """Parse a plain number as an exact decimal."""
    return F.when(is_number(text), as_column(text).try_cast(NUMBER_TYPE))


def money(text: ColumnOrName, signed: bool = True, float32: bool = False) -> Column:
    """Parse an amount such as ``$1,234.50``, ``$(12.00)``, ``-$3`` or ``$-``, rounding half up to cents.

    A lone dash is zero. If ``signed``, both ``(N)`` and ``-N`` are negative. Otherwise the result is
    never negative: ``(N)`` parses as N and ``-N`` as zero.
    ``float32`` reproduces results from systems that store amounts in single precision.
    """

    def to_amount(digits: Column) -> Column:
        return (_round_to_float32(digits) if float32 else digits).try_cast(AMOUNT_TYPE)

    cleaned = F.replace(F.replace(as_column(text), F.lit("$")), F.lit(","))
    number_pattern, zero_pattern = (
        (f"-?{UNSIGNED_NUMBER_PATTERN}", "-")
        if signed
        else (UNSIGNED_NUMBER_PATTERN, f"-(?:{UNSIGNED_NUMBER_PATTERN})?")
    )
    return (
        F.when(matches_pattern(cleaned, number_pattern), to_amount(cleaned))
        .when(
            matches_pattern(cleaned, rf"\({UNSIGNED_NUMBER_PATTERN}\)"),
            to_amount(F.translate(cleaned, "()", "-" if signed else "")),
        )
        .when(matches_pattern(cleaned, zero_pattern), F.lit(0).cast(AMOUNT_TYPE))
    )


def _round_to_float32(value: Column) -> Column:
    return value.try_cast("float").cast("double")


def total(amount: ColumnOrName) -> Column:
    """Sum amounts or subtotals exactly and cast the result to the shared ``TOTAL_TYPE``."""
    return F.sum(as_column(amount)).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Return :func:`total`, or zero if there are no non-null values."""
    return F.coalesce(total(amount), F.lit(0).cast(TOTAL_TYPE))


def two_decimals(value: ColumnOrName, float32: bool = False) -> Column:
    """Format a value like ``1234.50``: no thousands separators, ties rounded away from zero, and never ``-0.00``."""
    value = as_column(value)
    return (
        (_round_to_float32(value) if float32 else value)
        .cast("decimal(38,2)")
        .cast("string")
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two totals as an array sort key that preserves exact ordering and ties.

    Double and Spark decimal division both round, which can create or break ties in a ranking, so this
    uses long division. The first element is the quotient truncated to eight decimal places and is safe
    to round for display; each subsequent element holds the next eight digits. When :func:`safe_divide`
    would return null, all elements are null and the array sorts lowest.
    """
    dividend = as_column(numerator).cast(TOTAL_TYPE) * _DIGIT_GROUP_BASE
    divisor = F.nullifzero(as_column(denominator).cast(TOTAL_TYPE))
    digit_groups = [
        ((dividend - dividend % divisor) / divisor).cast("decimal(28,0)")
        * (1 / Decimal(_DIGIT_GROUP_BASE))
    ]
    while len(digit_groups) < _RATIO_DIGIT_GROUPS:
        dividend = dividend % divisor * _DIGIT_GROUP_BASE
        digit_groups.append(F.call_function("div", dividend, divisor))
    return F.array(*digit_groups)


def format_ratio(quotient: Column, float32: bool = False) -> Column:
    """Format an :func:`exact_ratio` result or a single-element numeric array with :func:`two_decimals`."""
    if not float32:
        return two_decimals(quotient[0])
    residual = (
        F.coalesce(F.get(quotient, 1), F.lit(0)).cast("double") / _DIGIT_GROUP_BASE**2
    )
    return two_decimals(quotient[0].cast("double") + residual, float32)
