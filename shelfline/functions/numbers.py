"""Column expressions for parsing numbers from strings and dividing without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    rpad,
    signum,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from shelfline.functions.arrays import evaluate_once
from shelfline.functions.text import empty_to_null, strip

_WIDE_DECIMAL_TYPE = "decimal(38,0)"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]{1,3})?"
# Appending this many zeros makes any nonzero integer overflow a long.
_OVERFLOWING_ZEROS = 19


def parse_amount(text: Column | str) -> Column:
    """Parse a price or count from an exported string; null if it contains no number or overflows a long.

    Commas are ignored. Decimals are truncated ('1,234.9' is 1234, '3.000' is 3). For any other input, only the
    digits and minus signs are parsed ('3.000 ₫' is 3000).
    """
    is_digits_only = regexp_like(text, lit(r"^[0-9]+\z"))
    normalized = evaluate_once(replace(strip(text), lit(",")), _to_integer_string)
    return call_function("if", is_digits_only, text, normalized).try_cast("long")


def _to_integer_string(bare: Column) -> Column:
    sign, int_part, frac_part, exponent = (
        regexp_extract(bare, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = concat(int_part, frac_part)
    decimal_pos = length(int_part) + coalesce(
        empty_to_null(exponent).cast("double"), lit(0)
    )
    int_length = least(
        greatest(decimal_pos, lit(0)), length(digits) + _OVERFLOWING_ZEROS
    ).cast("int")
    truncated = concat(sign, lit("0"), rpad(digits, int_length, "0"))
    return when(bare.rlike(_DECIMAL_PATTERN), truncated).otherwise(
        empty_to_null(regexp_replace(bare, "[^0-9-]", ""))
    )


def parse_number_strict(text: Column, data_type: DataType) -> Column:
    """Parse a numeric literal as `data_type`; null if it is malformed or the type cannot represent it.

    Integral types accept '10', '10.0' and '1E1', but not '10.5'. Doubles may be NaN or infinite.
    """
    if not isinstance(data_type, IntegralType):
        is_number = text.rlike(
            rf"(?i)\A\s*(?:{_PLAIN_NUMBER_PATTERN}|nan|[+-]?inf(?:inity)?)\s*\z"
        )
        return when(is_number, text.try_cast(data_type))
    as_decimal = when(
        text.rlike(rf"(?i)\A\s*{_PLAIN_NUMBER_PATTERN}\s*\z"),
        text.try_cast("decimal(38,19)"),
    )
    return coalesce(
        text.try_cast(data_type),
        when(as_decimal == floor(as_decimal), as_decimal.try_cast(data_type)),
    )


def to_wide_decimal(number: Column) -> Column:
    """Cast an integer to a 38-digit decimal so that products and sums of 64-bit values stay exact."""
    return number.cast(_WIDE_DECIMAL_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio_half_even(dividend: Column, divisor: Column, scale: int = 0) -> Column:
    """Divide two integers exactly and round half-even to `scale` decimal places; null if the divisor is 0."""
    abs_divisor = nullif(F.abs(to_wide_decimal(divisor)), lit(0))
    denominator = abs_divisor * 2
    numerator = F.abs(to_wide_decimal(dividend)) * (2 * 10**scale) + abs_divisor
    is_odd_tie = pmod(numerator, denominator * 2) == denominator
    magnitude = _floor_divide(numerator, denominator) - is_odd_tie.cast("int")
    return magnitude / when(signum(dividend) == signum(divisor), 10**scale).otherwise(
        -(10**scale)
    )


def percent(part: Column, total: Column, scale: int) -> Column:
    """Return `part` as a percentage of `total`, rounded half-even to `scale` decimal places."""
    return ratio_half_even(to_wide_decimal(part) * 100, total, scale).cast("double")


def mean_half_even(number: Column, scale: int = 2) -> Column:
    """Aggregate function: return the exact mean of the non-null integers, rounded half-even."""
    return ratio_half_even(F.sum(to_wide_decimal(number)), F.count(number), scale).cast(
        "double"
    )


def ratio_half_up(dividend: Column, count: Column) -> Column:
    """Divide an integer by a count exactly and round to a long, with ties toward +infinity; null if the count is 0."""
    divisor = nullif(to_wide_decimal(count), lit(0))
    return _floor_divide(to_wide_decimal(dividend) * 2 + divisor, divisor * 2).try_cast(
        "long"
    )


def mean_half_up(number: Column) -> Column:
    """Aggregate function: return the exact mean of the non-null integers, rounded to a long.

    Ties round toward +infinity, so -2.5 becomes -2.
    """
    return ratio_half_up(F.sum(to_wide_decimal(number)), F.count(number))


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < float("inf")


def _floor_divide(dividend: Column, positive_divisor: Column) -> Column:
    return (dividend - pmod(dividend, positive_divisor)) / positive_divisor
