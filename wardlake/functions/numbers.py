"""Lenient number parsing, plus means and ratios that round without floating-point error."""

from wardlake.functions.sql import matches

PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]+)?"


def is_finite(value: str) -> str:
    """Check whether ``value`` is neither NaN nor infinite. Null input yields null."""
    return f"(abs({value}) < double('Infinity'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def text_to_double(text: str) -> str:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept ``98.6F`` and hex floats."""
    is_number = matches(text, rf"\s*(?:{DECIMAL}|(?i:nan|[+-]?inf(?:inity)?))\s*")
    return f"IF({is_number}, try_cast({text} AS DOUBLE), NULL)"


def text_to_integer(text: str, dtype: str) -> str:
    """Parse the integer part of a decimal string. Exponents, overflow and invalid input yield null."""
    is_decimal = matches(text, rf"\s*{PLAIN_DECIMAL}\s*")
    integer_part = rf"regexp_replace({text}, r'\A\s*([+-]?)([0-9]*)[\s\S]*', r'$1\0$2')"
    return f"IF({is_decimal}, try_cast({integer_part} AS {dtype}), NULL)"


def rounded_mean(value: str, scale: int) -> str:
    """Average the finite values as decimals and round half up, independently of partitioning.

    Values are summed exactly to 18 decimal places, then integer-divided into half-units of the last digit
    to avoid double rounding. Only outliers of magnitude 1e10 or more, which overflow the decimal type,
    are summed as doubles.
    """
    exact_sum = f"sum(try_cast({value} AS DECIMAL(28, 18)))"
    count = f"greatest(count({finite(value)}), 1)"
    half_units = f"({exact_sum} DIV ({count} * 0.{'0' * scale}5))"
    exact_mean = f"({half_units} - {half_units} DIV 2) / 1e{scale}"

    # Scaling by a power of two is lossless and prevents the sum from overflowing.
    outlier_sum = f"sum(IF(abs({value}) < 1e10, NULL, {finite(value)}) / {2**64}D)"
    approx_mean = f"round({outlier_sum} / {count} * {2**64}D + coalesce(double({exact_sum}), 0) / {count}, {scale})"
    return f"coalesce({approx_mean}, {exact_mean})"


def rounded_ratio(count: str, total: str, scale: int) -> str:
    """Compute ``count / total``, rounded half up. Scaling before dividing keeps ties exact."""
    return f"round({count} * 1e{scale} / {total}) / 1e{scale}"
