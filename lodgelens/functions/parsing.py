"""Parsers for the raw string columns in listing and calendar exports.

Unparseable input returns null, regardless of ANSI mode. Regex validation is needed because Spark's casts are
too permissive: they accept `nan`, `12d` and `0x1p3` as numbers, and `2024` and `2024-01-05 junk` as dates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL_PATTERN = rf"^{_WHITESPACE_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_WHITESPACE_PATTERN}\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_PADDED_DAY_SUFFIXES = [f"-{day:02}" for day in range(1, 32)]

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_ELEMENT_PATTERN = rf'(?:"(?:[^"\\]++|\\.)*+"|null){_JSON_WHITESPACE_PATTERN}'
_JSON_STRING_ARRAY_PATTERN = rf"^{_JSON_WHITESPACE_PATTERN}\[{_JSON_WHITESPACE_PATTERN}(?:{_JSON_ELEMENT_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}{_JSON_ELEMENT_PATTERN})*+)?\]{_JSON_WHITESPACE_PATTERN}\z"

_INT_MAX = 2**31 - 1


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding Unicode whitespace."""
    # A failed cast throws internally, which is expensive, so null out non-matching strings first.
    number = F.nullif(F.regexp_extract(text, _DECIMAL_PATTERN, 1), F.lit("")).try_cast(
        "double"
    )
    # Modulo infinity preserves finite values and turns overflow into NaN, without re-evaluating the regex.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_price(text: Column) -> Column:
    """Parse an amount such as `$1,200.00`. Any other currency symbol yields null."""
    return parse_decimal(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def parse_percent(text: Column) -> Column:
    """Parse `95%` or `95` as 0.95, without clamping."""
    return parse_decimal(F.replace(text, F.lit("%"))) / 100


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse `12` or `12.0` as an integer. Avoids casting through double, so 64-bit ids keep full precision."""
    without_zero_fraction = F.regexp_replace(text, r"\.0*\s*\z", "")
    return F.coalesce(
        text.try_cast(integer_type), without_zero_fraction.try_cast(integer_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict year-month-day format; zero padding is optional."""
    # Fast path: nearly all dates are zero-padded, so these cheap checks and the cast validate them without the regex.
    is_padded = (
        (text >= "1")
        & (F.instr(text, "-") == 5)
        & F.substring(text, 8, 4).isin(_PADDED_DAY_SUFFIXES)
    )
    return F.when(is_padded | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_availability(text: Column) -> Column:
    """Return 1 for exactly `t` and 0 for everything else, including null."""
    return text.eqNullSafe("t").cast("tinyint")


def occupied_flag(available: Column) -> Column:
    """Return 1 for an unavailable night. Calendar data does not distinguish guest bookings from host blocks."""
    return available.eqNullSafe(0).cast("int")


def parse_name_list(text: Column) -> Column:
    """Parse a strict JSON array of strings, removing nulls and duplicates."""
    names = F.from_json(
        F.when(text.rlike(_JSON_STRING_ARRAY_PATTERN), text), "array<string>"
    )
    return F.array_distinct(F.array_compact(names))


def truncate_to_int(number: Column) -> Column:
    """Truncate a number to an integer, clamping out-of-range values to +/-`_INT_MAX`."""
    return F.coalesce(number.try_cast("int"), F.signum(number).cast("int") * _INT_MAX)


def required(value: Column, message: str) -> Column:
    """Return `value` unchanged, failing the job with `message` on the first null."""
    return F.coalesce(value, F.raise_error(message))


def pushdown_barrier(column: str) -> Column:
    """Return an identity expression for use in `withColumn` that blocks predicate pushdown.

    Without it, Catalyst inlines the column's parsing expression into every predicate that references it.
    """
    return F.explode(F.array(column))
