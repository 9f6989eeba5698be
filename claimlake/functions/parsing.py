"""Parse feed strings into typed values. Invalid input yields null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier

_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for nearly all numbers: matches are always finite, so they are cast only once.
_PLAIN_NUMBER_PATTERN = r"^[0-9]{1,18}+(?:\.[0-9]*+)?+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]{1,18}+ *+\z"


def strict_date(name: str) -> Column:
    """Parse a ``yyyyMMdd`` string of exactly eight digits as a date."""
    text = identifier(name)
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    # The cast validates the digits and the calendar date, but accepts a non-digit first or last
    # character and the year 0. Checking for those directly costs half as much as a regex.
    ends_in_digit = f"substr({text}, 8) BETWEEN '0' AND '9'"
    passes_precheck = (
        f"octet_length({text}) = 8 AND {text} >= '0001' AND {ends_in_digit}"
    )
    return F.expr(f"CASE WHEN {passes_precheck} THEN try_cast({iso_date} AS DATE) END")


def number(name: str) -> Column:
    """Parse a decimal string as a finite double. Allows a sign, exponent and surrounding spaces."""
    text = identifier(name)
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {value}
            WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"""
    )


def whole_number(name: str) -> Column:
    """Parse a decimal string and truncate toward zero, returning null on 32-bit overflow."""
    return number(name).try_cast("int")


def is_integer(name: str) -> Column:
    """Check if the string is an integer of at most 18 digits, which always fits in 64 bits."""
    return F.expr(f"{identifier(name)} RLIKE r'{_INTEGER_PATTERN}'")


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({identifier(name)})"
    return F.expr(
        f"date_from_unix_date(({micros} - pmod({micros}, 86400000000)) DIV 86400000000)"
    )
