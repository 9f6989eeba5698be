"""Sum monetary amounts using fixed-point arithmetic, with a floating-point fallback.

Amounts and totals are doubles. Typical amounts are a whole number of ten-thousandths and are
summed as integers, so their total is exact and independent of partitioning. Amounts that are too
large or too precise for this are summed separately as doubles, so none are dropped.

These functions take and return Spark SQL strings.
"""

from __future__ import annotations

_UNITS_PER_DOLLAR = "10000D"


def units(amount: str) -> str:
    """Convert an amount to integer ten-thousandths, or null if not exactly representable."""
    scaled_amount = (
        f"CAST(bigint(rint({amount} * {_UNITS_PER_DOLLAR})) AS DECIMAL(18, 0))"
    )
    return f"IF({_is_exact_in_units(amount)}, {scaled_amount}, NULL)"


def rest(amount: str) -> str:
    """Return the full amount if ``units`` cannot represent it, otherwise 0."""
    return f"IF({_is_exact_in_units(amount)}, 0D, {amount})"


def combine_partial_sums(units_sum: str, rest_sum: str) -> str:
    """Combine the partial sums of ``units`` and ``rest`` into a total."""
    return f"(coalesce(double({units_sum}) / {_UNITS_PER_DOLLAR}, 0D) + ({rest_sum}))"


def total(amount: str, over: str | None = None) -> str:
    """Sum the amounts in a group or the window ``over``, returning null if there are none."""
    over_clause = "" if over is None else f" OVER ({over})"
    return combine_partial_sums(
        f"sum({units(amount)}){over_clause}", f"sum({rest(amount)}){over_clause}"
    )


def total_or_zero(amount: str, over: str | None = None) -> str:
    """Sum like ``total``, but return 0 if there are no amounts."""
    return f"coalesce({total(amount, over)}, 0D)"


def sum_row_amounts(*amounts: str) -> str:
    """Sum the non-null amounts within a row, returning null if all are null."""
    partial_sums = (
        " + ".join(f"coalesce({part_fn(amount)}, 0)" for amount in amounts)
        for part_fn in (units, rest)
    )
    return f"IF(coalesce({', '.join(amounts)}) IS NULL, NULL, {combine_partial_sums(*partial_sums)})"


def _is_exact_in_units(amount: str) -> str:
    rounded = f"rint({amount} * {_UNITS_PER_DOLLAR}) / {_UNITS_PER_DOLLAR}"
    return f"(abs({amount}) < 1e13 AND {rounded} = {amount})"
