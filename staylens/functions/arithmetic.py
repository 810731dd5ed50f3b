"""Zero-safe division and deterministic means that do not depend on row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.cells import quoted

_MILLIONTH = 1e-6


def safe_ratio(dividend: str, divisor: str) -> Column:
    """Divide two columns, returning 0 where the divisor is 0, even if the dividend is null."""
    dividend_sql = quoted(dividend)
    divisor_sql = quoted(divisor)
    return F.expr(
        f"CASE WHEN {divisor_sql} = 0 THEN 0D ELSE {dividend_sql} / {divisor_sql} END"
    )


def _has_micro_precision(value: str) -> str:
    """Build a SQL predicate for doubles with at most six decimal places and magnitude below 4E9.

    These are treated as the decimal they were parsed from: 1.005, not 1.00499...
    """
    return f"rint({value} * 1E6) / 1E6 = {value} AND abs({value}) < 4E9"


def to_scaled_integer(name: str) -> list[Column]:
    """Express any double as an integer ``multiple`` of a ``unit`` (1e-6 or a power of two).

    Floating-point sums vary with partitioning, but integer multiples of the same unit sum exactly.
    """
    value = quoted(name)
    binary_unit = f"pow(2D, greatest(rint(log2(abs({value}))) - 54, -1074))"
    unit = f"if({_has_micro_precision(value)}, {_MILLIONTH}D, {binary_unit})"
    multiple = f"""CASE WHEN {_has_micro_precision(value)} THEN rint({value} * 1E6)
        ELSE nanvl({value} / {binary_unit}, sign({value})) END"""
    return [
        F.expr(f"{unit} AS unit"),
        F.expr(f"({multiple})::BIGINT::DECIMAL(27, 0) AS multiple"),
    ]


def exact_mean(
    sums: Iterable[tuple[float | None, Decimal | None, int]],
) -> float | None:
    """Compute the mean from per-unit totals and counts.

    The result is rounded to two decimal places, with ties away from zero.
    """
    sums = [(unit, int(total), count) for unit, total, count in sums if count]
    for unit, total, count in sums:
        if math.isinf(unit):
            return total * unit if abs(total) == count else math.nan
    if not sums:
        return None
    exact_units = {_MILLIONTH: Fraction(1, 10**6)}
    exact_sum = sum(
        exact_units.get(unit, Fraction(unit)) * total for unit, total, _ in sums
    )
    hundredths = math.floor(
        100 * abs(exact_sum) / sum(count for *_, count in sums) + Fraction(1, 2)
    )
    return (hundredths if exact_sum > 0 else -hundredths) / 100


def rounded_mean(name: str) -> Column:
    """Compute :func:`exact_mean` as a single aggregate expression, for stateful streaming.

    Intended for numbers parsed from strings, whose integer part fits in 32 bits. Intermediate sums
    keep 15 decimal places.
    """
    value = quoted(name)
    is_micro = _has_micro_precision(value)
    micros = f"if({is_micro}, CAST(CAST(rint({value} * 1E6) AS BIGINT) AS DECIMAL(18, 0)), NULL)"
    high_precision = f"if({is_micro}, NULL, CAST({value} AS DECIMAL(28, 15)))"
    micro_total = f"CAST(sum({micros}) * 0.000001 AS DECIMAL(38, 15))"
    total = f"coalesce({micro_total}, 0) + coalesce(sum({high_precision}), 0)"
    return F.expr(f"CAST(round(try_divide({total}, count({value})), 2) AS DOUBLE)")
