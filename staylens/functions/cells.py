"""Parse raw values as missing values, numbers or labels.

A string value is *missing* if it is null or a placeholder, and *present* otherwise. It is a
*number* if it is a plain decimal, optionally padded, whose integer part fits in 32 bits. ``1e3``,
``NaN`` and ``12,400.50`` are not numbers, and in a numeric column they are *unreadable*.

The functions take column names and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from staylens.schema import PLACEHOLDERS, InputError

_PLACEHOLDER_LIST = ", ".join(f"'{token}'" for token in PLACEHOLDERS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def _bounded_int_pattern(limit: int) -> str:
    """Build a regex for integers up to ``limit``: fewer digits, smaller at some digit, or equal."""
    digits = str(limit)
    smaller = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}+|{'|'.join(smaller)}|{digits})"


def _pad_pattern(pattern: str) -> str:
    return rf"[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+"


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'^(?:{pattern})\z'"


# The range check is part of the regex. A separate check per value would triple the generated code,
# and the JVM JIT-compiles long methods late or never.
_INTEGER_PART = f"[+-]?{_bounded_int_pattern(2**31 - 1)}|-0*{2**31}"
_DECIMAL = f"(?:{_INTEGER_PART})(?:[.][0-9]*+)?|[+-]?[.][0-9]++"
_NUMBER = _pad_pattern(_DECIMAL)
_NUMBER_OR_POINT = _pad_pattern(f"{_DECIMAL}|[+-]?[.]")
_NUMBER_OR_PLACEHOLDER = "|".join([_NUMBER, *map(re.escape, PLACEHOLDERS)])


def is_placeholder(name: str) -> Column:
    return F.expr(f"{quoted(name)} IN ({_PLACEHOLDER_LIST})")


def null_if_placeholder(
    name: str, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace missing-value placeholders with null."""
    value = F.col(quoted(name))
    return F.when(~value.isin(*placeholders), value)


def number(name: str) -> Column:
    """Parse the value as a double, returning null if it is not a number."""
    return F.expr(
        f"if({_full_match_sql(name, _NUMBER)}, try_cast({quoted(name)} AS DOUBLE), NULL)"
    )


def looks_numeric(name: str) -> Column:
    """Check whether the value is allowed in a numeric column: a number or a bare decimal point."""
    return F.expr(_full_match_sql(name, _NUMBER_OR_POINT))


def is_unreadable(name: str) -> Column:
    """Check whether the value is present but not a number. Never returns null."""
    return F.expr(f"({_full_match_sql(name, _NUMBER_OR_PLACEHOLDER)}) IS FALSE")


def label(name: str) -> Column:
    """Parse the exact strings "0" and "1" as integers, returning null for anything else."""
    return F.expr(f"CASE {quoted(name)} WHEN '0' THEN 0 WHEN '1' THEN 1 END")


def is_invalid_label(name: str) -> Column:
    """Check whether the value is present but not a valid label. Never returns null."""
    return F.expr(f"({quoted(name)} IN ('0', '1', {_PLACEHOLDER_LIST})) IS FALSE")


def is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def cast_to_double(field: StructField) -> Column:
    """Cast a string, numeric or boolean column to double. NaN and non-numbers become null."""
    if is_string_field(field):
        return number(field.name)
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.expr(f"nanvl(CAST({quoted(field.name)} AS DOUBLE), NULL)")
    raise InputError(
        f"{field.name} has the unusable type {field.dataType.simpleString()}"
    )


def field_label(field: StructField) -> Column:
    """Convert a string, numeric or boolean column to a 0/1 label. Other values become null."""
    if is_string_field(field):
        return label(field.name)
    value = cast_to_double(field)
    return F.when(value == 0, 0).when(value == 1, 1)
