"""Split CSV lines into fields and infer field types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# From narrowest to widest: a column takes the widest type among its fields.
FIELD_TYPES = ("empty", "bigint", "double", "string")

_QUOTED_FIELD = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=",)'
_PLAIN_FIELD = r'(?<!")[^,]*+'
_FIELD_AND_COMMA = f'"?({_QUOTED_FIELD}|{_PLAIN_FIELD})"?,'
_INTEGER = r"^[+-]?[0-9]+\z"
_FLOAT = (
    r"^(?:[+-]?(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Quoted fields may contain commas, and a doubled quote is an escaped quote.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    unescaped = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def infer_type_index(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that can represent the field."""
    text = F.trim(field)
    return (
        F.when(field.isNull(), 0)
        .when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_FLOAT), 2)
        .otherwise(3)
    )
