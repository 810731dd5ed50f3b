"""Reason codes: a row's features ranked by absolute contribution to its predicted probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal
from staylens.schema import InputError

# Compare contributions at this many decimal places so floating-point noise does not break ties.
REASON_DECIMALS = 12


def validate_reason_count(n_reasons: int, features: Sequence[str]) -> None:
    if not 0 <= n_reasons <= len(features):
        raise InputError(
            f"cannot give {n_reasons} reasons from {len(features)} features"
        )


def reason_columns(n_reasons: int) -> list[str]:
    """Return the column names for each reason's feature and signed contribution."""
    return [
        f"top_{i}_feat{suffix}"
        for i in range(1, n_reasons + 1)
        for suffix in ("", "_shap")
    ]


def with_reason_order(
    df: DataFrame, array_col: str, n_features: int, n_reasons: int, out_col: str
) -> DataFrame:
    """Add the indices of the largest absolute values in an array column, breaking ties by index.

    Magnitude and index are packed into one sort key, so generated code can sort primitive values.
    This is several times cheaper than sorting structs with a lambda.
    """
    sort_keys = ", ".join(
        f"coalesce({i} - {n_features} * rint(abs(get({array_col}, {i})) * 1E{REASON_DECIMALS}), {i})"
        for i in range(n_features)
    )
    indices = ", ".join(
        f"int(pmod(get({out_col}, {i}), {n_features}))" for i in range(n_reasons)
    )
    packed = df.withColumn(out_col, F.expr(f"sort_array(array({sort_keys}))"))
    return packed.withColumn(out_col, F.expr(f"array({indices})"))


def feature_names_array(features: Sequence[str]) -> Column:
    """Return the feature names as an array literal for index lookups."""
    return complex_literal(list(features), "array<string>")
