"""Clean raw columns: nullify placeholders, infer and cast types, and impute missing values.

Each statistic is computed for all columns in one pass, so wider tables need no extra scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from staylens.functions.arithmetic import exact_mean, to_scaled_integer
from staylens.functions.cells import (
    cast_to_double,
    is_string_field,
    looks_numeric,
    null_if_placeholder,
    quoted,
)
from staylens.functions.literals import small_table
from staylens.schema import PLACEHOLDERS, FeatureSpec, InputError, require_columns
from staylens.session import run_concurrently

FillValues = Mapping[str, float | str]


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``id_cols``, ``feature`` (column name) and ``cell`` (value)."""
    return df.unpivot(
        [*map(quoted, id_cols)], [*map(quoted, columns)], "feature", "cell"
    )


def nullify_placeholders(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace values that exactly match one of ``tokens`` with null, in string columns only."""
    string_cols = [name for name in columns if is_string_field(df.schema[name])]
    return df.withColumns(
        {name: null_if_placeholder(name, tokens) for name in string_cols}
    )


def nullify_nans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in floating-point columns. Strings such as ``Nan`` are unchanged."""
    float_cols = {
        name: quoted(name) for name in columns if _is_floating(df.schema[name])
    }
    return df.withColumns(
        {
            name: F.expr(f"if(isnan({col}), NULL, {col})")
            for name, col in float_cols.items()
        }
    )


def _input_value(field: StructField, spec: FeatureSpec) -> Column:
    col = F.col(quoted(field.name))
    if field.name in spec.categories:
        return (
            null_if_placeholder(field.name, spec.placeholders)
            if is_string_field(field)
            else col.cast("string")
        )
    # Most placeholders cast to null anyway, but numeric ones such as -999 need an explicit check.
    numeric_placeholders = [
        token for token in spec.placeholders if any(map(str.isdigit, token))
    ]
    if is_string_field(field) and numeric_placeholders:
        return F.when(~col.isin(numeric_placeholders), cast_to_double(field))
    return cast_to_double(field)


def input_values(df: DataFrame, spec: FeatureSpec) -> dict[str, Column]:
    """Return each model input as a string or double column, null if missing or unparseable."""
    require_columns(df, spec.inputs)
    return {name: _input_value(df.schema[name], spec) for name in spec.inputs}


def parse_inputs(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the input columns with their :func:`input_values`; other columns are unchanged."""
    return df.withColumns(input_values(df, spec))


def filter_valid_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the rows in which every input parses to a non-null value."""
    return df.filter(reduce(and_, map(F.isnotnull, input_values(df, spec).values())))


def profile_text(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    tokens: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Count missing, present and numeric-looking values per string column; add ``is_numeric``."""
    return (
        nullify_placeholders(cells(df, columns, group_cols), ["cell"], tokens)
        .groupBy(*group_cols, "feature")
        .agg(
            F.count_if(F.isnull("cell")).alias("n_missing"),
            F.count("cell").alias("n_present"),
            F.count_if(looks_numeric("cell")).alias("n_numeric"),
        )
        .withColumn("is_numeric", F.expr("n_numeric = n_present"))
    )


def find_categorical_columns(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = PLACEHOLDERS
) -> tuple[str, ...]:
    """Return the string columns with at least one non-missing value that does not look numeric."""
    string_cols = [name for name in columns if is_string_field(df.schema[name])]
    if not string_cols:
        return ()
    profile = profile_text(df, string_cols, tokens=tokens)
    non_numeric = profile.filter("NOT is_numeric").select("feature").collect()
    return tuple(name for name in string_cols if (name,) in non_numeric)


def infer_feature_types(df: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """Infer which inputs are categorical from the data, unless ``spec`` already declares them."""
    require_columns(df, spec.inputs)
    if spec.categories is not None:
        return spec
    return replace(
        spec, categories=find_categorical_columns(df, spec.inputs, spec.placeholders)
    )


def learn_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact mean to two decimals, or ``None`` if it has no numeric values.

    Spark sums scaled integers grouped by ``unit``. A column has at most a few thousand units.
    """
    sums = {name: [] for name in columns}
    if columns:
        values = df.select(
            *(cast_to_double(df.schema[name]).alias(name) for name in columns)
        )
        scaled_df = cells(values, columns).select("feature", *to_scaled_integer("cell"))
        totals = scaled_df.groupBy("feature", "unit").agg(
            F.sum("multiple"), F.count("multiple")
        )
        for name, *total in totals.collect():
            sums[name].append(total)
    return {name: exact_mean(sums[name]) for name in columns}


def compute_means_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`learn_means` as a DataFrame of ``feature`` and ``fill_number``."""
    means = learn_means(df, columns).items()
    return small_table(df.sparkSession, means, "feature string, fill_number double")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the mode, breaking ties by the smallest value."""
    return F.expr(f"min_by({value_col}, struct(-{count_col}, {value_col}))")


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mode (``fill_text``) of each string column that is not entirely null."""
    if not columns:
        return small_table(
            df.sparkSession, [], "feature string, fill_text string, n_rows bigint"
        )
    counts = (
        cells(df, columns).filter("cell IS NOT NULL").groupBy("feature", "cell").count()
    )
    return counts.groupBy("feature").agg(
        most_frequent("cell", "count").alias("fill_text"),
        F.max("count").alias("n_rows"),
    )


def learn_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    return dict(modes(df, columns).drop("n_rows").collect())


def require_fill_values(
    fill_values: Mapping[str, float | str | None], columns: Sequence[str]
) -> FillValues:
    """Return the fill values in column order. Raise ``InputError`` if any column has none."""
    missing_cols = [name for name in columns if fill_values.get(name) is None]
    if missing_cols:
        raise InputError(f"no usable value to learn from in: {', '.join(missing_cols)}")
    return {name: fill_values[name] for name in columns}


def learn_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute fill values: the mode for string columns and the rounded mean for all others."""
    string_cols = [name for name in columns if is_string_field(df.schema[name])]
    numeric_cols = [name for name in columns if name not in string_cols]
    column_means, column_modes = run_concurrently(
        df.sparkSession,
        [lambda: learn_means(df, numeric_cols), lambda: learn_modes(df, string_cols)],
    )
    return require_fill_values(column_means | column_modes, columns)


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute nulls and NaNs with each column's fill value. Numeric columns become doubles."""
    return nullify_nans(df, list(fill_values)).withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )
