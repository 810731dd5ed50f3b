"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET temp_directory = ''")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _without_time_zones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        f.with_type(naive_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    actual = _without_time_zones(actual)
    expected = _without_time_zones(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row}, expected {expected_row}"


def assert_same_rows(actual, expected) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_same_tables(df.toArrow(), run_sql(sql, data_dir))


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_column(df, column) -> list:
    return [value for (value,) in df.select(column).collect()]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df) -> int:
    """Return the row count of the largest partition."""
    rows = df.selectExpr("spark_partition_id()", "*").collect()
    return max(Counter(row[0] for row in rows).values())
