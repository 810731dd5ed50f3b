"""Tests for column expressions: parsing, ratios, exact means, random values and reason ranking."""

import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions import cells
from staylens.functions.arithmetic import rounded_mean, safe_ratio
from staylens.functions.draws import random_long, random_normal
from staylens.functions.literals import small_table
from staylens.functions.reasons import with_reason_order
from staylens.schema import InputError
from staylens.operators.cleaning import learn_means
from tests import brute_force
from tests.compare import collect_column, collect_rows

NUMERIC_CASES = {
    "600": 600.0,
    "42085.58": 42085.58,
    " 12 ": 12.0,
    "\t7\r\n": 7.0,
    "+3": 3.0,
    "-0.5": -0.5,
    ".5": 0.5,
    "5.": 5.0,
    "0000000000007": 7.0,
    "2147483647.9": 2147483647.9,
    "2147483647.99999999999": 2147483648.0,
    "-2147483648.9": -2147483648.9,
}
BARE_DECIMAL_POINTS = [".", " -. "]
NON_NUMERIC_STRINGS = [
    *(
        "1e5",
        "1.5e3",
        "2147483648",
        "+2147483648",
        "-2147483649",
        "99999999999",
        "NaN",
        "Infinity",
    ),
    *(
        "1.5d",
        "0x1p3",
        "-",
        "1,000",
        "1 2",
        "1.2.3",
        "true",
        "  ",
        "\N{NO-BREAK SPACE}1",
        "٣",
    ),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parses_and_validates_numeric_strings(table, any_mode):
    values = [*NUMERIC_CASES, *BARE_DECIMAL_POINTS, *NON_NUMERIC_STRINGS]
    parsed_df = table(zip(values), "c string").select(
        cells.number("c"), cells.looks_numeric("c"), cells.is_unreadable("c")
    )
    expected = [
        (
            NUMERIC_CASES.get(text),
            text not in NON_NUMERIC_STRINGS,
            text not in NUMERIC_CASES,
        )
        for text in values
    ]
    assert collect_rows(parsed_df) == expected


int_boundary_strings = st.builds(
    "{}{}{}".format,
    st.sampled_from(["", "-", "+", "00", " -0"]),
    st.builds(
        lambda offset, exponent: 2**31 + offset * 10**exponent,
        st.integers(-9, 9),
        st.integers(0, 9),
    ),
    st.sampled_from(["", ".", ".99", " "]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0129+-. \te_", max_size=12) | int_boundary_strings,
        min_size=60,
        max_size=120,
    )
)
def test_number_parsing_matches_reference(spark, values):
    parsed = collect_column(
        small_table(spark, zip(values), "c string"), cells.number("c")
    )
    assert parsed == [brute_force.number(text) for text in values]


def test_only_exact_placeholders_are_treated_as_missing(table):
    df = table(zip([None, "_", "", " ", "  ", "__", "a_b", "NA"]), "c string")
    assert collect_column(df, cells.null_if_placeholder("c")) == [None] * 4 + [
        "  ",
        "__",
        "a_b",
        "NA",
    ]
    assert collect_column(df, cells.is_unreadable("c")) == [False] * 4 + [True] * 4


def test_parses_string_boolean_and_double_labels(table):
    rows = [("1", True, 1.0), ("0", False, 0.0), ("1.0", None, 0.5)]
    df = table(rows, "t string, b boolean, d double")
    labels_df = df.select(*map(cells.field_label, df.schema))
    assert collect_rows(labels_df) == [(1, 1, 1), (0, 0, 0), (None, None, None)]


def test_unsupported_type_error_includes_column_name(table):
    with pytest.raises(InputError, match="born"):
        cells.cast_to_double(table([], "born date").schema["born"])


def test_safe_ratio_returns_zero_for_zero_divisor(table, any_mode):
    df = table(
        [(1, 0), (None, 0), (1, None), (None, 2), (1, -0.0), (-3, 2)],
        "a double, b double",
    )
    assert collect_column(df, safe_ratio("a", "b")) == [0, 0, None, None, 0, -1.5]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([1.0, 1.01, None], 1.01),
        ([0.0078125, 0.2421875], 0.13),
        ([0.0049999999], 0.0),
        ([2e9, 0.03, -2e9], 0.01),
        ([None], None),
    ],
)
def test_means_round_half_away_from_zero(table, values, mean):
    df = table(zip(values), "x double")
    assert (
        collect_column(df, rounded_mean("x")) == [learn_means(df, ["x"])["x"]] == [mean]
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([3e38, 1e38], 2e38),
        ([math.inf, 1.0], math.inf),
        ([-math.inf, 1.0], -math.inf),
        ([2.0**60, 1.0, -(2.0**60), 2.0], 0.75),
        ([2.0**60, -(2.0**59), -(2.0**59), 0.02], 0.01),
        ([1.7e308, 1.7e308], 1.7e308),
        ([1.7e308, 5e-324, -1.7e308, -0.02], 0.0),
    ],
)
def test_means_are_exact_for_any_magnitude_and_row_order(table, values, mean):
    orderings = list(permutations(values))
    columns = [f"x{i}" for i in range(len(orderings))]
    df = table(zip(*orderings), ", ".join(f"{name} double" for name in columns))
    assert learn_means(df, columns) == dict.fromkeys(columns, mean)


def test_means_match_decimal_arithmetic(table):
    rng = np.random.default_rng(3)
    pairs = rng.integers(-(10**9), 10**9, (300, 2)).tolist()
    groups = [[Decimal(cents) / 100 for cents in pair] for pair in pairs]
    df = table(
        [(i, float(x)) for i, group in enumerate(groups) for x in group],
        "i int, x double",
    )
    means = dict(df.groupBy("i").agg(rounded_mean("x")).collect())
    for i, group in enumerate(groups):
        assert means[i] == float(
            (sum(group) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_random_long_depends_on_key_value_not_type(spark):
    keys_df = spark.range(50).withColumn("text", F.col("id").cast("string"))
    samples = collect_column(keys_df, random_long("id", "a"))
    assert samples == collect_column(keys_df, random_long("text", "a"))
    assert not set(samples) & set(collect_column(keys_df, random_long("id", "b")))
    assert not set(samples) & set(
        collect_column(keys_df, random_long("id", "a", seed=1))
    )


def test_random_normal_follows_standard_normal_distribution(spark):
    samples = np.array(collect_column(spark.range(40_000), random_normal("id", "test")))
    assert abs(samples.mean()) < 0.02
    assert abs(samples.std() - 1) < 0.02
    assert abs((np.abs(samples) > 1.96).mean() - 0.05) < 0.005


def test_reasons_are_ranked_by_magnitude_then_index(table):
    rows = [[0.1, -0.3, 0.3, 0.0], [0.2, 0.2 + 1e-15, 0.0, -0.2 - 1e-11], [0.0] * 4]
    ranked_df = with_reason_order(
        table(zip(rows), "parts array<double>"), "parts", 4, 3, "top"
    )
    assert collect_column(ranked_df, "top") == [[1, 2, 0], [3, 0, 1], [0, 1, 2]]
