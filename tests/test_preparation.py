"""Tests for cleaning, categorical encoding, and the preprocessor that combines them."""

import math
import random

import pytest
from pyspark.ml.feature import StringIndexer

from staylens.operators import cleaning, lookups
from staylens.operators.encoding import CategoryEncoder
from staylens.operators.preparation import Preprocessor
from staylens.schema import FeatureSpec, InputError, Ratio
from tests.compare import (
    assert_same_rows,
    collect_column,
    max_partition_rows,
    get_executed_plan,
    collect_rows,
)

# Synthetic customer records.
PEOPLE = [
    (1, "Ines", 20, "F", 10.0),
    (2, "Omar", None, "M", 25.0),
    (3, "_", 50, None, math.nan),
    (4, "Nan", 35, "M", 0.0),
    (5, "Zoe", None, "F", 0.5),
]
PEOPLE_SCHEMA = "id int, name string, age int, gender string, balance float"
PEOPLE_SPEC = FeatureSpec(
    ("name", "age", "gender", "balance"), ratios=(Ratio("r", "age", "balance"),)
)


def test_nullifies_placeholders_only_in_selected_string_columns(table):
    df = table([("_", "_", 1), ("?", " ", 2)], "a string, b string, n int")
    assert collect_rows(cleaning.nullify_placeholders(df, ["a", "n"])) == [
        (None, "_", 1),
        ("?", " ", 2),
    ]
    assert collect_column(
        cleaning.nullify_placeholders(df, ["a"], tokens=["?"]), "a"
    ) == ["_", None]


def test_nullifies_nans_only_in_numeric_columns(table):
    df = table([("NaN", math.nan, math.nan)], "a string, b float, c double")
    cleaned = cleaning.nullify_nans(df, df.columns)
    assert collect_rows(cleaned) == [("NaN", None, None)]
    assert cleaned.dtypes == df.dtypes


def test_single_unparseable_value_makes_column_categorical(table):
    df = table(
        [("1", "1", None, 1), (".", "1e3", "_", 2)],
        "a string, b string, c string, d int",
    )
    assert cleaning.find_categorical_columns(df, df.columns) == ("b",)


def test_mode_imputation_breaks_ties_by_smallest_value(table):
    rows = zip([*"ccbbaa", None, None, None], [1, math.nan, 3, *[None] * 6])
    df = table(rows, "t string, x double")
    assert cleaning.learn_fill_values(df, ["t", "x"]) == {"t": "a", "x": 2.0}


def test_codes_are_ordered_by_frequency_then_code_point(table):
    df = table(zip(["b", "a", "c", "c", "B", None, None, None, "😀", "ｚ"]), "t string")
    codes = CategoryEncoder.learn(df, ["t"]).codes.orderBy("code").drop("feature")
    rare = [(category, code, 1) for code, category in enumerate("Babｚ😀", 1)]
    assert collect_rows(codes) == [("c", 0, 5), *rare]


def test_codes_match_mllib_string_indexer(table, many_tasks):
    rng = random.Random(5)
    rows = [(f"v{int(rng.paretovariate(0.4))}", rng.choice("xyz")) for _ in range(3000)]
    df = table(rows, "a string, b string")
    indexer = StringIndexer(inputCols=["a", "b"], outputCols=["i", "j"]).fit(df)
    encoded = CategoryEncoder.learn(df, df.columns).encode(df, df.columns)
    assert_same_rows(encoded, indexer.transform(df).select("i", "j").toDF("a", "b"))


def test_all_null_column_has_no_codes(table):
    df = table([(None, "x")], "a string, b string")
    assert collect_rows(CategoryEncoder.learn(df, df.columns).codes) == [
        ("b", "x", 0, 1)
    ]


def test_encoding_preserves_rows_column_order_and_arbitrary_column_names(table):
    schema = "count int, `home town.v2` string, code string, category int"
    encoder = CategoryEncoder.learn(
        table([(0, "x", "y", 0)], schema), ["home town.v2", "code"]
    )
    df = table([(1, "x", "z", 4), (2, None, "y", 5), (2, None, "y", 5)], schema)
    encoded = encoder.encode(df, ["home town.v2", "code"])
    assert encoded.columns == df.columns
    assert collect_rows(encoded) == [(1, 0, None, 4), (2, None, 0, 5), (2, None, 0, 5)]


@pytest.fixture
def nothing_is_small(monkeypatch, setting, many_tasks):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_large_lookup_join_spreads_skewed_keys_across_partitions(
    spark, nothing_is_small, setting
):
    setting("spark.sql.shuffle.partitions", "32")
    matched_key = 5
    unmatched_key = -1
    null_key = "NULL"
    key_expr = (
        f"array({matched_key}, {unmatched_key}, {null_key}, id)[int(id % 4)] AS k"
    )
    df = spark.range(0, 16_000, numPartitions=8).selectExpr(key_expr)
    joined = lookups.lookup_join(
        df, spark.range(6000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    assert_same_rows(
        joined, df.selectExpr("k", "if(k BETWEEN 0 AND 5999, -k, NULL) AS v")
    )
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert max_partition_rows(joined) <= 16_000 / 8


def test_preprocessor_transforms_typed_columns(table):
    people = table(PEOPLE, PEOPLE_SCHEMA)
    preprocessor = Preprocessor.learn(people, PEOPLE_SPEC)
    assert preprocessor.fills == {
        "name": "Ines",
        "age": 35.0,
        "gender": "F",
        "balance": 8.88,
    }
    assert sorted(collect_rows(preprocessor.transform(people))) == [
        (1, 0, 20, 0, 10, 2),
        (2, 2, 35, 1, 25, 1.4),
        (3, 0, 50, 0, 8.88, 50 / 8.88),
        (4, 1, 35, 1, 0, 0),
        (5, 3, 35, 0, 0.5, 70),
    ]


def test_preprocessor_handles_lookup_too_large_to_broadcast(table, request):
    people = table(PEOPLE, PEOPLE_SCHEMA)
    preprocessor = Preprocessor.learn(people, PEOPLE_SPEC)
    broadcast_result = sorted(collect_rows(preprocessor.transform(people)))
    request.getfixturevalue("nothing_is_small")
    assert "SortMergeJoin" in get_executed_plan(preprocessor.transform(people))
    assert sorted(collect_rows(preprocessor.transform(people))) == broadcast_result


def test_feature_types_are_inferred_from_training_data(table):
    schema = "a string, b string"
    train_df = table([("1", "1"), ("3", "n/a")], schema)
    preprocessor = Preprocessor.learn(train_df, FeatureSpec(("a", "b")))
    test_df = table([("x", "1"), ("7", "7")], schema)
    assert collect_rows(preprocessor.transform(test_df)) == [(2, 0), (7, None)]


def test_custom_placeholders_and_exclusions_override_defaults_and_are_saved(
    spark, table, tmp_path
):
    rows = [
        ("_", "1", "9"),
        ("_", "-999", "9"),
        ("it's ?", "it's ?", "9"),
        ("b", "3", "9"),
    ]
    df = table(rows, "town string, age string, leak string")
    spec = FeatureSpec(
        tuple(df.columns), placeholders=("it's ?", "-999"), excluded=("leak",)
    )
    Preprocessor.learn(df, spec).save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert (loaded.spec.excluded, loaded.fills) == (
        ("leak",),
        {"town": "_", "age": 2.0},
    )
    assert collect_column(df, loaded.count_filled(df)) == [0, 1, 2, 0]
    assert collect_rows(loaded.transform(df)) == [
        (0, 1, "9"),
        (0, 2, "9"),
        (0, 2, "9"),
        (1, 3, "9"),
    ]


def test_errors_name_unusable_and_missing_inputs(table):
    df = table(
        [("_", "n/a", "1"), (None, " ", "2")], "town string, age string, fine string"
    )
    with pytest.raises(InputError, match="in: town, age$"):
        Preprocessor.learn(df, FeatureSpec(("town", "age", "fine"), ("town",)))
    with pytest.raises(InputError, match="height"):
        Preprocessor.learn(df, FeatureSpec(("fine", "height")))
    with pytest.raises(InputError, match="per_year"):
        FeatureSpec(("age",), ratios=(Ratio("per_year", "age", "years"),))


def test_save_overwrites_existing_preprocessor(spark, table, tmp_path):
    people = table(PEOPLE, PEOPLE_SCHEMA)
    Preprocessor.learn(people, FeatureSpec(("age",))).save(str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)).fills == {"age": 35.0}
    preprocessor = Preprocessor.learn(people, PEOPLE_SPEC)
    preprocessor.save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert loaded.spec == preprocessor.spec
    assert_same_rows(loaded.transform(people), preprocessor.transform(people))
