"""Check query plans for required optimizations and for problems that only surface at scale."""

import re

import pytest

from staylens.plans import evaluation, explanations, features, retention
from tests.compare import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


def get_shuffle_keys(plan: str) -> list[set[str]]:
    """Return the partition keys of each hash shuffle, last shuffle first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def test_scan_prunes_unused_columns(spark, odd_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_executed_plan(features.ratio_features(spark, odd_dir))
    )
    required_columns = ["record_id", "age", "tenure", "balance", "estimated_salary"]
    assert re.findall(r"(\w+):", read_schema) == required_columns


def test_shap_values_require_no_shuffle(spark, odd_dir):
    plan = get_executed_plan(explanations.shap_values(spark, odd_dir))
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_label_filter_is_pushed_down_and_features_are_not_shuffled(spark, odd_dir):
    plan = get_executed_plan(evaluation.threshold_sweep(spark, odd_dir))
    assert "PushedFilters: [In(exited, [0,1])]" in plan
    assert get_shuffle_keys(plan)[-1] == {
        "record_id",
        "exited",
        "prediction",
        "probability",
    }


def test_partial_window_group_limit_runs_before_geography_shuffle(spark, odd_dir):
    plan = get_executed_plan(retention.retention_call_list(spark, odd_dir))
    assert re.search(
        r"Exchange hashpartitioning\(geography.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_prediction_flips_do_not_shuffle_by_customer_id_alone(spark, odd_dir):
    keys = get_shuffle_keys(
        get_executed_plan(retention.prediction_flips(spark, odd_dir))
    )
    assert len(keys) == 2
    assert {"customer_id"} not in keys


def test_prediction_flips_explain_both_records_in_one_arrow_eval(spark, odd_dir):
    last_stage = get_executed_plan(retention.prediction_flips(spark, odd_dir)).split(
        "Exchange"
    )[0]
    assert last_stage.count("ArrowEvalPython") == 1
