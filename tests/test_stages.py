"""Tests for the ``pyspark.ml`` pipeline stages."""

from pyspark.ml import Pipeline, PipelineModel

from staylens.operators import stages
from staylens.operators.records import filter_labelled
from staylens.operators.training import ForestSettings, TrainingSet
from staylens.schema import CHURN_SPEC, FEATURES
from staylens.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows


def test_excluded_columns_pass_through_every_stage(table):
    rows = [("_", "?", "1", True), ("7", "b", "?", None)]
    df = table(rows, "id string, t string, n string, f boolean")
    column_params = {"inputCols": df.columns, "excludeCols": ["id"]}
    pipeline_stages = [
        stages.PlaceholderCleaner(**column_params, tokens=["?", "_"]),
        stages.TypeCoercer(**column_params),
        stages.MeanModeImputer(**column_params),
        stages.FrequencyEncoder(**column_params),
    ]
    prepared = Pipeline(stages=pipeline_stages).fit(df).transform(df)
    assert collect_rows(prepared) == [("_", 0.0, 1.0, 1.0), ("7", 0.0, 1.0, 1.0)]


def test_column_selector_restores_order_from_row_numbers(table):
    df = table([(30, "c"), (10, "a"), (20, "b")], "arrived int, v string")
    numbered = stages.RowNumberer(["arrived"]).transform(df).repartition(3)
    selector = stages.ColumnSelector(["v", "arrived"], orderCol="row_no")
    assert collect_rows(selector.transform(numbered)) == [
        ("a", 10),
        ("b", 20),
        ("c", 30),
    ]


def test_saved_pipeline_matches_model_explanations(spark, odd_dir, tmp_path):
    customers = filter_labelled(read_table(spark, odd_dir, "churn_source"))
    forest = stages.ForestClassifier(
        FEATURES, "customer_id", "exited", numTrees=5, maxDepth=3
    )
    fitted = Pipeline(
        stages=[*stages.build_preparation_stages(CHURN_SPEC), forest]
    ).fit(customers)
    fitted.save(f"{tmp_path}/chain")

    *preprocessing_stages, scorer = PipelineModel.load(f"{tmp_path}/chain").stages
    pipeline = PipelineModel(
        [*preprocessing_stages, scorer.copy({scorer.numReasons: 2})]
    )
    model = (
        TrainingSet(customers, "customer_id").grow(ForestSettings(5, 3)).explaining(2)
    )
    feed = read_table(spark, odd_dir, "scoring_feed")
    output_columns = ["record_id", *model.output_columns]
    assert_same_rows(
        *(m.transform(feed).select(output_columns) for m in (pipeline, model))
    )
