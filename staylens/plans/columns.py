"""Column-level steps of the training pipeline, exposed as standalone jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import (
    compute_means_df,
    modes,
    nullify_nans,
    nullify_placeholders,
    filter_valid_rows,
)
from staylens.operators.preparation import Preprocessor
from staylens.operators.records import filter_labelled
from staylens.operators.stages import ColumnSelector, build_preparation_stages
from staylens.schema import (
    ARRIVAL_ORDER,
    CHURN_SPEC,
    FEATURES,
    INPUTS,
    LABEL,
    LIVE,
    NUMERIC_INPUTS,
    TYPED_SPEC,
)
from staylens.sources.tables import read_table
from staylens.sources.versioned import Versions
from staylens.sources.workspace import materialize, resolve_output_folder


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table without ``customer_id``, which must not be used as a feature."""
    customers_df = read_table(spark, data_dir, "churn_source")
    return ColumnSelector(customers_df.columns, excludeCols=["customer_id"]).transform(
        customers_df
    )


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, input columns and numeric ``label`` of each labelled customer."""
    customers_df = filter_labelled(read_table(spark, data_dir, "churn_source"))
    return customers_df.selectExpr(
        "customer_id", *INPUTS, f"CAST({LABEL} AS DOUBLE) AS label"
    )


def select_features(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Return a saved model's feature matrix: columns in feature order, rows in arrival order."""
    feed_df = read_table(spark, data_dir, "scoring_feed")
    prepared_df = Preprocessor.read_tables(spark, data_dir, model_name).transform(
        feed_df
    )
    keyed_df = materialize(
        prepared_df.select(F.struct(*ARRIVAL_ORDER).alias("arrival"), *FEATURES)
    )
    return ColumnSelector(FEATURES, orderCol="arrival").transform(keyed_df)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the input columns of ``typed_customers``."""
    return nullify_nans(
        read_table(spark, data_dir, "typed_customers"), TYPED_SPEC.inputs
    )


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows that need no imputation: no input is missing or unparseable."""
    feed_df = read_table(spark, data_dir, "scoring_feed")
    return filter_valid_rows(feed_df, CHURN_SPEC).select("record_id", *INPUTS)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's mode in the scoring feed and its row count, ignoring missing values."""
    return modes(
        nullify_placeholders(read_table(spark, data_dir, "scoring_feed"), INPUTS),
        INPUTS,
    )


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric input in the scoring feed, rounded to two decimal places."""
    return compute_means_df(read_table(spark, data_dir, "scoring_feed"), NUMERIC_INPUTS)


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the ``pyspark.ml`` preprocessing pipeline, then apply it to the feed."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "stages")
    customers_df = read_table(spark, data_dir, "churn_source")
    pipeline_model = Pipeline(stages=build_preparation_stages(CHURN_SPEC)).fit(
        customers_df
    )
    with Versions(spark, output_dir).adding() as version_dir:
        pipeline_model.save(version_dir)
    feed_df = read_table(spark, data_dir, "scoring_feed")
    return (
        PipelineModel.load(version_dir)
        .transform(feed_df)
        .select("record_id", *FEATURES)
    )
