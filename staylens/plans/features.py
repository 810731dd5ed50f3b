"""Feature preprocessing for the customer tables: the individual steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.arithmetic import safe_ratio
from staylens.functions.cells import number, null_if_placeholder
from staylens.operators.cleaning import (
    cells,
    fill_missing,
    learn_fill_values,
    compute_means_df,
    modes,
    nullify_placeholders,
    profile_text,
    parse_inputs,
)
from staylens.operators.encoding import CategoryEncoder
from staylens.operators.grids import fill_missing_combinations
from staylens.operators.lookups import lookup_join
from staylens.operators.preparation import Preprocessor, read_category_codes
from staylens.operators.records import deduplicate_records, union_tables
from staylens.schema import (
    CATEGORIES,
    CHURN_SPEC,
    FEATURES,
    INPUTS,
    LABEL,
    LIVE,
    RATIOS,
    TYPED_SPEC,
    FeatureSpec,
)
from staylens.sources.tables import read_table, write_table
from staylens.sources.workspace import materialize, resolve_output_folder

_KIND_EXPR = "if(coalesce(is_numeric, true), 'double', 'string') AS kind"


def disguised_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders in the scoring feed's inputs with null, leaving the label unchanged."""
    feed = read_table(spark, data_dir, "scoring_feed")
    return nullify_placeholders(feed.select("record_id", *INPUTS, LABEL), INPUTS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input columns are entirely numeric in the training table and scoring feed."""
    tables = ["churn_source", "scoring_feed"]
    input_dfs = {
        name: read_table(spark, data_dir, name).select(*INPUTS) for name in tables
    }
    profile = profile_text(
        union_tables(input_dfs, "table_name"), INPUTS, ["table_name"]
    )
    count_columns = ["n_present", "n_numeric"]
    return fill_missing_combinations(
        profile, count_columns, table_name=tables, feature=INPUTS
    ).selectExpr(
        "table_name", "feature", *count_columns, "n_numeric = n_present AS is_numeric"
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed value to double if its column is all numeric in its batch, else to string."""
    feed = read_table(spark, data_dir, "scoring_feed")
    join_keys = ["batch_date", "feature"]
    inferred_types = materialize(
        profile_text(feed, INPUTS, ["batch_date"]).select(*join_keys, "is_numeric")
    )
    records = deduplicate_records(feed, "batch_date", *INPUTS)
    unpivoted = cells(records, INPUTS, ["record_id", "batch_date"])
    is_numeric = F.col("is_numeric")
    return lookup_join(unpivoted, inferred_types, join_keys).select(
        "record_id",
        "feature",
        F.expr(_KIND_EXPR),
        F.when(is_numeric, number("cell")).alias("number_value"),
        F.when(~is_numeric, null_if_placeholder("cell")).alias("text_value"),
    )


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training input's inferred type, missing value count and imputation value."""
    customers = read_table(spark, data_dir, "churn_source")
    profile = profile_text(customers, INPUTS)
    report = materialize(
        fill_missing_combinations(profile, ["n_missing"], feature=INPUTS)
    )
    text_columns = [row.feature for row in report.filter("NOT is_numeric").collect()]
    numeric_columns = [name for name in INPUTS if name not in text_columns]
    return (
        report.join(compute_means_df(customers, numeric_columns), "feature", "left")
        .join(
            modes(nullify_placeholders(customers, text_columns), text_columns),
            "feature",
            "left",
        )
        .selectExpr("feature", _KIND_EXPR, "n_missing", "fill_number", "fill_text")
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feed values from the training table and count the imputed values per row."""
    train_df = parse_inputs(read_table(spark, data_dir, "churn_source"), CHURN_SPEC)
    feed = parse_inputs(read_table(spark, data_dir, "scoring_feed"), CHURN_SPEC)
    null_count_expr = " + ".join(f"CAST({name} IS NULL AS INT)" for name in INPUTS)
    with_null_count = feed.selectExpr(
        "record_id", *INPUTS, f"{null_count_expr} AS n_filled"
    )
    return fill_missing(with_null_count, learn_fill_values(train_df, INPUTS))


def learn_dictionary(spark: SparkSession, data_dir: str) -> CategoryEncoder:
    customers = read_table(spark, data_dir, "churn_source")
    return CategoryEncoder.learn(
        nullify_placeholders(customers, CATEGORIES), CATEGORIES
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the category encoder on the training table and write its codes as a table."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "dictionary")
    codes = learn_dictionary(spark, data_dir).codes
    return write_table(codes, output_dir)


def encode_categories(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Encode the feed's categorical columns with a saved model's codes, without imputation."""
    feed = read_table(spark, data_dir, "scoring_feed").select("record_id", *CATEGORIES)
    return CategoryEncoder.of(read_category_codes(spark, data_dir, model_name)).encode(
        feed, CATEGORIES
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two ratio features from each feed row's raw values, without imputation."""
    feed = parse_inputs(read_table(spark, data_dir, "scoring_feed"), CHURN_SPEC)
    ratios = (
        safe_ratio(ratio.dividend, ratio.divisor).alias(ratio.name) for ratio in RATIOS
    )
    return feed.select("record_id", *ratios)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring feed's feature matrix with a preprocessor fitted on the training table."""
    train_df = read_table(spark, data_dir, "churn_source")
    preprocessor = Preprocessor.learn(train_df, FeatureSpec(INPUTS, ratios=RATIOS))
    feed = read_table(spark, data_dir, "scoring_feed")
    return preprocessor.transform(feed).select("record_id", *FEATURES)


def prepare_typed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the typed extract, save it, then reload and apply it."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "typed-preparation")
    customers = read_table(spark, data_dir, "typed_customers")
    Preprocessor.learn(customers, TYPED_SPEC).save(output_dir)
    return Preprocessor.load(spark, output_dir).transform(customers)
