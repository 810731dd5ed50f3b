"""Feature preprocessing: parse inputs, impute missing values, encode categories, derive ratios."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.arithmetic import safe_ratio
from staylens.functions.cells import quoted
from staylens.functions.literals import small_table
from staylens.operators.cleaning import (
    FillValues,
    input_values,
    learn_means,
    parse_inputs,
    require_fill_values,
    infer_feature_types,
)
from staylens.operators.encoding import CategoryEncoder
from staylens.schema import CHURN_SPEC, LIVE, FeatureSpec, InputError, require_columns
from staylens.session import run_concurrently
from staylens.sources.folders import Folder
from staylens.sources.tables import has_table, read_table, table_path
from staylens.sources.versioned import Versions

FEATURE_VALUES = "feature_values"

_SPEC_FILE = "features.json"


def _fills_schema(spec: FeatureSpec) -> str:
    types = {
        name: "string" if name in spec.categories else "double" for name in spec.inputs
    }
    return ", ".join(
        ["model_name string", *(f"{quoted(name)} {types[name]}" for name in types)]
    )


def resolve_model_folder(spark: SparkSession, location: str) -> str:
    """Return the latest model version's folder, or ``location`` itself if it is unversioned."""
    folder = Versions(spark, location).newest() or location
    if not has_table(spark, folder, "model_fills"):
        raise InputError(f"no model is saved at {location}")
    return folder


def read_spec(spark: SparkSession, folder: str) -> FeatureSpec:
    """Read the feature spec from a model folder, falling back to ``CHURN_SPEC`` if absent."""
    spec_json = Folder(spark, folder).read_note(_SPEC_FILE)
    return FeatureSpec.from_json(spec_json) if spec_json else CHURN_SPEC


def read_category_codes(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    """Read one model's rows from the ``model_codes`` table."""
    codes_df = read_table(spark, folder, "model_codes")
    return codes_df.filter(F.col("model_name") == model_name).drop("model_name")


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on training data: input types, fill values and category codes.

    Nothing is refitted at transform time, so a row's features do not depend on its batch.
    """

    spec: FeatureSpec
    fills: FillValues
    dictionary: CategoryEncoder

    @classmethod
    def learn(cls, df: DataFrame, spec: FeatureSpec = CHURN_SPEC) -> Preprocessor:
        """Fit on all rows. Raise if an input column is missing or has no valid values."""
        spec = infer_feature_types(df, spec)
        parsed_df = parse_inputs(df, spec)
        means, encoder = run_concurrently(
            df.sparkSession,
            [
                partial(learn_means, parsed_df, spec.numeric_inputs),
                partial(CategoryEncoder.learn, parsed_df, spec.categories),
            ],
        )
        return cls(
            spec, require_fill_values({**means, **encoder.modes}, spec.inputs), encoder
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Parse the input columns and impute missing or unparseable values."""
        values = input_values(df, self.spec)
        return df.withColumns(
            {
                name: F.coalesce(value, F.lit(self.fills[name]))
                for name, value in values.items()
            }
        )

    def count_filled(self, df: DataFrame) -> Column:
        """Count the inputs in each row that are imputed because they are missing or unparseable."""
        return sum(
            value.isNull().cast("int") for value in input_values(df, self.spec).values()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and encode the inputs, then add ratio features. Unseen categories become null."""
        encoded_df = self.dictionary.encode(self.fill(df), self.spec.categories)
        return encoded_df.withColumns(
            {
                ratio.name: safe_ratio(ratio.dividend, ratio.divisor)
                for ratio in self.spec.ratios
            }
        )

    def with_feature_values(self, df: DataFrame) -> DataFrame:
        """Add the features as one array column, in feature order. Other columns are unchanged."""
        require_columns(df, self.spec.inputs)
        passthrough_cols = [
            quoted(name) for name in df.columns if name != FEATURE_VALUES
        ]
        backup_exprs = [
            f"{name} AS _kept_{i}" for i, name in enumerate(passthrough_cols)
        ]
        restore_exprs = [
            f"_kept_{i} AS {name}" for i, name in enumerate(passthrough_cols)
        ]
        features_df = self.transform(
            df.selectExpr(*backup_exprs, *map(quoted, self.spec.inputs))
        )
        features_sql = ", ".join(map(quoted, self.spec.features))
        return features_df.selectExpr(
            *restore_exprs, f"array({features_sql}) AS {FEATURE_VALUES}"
        )

    def write_tables(self, folder: str, model_name: str = LIVE) -> None:
        """Write ``model_fills``, ``model_codes`` and the feature spec to a new folder."""
        codes_df = self.dictionary.codes
        spark = codes_df.sparkSession
        fills_df = small_table(
            spark, [(model_name, *self.fills.values())], _fills_schema(self.spec)
        )
        model_codes_df = codes_df.select(F.lit(model_name).alias("model_name"), "*")
        run_concurrently(
            spark,
            [
                partial(fills_df.write.parquet, table_path(folder, "model_fills")),
                partial(
                    model_codes_df.write.parquet, table_path(folder, "model_codes")
                ),
            ],
        )
        Folder(spark, folder).write_note(_SPEC_FILE, self.spec.to_json())

    @classmethod
    def read_tables(
        cls, spark: SparkSession, folder: str, model_name: str = LIVE
    ) -> Preprocessor:
        """Read one model's fill values and category codes."""
        spec = read_spec(spark, folder)
        fills_df = spark.read.schema(_fills_schema(spec)).parquet(
            table_path(folder, "model_fills")
        )
        read_fills = fills_df.filter(F.col("model_name") == model_name).first
        read_encoder = partial(
            CategoryEncoder.of, read_category_codes(spark, folder, model_name)
        )
        row, encoder = run_concurrently(spark, [read_fills, read_encoder])
        if row is None:
            raise InputError(f"there is no model named {model_name!r} in {folder}")
        return cls(spec, require_fill_values(row.asDict(), spec.inputs), encoder)

    def save(self, location: str) -> None:
        """Save a new version that fully replaces whatever is stored at ``location``."""
        with Versions(self.dictionary.codes.sparkSession, location).adding() as folder:
            self.write_tables(folder)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Preprocessor:
        return cls.read_tables(spark, resolve_model_folder(spark, location))
