"""End-to-end model: a preprocessor, a random forest and the number of reasons per score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.reasons import validate_reason_count, reason_columns
from staylens.operators.cleaning import parse_inputs
from staylens.operators.forest import Forest
from staylens.operators.preparation import (
    FEATURE_VALUES,
    Preprocessor,
    read_spec,
    resolve_model_folder,
)
from staylens.schema import LIVE, InputError
from staylens.session import run_concurrently
from staylens.sources.folders import Folder
from staylens.sources.tables import read_table, table_path
from staylens.sources.versioned import Versions

N_REASONS = 5

_REASONS_FILE = "reasons.txt"
_KEY_FILE = "key.txt"


@dataclass(frozen=True)
class Model:
    """Scores raw batch or streaming DataFrames, preserving all input rows and columns.

    ``key`` is the row ID column used in training. Scoring jobs prepend it to each result.
    """

    preparation: Preprocessor
    forest: Forest
    name: str = LIVE
    n_reasons: int = 0
    key: str | None = None

    def __post_init__(self) -> None:
        validate_reason_count(self.n_reasons, self.features)

    @property
    def features(self) -> tuple[str, ...]:
        return self.forest.features

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.preparation.spec.inputs

    @property
    def output_columns(self) -> list[str]:
        """The columns that :meth:`transform` adds."""
        return ["prediction", "probability", *reason_columns(self.n_reasons)]

    def explaining(self, n_reasons: int | None = None) -> Model:
        """Return a copy with ``n_reasons`` set. Defaults to the current count, or up to five."""
        default_n_reasons = self.n_reasons or min(N_REASONS, len(self.features))
        return replace(
            self, n_reasons=default_n_reasons if n_reasons is None else n_reasons
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``."""
        return self.forest.score(self.preparation.with_feature_values(df)).drop(
            FEATURE_VALUES
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Score rows and add ``feature_values`` and ``contributions`` arrays in feature order."""
        return self.forest.explain(self.preparation.with_feature_values(df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Score rows and add the configured number of reasons."""
        features_df = self.preparation.with_feature_values(df)
        return self.forest.score(features_df, self.n_reasons).drop(FEATURE_VALUES)

    def save(self, location: str) -> str:
        """Fully replace the model at ``location`` and return the new version's folder."""
        spark = self.forest.nodes.sparkSession
        nodes_df = self.forest.nodes.select(F.lit(self.name).alias("model_name"), "*")
        with Versions(spark, location).adding() as folder:
            write_preprocessor = partial(
                self.preparation.write_tables, folder, self.name
            )
            write_nodes = partial(
                nodes_df.write.parquet, table_path(folder, "model_nodes")
            )
            run_concurrently(spark, [write_preprocessor, write_nodes])
            model_folder = Folder(spark, folder)
            model_folder.write_note(_REASONS_FILE, str(self.n_reasons))
            model_folder.write_note(_KEY_FILE, self.key or "")
        return folder

    @classmethod
    def load(cls, spark: SparkSession, location: str, name: str | None = None) -> Model:
        """Load a model from a :meth:`save` location or any folder with the three model tables.

        ``name`` is required only if the tables contain multiple models.
        """
        folder = resolve_model_folder(spark, location)
        if name is None:
            names = list_model_names(spark, folder)
            if len(names) != 1:
                raise InputError(
                    f"name one of the models in {folder}: {', '.join(names)}"
                )
            name = names[0]
        nodes_df = read_table(spark, folder, "model_nodes").filter(
            F.col("model_name") == name
        )
        read_preprocessor = partial(Preprocessor.read_tables, spark, folder, name)
        read_forest = partial(
            Forest, nodes_df.drop("model_name"), read_spec(spark, folder).features
        )
        preprocessor, forest = run_concurrently(spark, [read_preprocessor, read_forest])
        model_folder = Folder(spark, folder)
        n_reasons = int(model_folder.read_note(_REASONS_FILE) or 0)
        return cls(
            preprocessor,
            forest,
            name,
            n_reasons,
            model_folder.read_note(_KEY_FILE) or None,
        )


def list_model_names(spark: SparkSession, folder: str) -> list[str]:
    rows = read_table(spark, folder, "model_fills").select("model_name").collect()
    return sorted(row.model_name for row in rows)


def load_models(
    spark: SparkSession, location: str, names: Sequence[str] | None = None
) -> dict[str, Model]:
    """Load the named models from ``location``, or all models if ``names`` is None."""
    folder = resolve_model_folder(spark, location)
    names = list_model_names(spark, folder) if names is None else names
    loaders = [partial(Model.load, spark, folder, name) for name in names]
    return dict(zip(names, run_concurrently(spark, loaders)))


def with_model_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace the input columns with ``scores``: each model's name, prediction and probability.

    Runs in a single pass. If all models share a feature spec, the inputs are parsed only once.
    """
    specs = {model.preparation.spec for model in models.values()}
    if len(specs) == 1:
        df = parse_inputs(df, *specs)
    temp_cols = [f"_slot_{i}" for i in range(len(models))]
    for temp_col, model in zip(temp_cols, models.values()):
        df = model.preparation.with_feature_values(df).withColumnRenamed(
            FEATURE_VALUES, temp_col
        )
    df = df.drop(*(name for spec in specs for name in spec.inputs))
    for temp_col, (name, model) in zip(temp_cols, models.items()):
        scored_df = model.forest.score(df.withColumnRenamed(temp_col, FEATURE_VALUES))
        score = F.struct(F.lit(name).alias("model_name"), "prediction", "probability")
        df = scored_df.withColumn(temp_col, score).drop(
            "prediction", "probability", FEATURE_VALUES
        )
    return df.withColumn("scores", F.array(*temp_cols)).drop(*temp_cols)
