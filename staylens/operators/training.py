"""Train a random forest and represent it as a node table.

MLlib builds a forest in driver memory and caches a few values per row and tree, so it is only used
for small forests on small tables. Larger ones are trained by :mod:`staylens.operators.growing`,
which applies the same split rules but does its own random sampling.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.functions.draws import SEED, random_long, random_uniform
from staylens.functions.reasons import feature_names_array
from staylens.operators.cleaning import parse_inputs, infer_feature_types
from staylens.operators.forest import Forest
from staylens.operators.growing import MAX_HELD_LEAVES, BinnedRows
from staylens.operators.growth_math import SplitRules
from staylens.operators.model import Model
from staylens.operators.preparation import FEATURE_VALUES, Preprocessor
from staylens.schema import CHURN_SPEC, LABEL, FeatureSpec, InputError
from staylens.session import run_concurrently
from staylens.sources.tables import write_table
from staylens.sources.workspace import materialize, new_scratch_path

MAX_MLLIB_ROWS = 100_000

# Tiers of (rows per task, max tasks). Small tables should still use several cores, while on very
# large ones each extra task adds another set of histograms to shuffle.
_TASK_SIZES = ((2_000, 8), (250_000, 10_000), (2_000_000, math.inf))

# The fields of a saved MLlib forest needed to build the node table.
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree splits its own bootstrap sample by Gini impurity.

    Each split tries ``floor(sqrt(p))`` of the ``p`` features, at up to ``max_bins - 1`` thresholds.
    By default trees are fully grown, up to the 30-level limit, so model size scales with the
    table. A lower ``max_depth`` bounds the size and the cost of explaining a row, as does
    ``max_rows``, which fits the trees on a reproducible sample of about that many rows.
    ``balanced`` gives both classes the same total weight.
    """

    n_trees: int = 100
    max_depth: int = 30
    max_bins: int = 32
    min_leaf_rows: int = 1
    balanced: bool = False
    seed: int = SEED
    max_rows: int | None = None


# For jobs whose model must stay small regardless of table size.
SHALLOW_SETTINGS = ForestSettings(max_depth=6)


class TrainingSet:
    """Labelled rows, preprocessed once and reused to train any number of forests.

    The label column holds 0 or 1, and ``key`` identifies a row. Sampling depends on row position,
    so partitioning and sort order are determined only by the keys and the row count. The same
    rows therefore produce the same forest on any cluster and in any input order.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str = LABEL,
        spec: FeatureSpec = CHURN_SPEC,
    ):
        if key in spec.features or label in spec.features:
            raise InputError(f"the key {key} and the label {label} cannot be features")
        self._key = key
        spec = infer_feature_types(rows, spec)
        helper_cols = {
            "_place": random_long(key, "layout"),
            "_label": F.col(quoted(label)),
        }
        parsed_df = parse_inputs(rows, spec).withColumns(helper_cols)
        # Scan the input only once. Each statistic then reads just its own columns from this table.
        path = new_scratch_path(rows.sparkSession, "parsed-rows")
        parsed_df = write_table(
            parsed_df.select(*helper_cols, *map(quoted, spec.inputs)), path
        )
        self._class_sizes = dict(parsed_df.groupBy("_label").count().collect())
        self.n_rows = sum(self._class_sizes.values())
        if not self.n_rows or not self._class_sizes.keys() <= {0, 1}:
            raise InputError(f"training needs rows, and {label} must be 0 or 1 in each")
        self.preparation = Preprocessor.learn(parsed_df, spec)

        self._rows = self.preparation.with_feature_values(parsed_df).selectExpr(
            "_place AS place", "_label AS label", FEATURE_VALUES
        )
        # Each representation of the rows is materialized lazily, on first use.
        self._storing = threading.Lock()
        self._matrix: DataFrame | None = None
        self._binned: dict[tuple, BinnedRows] = {}

    def _stored_matrix(self) -> DataFrame:
        n_tasks = max(
            min(math.ceil(self.n_rows / size), limit) for size, limit in _TASK_SIZES
        )
        sorted_df = self._rows.repartition(n_tasks, "place").sortWithinPartitions(
            self._rows.columns
        )
        with self._storing:
            if self._matrix is None:
                self._matrix = materialize(sorted_df.drop("place"))
        return self._matrix

    def _stored_bins(self, n_rows: int, n_bins: int, seed: int) -> BinnedRows:
        df, cache_key = self._rows, (n_bins,)
        if n_rows < self.n_rows:
            df = df.filter(
                random_uniform("place", "fitted rows", seed) < n_rows / self.n_rows
            )
            cache_key += (n_rows, seed)
        with self._storing:
            if cache_key not in self._binned:
                self._binned[cache_key] = BinnedRows(
                    df, self.preparation.spec.features, n_rows, n_bins
                )
        return self._binned[cache_key]

    def _class_weights(self) -> tuple[int, int]:
        """Return integer class weights, so weighted counts are exact in any summation order."""
        if len(self._class_sizes) < 2:
            return 1, 1
        n_neg = self._class_sizes[0]
        n_pos = self._class_sizes[1]
        imbalance_ratio = Fraction(
            max(n_neg, n_pos), min(n_neg, n_pos)
        ).limit_denominator(1000)
        high_weight, low_weight = imbalance_ratio.as_integer_ratio()
        return (low_weight, high_weight) if n_neg > n_pos else (high_weight, low_weight)

    def _n_fitted(self, settings: ForestSettings) -> int:
        return min(settings.max_rows or self.n_rows, self.n_rows)

    def _is_small(self, settings: ForestSettings) -> bool:
        n_rows = self._n_fitted(settings)
        max_leaves = settings.n_trees * min(2**settings.max_depth, n_rows)
        return n_rows <= MAX_MLLIB_ROWS and max_leaves <= MAX_HELD_LEAVES

    def grow(
        self,
        settings: ForestSettings = ForestSettings(),
        features: Sequence[str] | None = None,
    ) -> Model:
        """Train a forest on the given features, or on all features by default."""
        all_features = self.preparation.spec.features
        features = all_features if features is None else tuple(features)
        weights = self._class_weights() if settings.balanced else (1, 1)
        train_fn = (
            self._grow_with_mllib if self._is_small(settings) else self._grow_from_bins
        )
        nodes_df = train_fn(settings, features, weights, self._n_fitted(settings))
        return Model(self.preparation, Forest(nodes_df, all_features), key=self._key)

    def grow_each(self, choices: Sequence[ForestSettings]) -> list[Model]:
        """Train one model per entry in ``choices`` with :meth:`grow`, returned in input order.

        Forests on binned rows are trained largest first, so shared nodes are computed only once.
        """
        mllib_settings = [settings for settings in choices if self._is_small(settings)]
        jobs = [partial(self.grow, settings) for settings in mllib_settings]
        models = dict(
            zip(mllib_settings, run_concurrently(self._rows.sparkSession, jobs))
        )
        for settings in sorted(choices, key=lambda s: (-s.max_depth, -s.n_trees)):
            if settings not in models:
                models[settings] = self.grow(settings)
        return [models[settings] for settings in choices]

    def _grow_from_bins(
        self,
        settings: ForestSettings,
        features: Sequence[str],
        weights: tuple,
        n_rows: int,
    ) -> DataFrame:
        rules = SplitRules(
            positions=tuple(map(self.preparation.spec.features.index, features)),
            n_bins=settings.max_bins,
            max_depth=settings.max_depth,
            min_leaf_rows=settings.min_leaf_rows,
            class_weights=weights,
            seed=settings.seed % 2**64,
        )
        return self._stored_bins(n_rows, rules.n_bins, rules.seed).grow(
            settings.n_trees, rules
        )

    def _grow_with_mllib(
        self,
        settings: ForestSettings,
        features: Sequence[str],
        weights: tuple,
        n_rows: int,
    ) -> DataFrame:
        all_features = self.preparation.spec.features
        # MLlib rejects infinities, so clip them to large finite values that split the same way.
        clipped_sql = ", ".join(
            f"greatest(least({FEATURE_VALUES}[{all_features.index(name)}], 1E300), -1E300)"
            for name in features
        )
        neg_weight, pos_weight = weights
        sampled_df = self._stored_matrix().sample(n_rows / self.n_rows, settings.seed)
        train_df = sampled_df.select(
            "label",
            array_to_vector(F.expr(f"array({clipped_sql})")).alias("features"),
            F.expr(f"if(label = 1, {pos_weight}, {neg_weight})").alias("weight"),
        )
        # The variance of a 0/1 label is half its Gini impurity, so the regressor picks the same
        # splits as a Gini classifier. The classifier would also merge leaves that predict the same
        # class, losing the probability differences that ranking and explanations depend on.
        mllib_model = RandomForestRegressor(
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(len(features))),
            bootstrap=True,
            cacheNodeIds=True,
            weightCol="weight",
            seed=settings.seed,
        ).fit(train_df)
        return build_node_table(train_df.sparkSession, mllib_model, features)


def build_node_table(
    spark: SparkSession, fitted: RandomForestRegressionModel, features: Sequence[str]
) -> DataFrame:
    """Convert a forest fitted on a 0/1 label to a node table, omitting trees with empty samples."""
    path = new_scratch_path(spark, "grown-forest")
    fitted.save(path)
    saved_df = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    nodes_df = saved_df.withColumn("names", feature_names_array(features)).selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "if(leftChild < 0, '', get(names, split.featureIndex)) AS feature",
        "if(leftChild < 0, 0D, get(split.leftCategoriesOrThreshold, 0)) AS threshold",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "CAST(impurityStats[0] - impurityStats[1] AS BIGINT) AS n0",
        "CAST(impurityStats[1] AS BIGINT) AS n1",
    )
    return nodes_df.filter("n0 + n1 > 0")


def impurity_importance(forest: Forest) -> dict[str, float]:
    """Return each feature's fraction of the forest's total decrease in Gini impurity."""
    nodes_df = forest.nodes.withColumn("impurity", F.expr("2D * n0 * n1 / (n0 + n1)"))
    splits_df = nodes_df.filter("left_no >= 0").selectExpr(
        "tree_no",
        "feature",
        "impurity / 2 AS parent_half",
        "explode(array(left_no, right_no)) AS node_no",
    )
    impurity_decrease = dict(
        splits_df.join(
            nodes_df.select("tree_no", "node_no", "impurity"), ["tree_no", "node_no"]
        )
        .groupBy("feature")
        .agg(F.expr("sum(parent_half - impurity)"))
        .collect()
    )
    total = sum(impurity_decrease.values()) or 1.0
    return {name: impurity_decrease.get(name, 0.0) / total for name in forest.features}
