"""Generate a synthetic satisfaction score from 1 to 5 for customer files that have none.

The score is partly derived from the label, so using it as a feature causes target leakage and
inflates model metrics; :func:`staylens.plans.experiments.satisfaction_leak_check` measures this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import cast_to_double
from staylens.functions.draws import SEED, random_normal
from staylens.schema import LABEL, SATISFACTION, require_columns
from staylens.sources.folders import require_disjoint_paths
from staylens.sources.text_files import read_csv, write_csv

# Score = intercept + gain per product held - penalty if churned + Gaussian noise.
SCORE_INTERCEPT = 2.0
GAIN_PER_PRODUCT = 0.7
CHURN_PENALTY = 0.8
NOISE_STDDEV = 0.8
LOWEST, HIGHEST = 1, 5


def round_and_clip(value: Column) -> Column:
    """Round half to even and clip to the score range, preserving nulls."""
    clipped = F.least(F.greatest(F.rint(value), F.lit(LOWEST)), F.lit(HIGHEST))
    return F.when(value.isNotNull(), clipped.cast("int"))


def with_satisfaction(
    customers: DataFrame,
    key: str = "customer_id",
    products: str = "num_of_products",
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add ``base_score``, ``noise`` and the score. All are null if the product count is missing."""
    require_columns(customers, [key, products, label])
    gain = GAIN_PER_PRODUCT * cast_to_double(customers.schema[products])
    penalty = F.when(
        cast_to_double(customers.schema[label]) == 1, CHURN_PENALTY
    ).otherwise(0.0)
    noise = NOISE_STDDEV * random_normal(key, "satisfaction", seed)
    return (
        customers.withColumn("base_score", SCORE_INTERCEPT + gain - penalty)
        .withColumn("noise", F.when(F.col("base_score").isNotNull(), noise))
        .withColumn(SATISFACTION, round_and_clip(F.expr("base_score + noise")))
    )


def add_satisfaction_to_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    multiline: bool = False,
    **names: str,
) -> DataFrame:
    """Copy a customer CSV with the score added, and return its rows with the score components."""
    require_disjoint_paths(spark, input_path, output_dir)
    enriched = with_satisfaction(
        read_csv(spark, input_path, multiline=multiline), **names
    )
    write_csv(enriched.drop("base_score", "noise"), output_dir)
    return enriched
