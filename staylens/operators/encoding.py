"""Frequency-ranked category encoding: 0 for a column's most frequent value, 1 for the next, etc.

The cardinality of a column such as the surname grows with the table. The mapping therefore stays
a DataFrame throughout: it is ranked with a distributed sort and applied with a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.functions.literals import complex_literal, small_table
from staylens.operators.cleaning import cells, most_frequent
from staylens.operators.lookups import (
    MAX_FREQUENT_KEYS,
    lookup_join,
    estimate_size_bytes,
)
from staylens.operators.ordering import number_rows

CODES_SCHEMA = "feature string, category string, code double, train_count bigint"


@dataclass(frozen=True)
class CategoryEncoder:
    """A category-to-code lookup table, with each feature's estimated size in bytes and mode."""

    codes: DataFrame
    n_bytes: Mapping[str, int]
    modes: Mapping[str, str | None]

    @classmethod
    def of(cls, codes: DataFrame) -> CategoryEncoder:
        """Create an encoder from a stored code table."""
        mode = F.expr("min_by(category, code)")
        summary = (
            codes.groupBy("feature")
            .agg(estimate_size_bytes("category"), mode)
            .collect()
        )
        return cls(
            codes,
            n_bytes={feature: n_bytes for feature, n_bytes, _ in summary},
            modes={feature: mode for feature, _, mode in summary},
        )

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Fit an encoder on string columns, ranking by descending count, then ascending value.

        Nulls are imputed with the mode, so they count towards it. Imputation cannot change the
        ranking, so a single pass over the table yields both the fill values and the codes.
        """
        if not columns:
            return cls(small_table(df.sparkSession, [], CODES_SCHEMA), {}, {})
        counts = (
            cells(df, columns)
            .groupBy("feature", F.col("cell").alias("category"))
            .agg(
                F.expr("count(cell) AS n_rows"),
                F.expr("count_if(cell IS NULL) AS n_null"),
            )
        )
        ranked = number_rows(
            counts, ["feature", F.desc("n_rows"), "category"], "position"
        ).rows
        summary = (
            ranked.groupBy("feature")
            .agg(
                F.expr("min(position) AS start"),
                F.expr("sum(n_null) AS n_null"),
                estimate_size_bytes("category").alias("n_bytes"),
                most_frequent("category", "n_rows").alias("mode"),
            )
            .collect()
        )

        def get_stat_by_feature(stat: str) -> dict:
            return {row.feature: row[stat] for row in summary}

        def build_stat_column(stat: str) -> Column:
            return complex_literal(get_stat_by_feature(stat), "map<string, bigint>")[
                F.col("feature")
            ]

        code = F.col("position") - build_stat_column("start")
        n_imputed = F.when(code == 0, build_stat_column("n_null")).otherwise(0)
        codes = ranked.filter("category IS NOT NULL").select(
            "feature",
            "category",
            code.cast("double").alias("code"),
            (F.col("n_rows") + n_imputed).alias("train_count"),
        )
        return cls(codes, get_stat_by_feature("n_bytes"), get_stat_by_feature("mode"))

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each category with its code, or null if it has none. All rows are preserved."""
        text_cols = {name: f"_text_{i}" for i, name in enumerate(columns)}
        code_cols = {name: f"_code_{i}" for i, name in enumerate(columns)}
        encoded = df.withColumnsRenamed(text_cols)
        for name in columns:
            lookup = self.codes.filter(F.col("feature") == name).selectExpr(
                f"category AS {text_cols[name]}", f"code AS {code_cols[name]}"
            )
            is_frequent = f"{code_cols[name]} < {MAX_FREQUENT_KEYS}"
            encoded = lookup_join(
                encoded,
                lookup,
                [text_cols[name]],
                self.n_bytes.get(name, 0),
                is_frequent,
            )
        return encoded.selectExpr(
            *(
                f"{quoted(code_cols.get(name, name))} AS {quoted(name)}"
                for name in df.columns
            )
        )
