"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a seeded hash (``draw``). A source's target size is met by a number of full
passes over it, plus the documents whose hash is below a threshold. The threshold comes from a
histogram of sizes bucketed by the hash's leading bits; only the bucket containing the target is
refined, until it holds a single document. All budgets use the same hashes, so a smaller mix is
always a subset of a larger one.

Edge cases: a null text has size 0, and a null source is treated like any other. A source with no
weight or a total size of 0 contributes no rows. Duplicate rows share a hash, so they are sampled
equally often. Other columns are ignored or passed through, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.draws import SEED
from staylens.llm.steps import (
    seeded_document_hash,
    null_safe_join,
    materialize,
    row_as_struct,
)
from staylens.llm.words import word_count
from staylens.schema import InputError

_DRAW_BITS = 60
_BITS_PER_LEVEL = 10


def _compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate ``budget`` times the total size by weight, redistributing capped sources' excess."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        total, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(cap.cast("double"), weight * scale)
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": target}
            )
        scale = max(scale, (budget * total - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _refine_boundaries(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending ``bucket``; return the part where cumulative size passes ``missing``."""
    bucketed = doc_sizes.withColumn(
        "bucket", F.shiftright("draw", shift + _BITS_PER_LEVEL)
    )
    histogram = (
        null_safe_join(bucketed, pending, ["source", "bucket"], "left_semi")
        .groupBy("source", "bucket", F.shiftright("draw", shift).alias("part"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("part")
    )
    return (
        null_safe_join(histogram, pending, ["source", "bucket"])
        .withColumn("missing", F.col("missing") - (cumulative_size - F.col("size")))
        .filter("missing >= 0 AND missing < size")
        .selectExpr(
            "source",
            "budget",
            "part AS bucket",
            "missing",
            "if(low = high, low + if(2 * missing >= size, 1, 0), NULL) AS threshold",
        )
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the hash threshold, per source and budget, below which documents get an extra copy."""
    pending = targets.selectExpr("source", "budget", "0L AS bucket", "missing")
    resolved = []
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_LEVEL)):
        boundaries = materialize(
            _refine_boundaries(doc_sizes.filter("size > 0"), pending, shift),
            "boundaries",
        )
        resolved.append(boundaries.filter("threshold IS NOT NULL"))
        pending = boundaries.filter("threshold IS NULL").drop("threshold")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved).select("source", "budget", "threshold")


class SourceMixer:
    """Build weighted source mixes from ``docs``, which has ``doc_id``, ``text`` and ``source``.

    ``weights`` has ``source`` and ``weight`` columns. Each value in ``budgets`` is the size of one
    mix as a fraction of the corpus. No document is sampled more than ``max_repeats`` times.
    ``size`` is the document size expression and defaults to the word count. Each source's sampled
    size is within half a document of its target, counting duplicate rows as one combined document.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = SEED,
    ):
        if not budgets or min(budgets) < 0 or max_repeats < 1:
            raise InputError(
                "a mix needs budgets of 0 or more, and at least one repeat"
            )
        self._docs = docs
        self._budgets = sorted(set(budgets))
        self._draw = F.shiftrightunsigned(
            seeded_document_hash("mix", seed), 64 - _DRAW_BITS
        ).alias("draw")
        size = F.greatest(word_count() if size is None else size.cast("long"), F.lit(0))
        doc_sizes = docs.select("doc_id", "source", size.alias("size"), self._draw)
        self._rows = materialize(doc_sizes, "sizes")

        source_sizes = self._rows.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = null_safe_join(source_sizes, weights, ["source"], "left")
        sources = materialize(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
        )
        budget_targets = (
            _compute_source_targets(sources, budget, max_repeats)
            for budget in self._budgets
        )
        target_size = "CAST(round(target) AS BIGINT)"
        pass_size = "greatest(source_size, 1)"
        targets = reduce(DataFrame.union, budget_targets).selectExpr(
            "*",
            f"{target_size} DIV {pass_size} AS passes",
            f"{target_size} % {pass_size} AS missing",
        )
        thresholds = _compute_sampling_thresholds(self._rows, targets)
        self._plan = materialize(
            null_safe_join(targets, thresholds, ["source", "budget"], "left"),
            "mix-plan",
        )

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        budget = self._budgets[-1] if budget is None else budget
        if budget not in self._budgets:
            raise InputError(
                f"the mix was planned for the budgets {self._budgets}, not {budget}"
            )
        with_plan = null_safe_join(
            df, self._plan.filter(F.col("budget") == budget), ["source"]
        )
        return with_plan.withColumn(
            "copies", F.expr("int(passes + if(draw < threshold, 1, 0))")
        )

    def ledger(self, budget: float | None = None) -> DataFrame:
        """Return each row's copy count and sampled size, along with its source's size and target.

        ``budget`` defaults to the largest configured budget.
        """
        return self._with_copies(self._rows, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        with_copies = self._with_copies(
            self._docs.select("source", self._draw, row_as_struct()), budget
        )
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")
