"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses text content and the other uses page metadata. In each round, both score the
unlabelled documents and pass their most confident predictions to each other as pseudo-labels. Both
are calibrated on held-out ground-truth labels, so an uninformative view never reaches the
confidence threshold and produces no pseudo-labels. The final score combines their log-odds.

The texts are scanned once. Only the bounded training set is collected to the driver.

Edge cases: a null text or one without words scores 0. Null metadata is treated as a regular value.
Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. Training requires at
least two labels per class; otherwise any text with words scores 0.5 and is kept. Duplicate rows
get the same score and count once in training. Other columns are ignored or passed through
unchanged, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.draws import SEED
from staylens.functions.literals import small_table
from staylens.llm.logistic import ViewModel, log_odds, smooth_labels
from staylens.llm.quality_views import VIEWS, extract_document_features
from staylens.llm.steps import document_key, materialize, row_as_struct
from staylens.schema import InputError

_FEATURE_COLUMNS = [f"{view}_{part}" for view in VIEWS for part in ("shares", "tokens")]
_MARGIN_COLUMNS = [f"{view}_margin" for view in VIEWS]
_CALIBRATE_EVERY = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training parameters for the two classifiers.

    Training uses a seeded sample of at most ``max_labels`` labelled documents, with a quarter held
    out for calibration. In each of ``rounds`` rounds, a view produces up to ``labels_per_round``
    pseudo-labels that meet ``confidence``, in the class proportions of the ground-truth labels.
    """

    max_labels: int = 8000
    rounds: int = 3
    labels_per_round: int = 500
    confidence: float = 0.9
    metadata: tuple[str, ...] = ("lang", "source", "n_chars")
    seed: int = SEED

    def __post_init__(self):
        if (
            self.max_labels < 4
            or self.labels_per_round < 1
            or not 0.5 < self.confidence < 1
        ):
            raise InputError(
                "training needs four labels or more, and a confidence in (0.5, 1)"
            )


def _with_margins(
    views: DataFrame, models: Sequence[ViewModel], passthrough_cols: Sequence[str]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = [
                *batch.select(passthrough_cols).columns,
                *(model.margins(batch) for model in models),
            ]
            yield pa.record_batch(columns, [*passthrough_cols, *_MARGIN_COLUMNS])

    schema = views.select(
        *passthrough_cols, *(F.lit(0.0).alias(name) for name in _MARGIN_COLUMNS)
    ).schema
    return views.select(*passthrough_cols, *_FEATURE_COLUMNS).mapInArrow(
        score_batches, schema
    )


def _collect_views(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect deduplicated features for a bounded set of documents, in deterministic order."""
    joined = views.select("draw", *_FEATURE_COLUMNS).join(
        F.broadcast(materialize(selected, "chosen")), "draw"
    )
    deduped = joined.groupBy(*selected.columns).agg(
        F.min(F.struct(*_FEATURE_COLUMNS)).alias("features")
    )
    collected = deduped.select(*selected.columns, "features.*").toArrow()
    return collected.sort_by([(name, "ascending") for name in selected.columns])


def _collect_labelled_sample(
    views: DataFrame, labels: DataFrame, label: str, n_rows: int
) -> pa.Table:
    numeric_labels = labels.select(
        "doc_id", F.col(label).try_cast("double").alias("label")
    )
    mean_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labelled = views.select("key.doc_id", "draw").join(
        mean_labels.filter("label IN (0, 1)"), "doc_id"
    )
    return _collect_views(
        views, labelled.select("draw", "label").distinct().orderBy("draw").limit(n_rows)
    )


def _split_train_calibration(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split the sample into training and calibration sets, stratified by label."""
    is_positive = sample["label"].to_numpy() == 1
    is_calibration = (
        np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum())
        % _CALIBRATE_EVERY
        == 1
    )
    return sample.filter(~is_calibration), sample.filter(is_calibration)


def _select_pseudo_labels(
    margins: DataFrame, positive_rate: float, settings: CoTrainingConfig
) -> DataFrame:
    """Return each view's most confident predictions overall as ``(draw, teacher, label)`` rows."""
    selections = []
    for view in VIEWS:
        for label, class_fraction in ((1.0, positive_rate), (0.0, 1 - positive_rate)):
            class_margin = F.col(f"{view}_margin") * (2 * label - 1)
            selections.append(
                margins.filter(class_margin >= log_odds(settings.confidence))
                .orderBy(class_margin.desc(), "draw")
                .limit(math.ceil(class_fraction * settings.labels_per_round))
                .select(
                    "draw", F.lit(view).alias("teacher"), F.lit(label).alias("label")
                )
            )
    return reduce(DataFrame.union, selections)


class QualityClassifier:
    """Quality classifier co-trained on partially labelled ``docs``.

    ``label`` names the column of ``labels`` that holds the 0/1 labels. ``exchanged`` records how
    many pseudo-labels each view passed to the other in each round.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        settings: CoTrainingConfig = CoTrainingConfig(),
    ):
        self._docs, self._settings = docs, settings
        sample_hash = F.xxhash64(F.lit(f"quality:{settings.seed}"), "key")
        self._views = materialize(
            self._views_of(docs).withColumn("draw", sample_hash), "views"
        )
        self._models = []
        self._prior = 0.0
        self.exchanged = []

        non_empty = self._views.filter("has_words")
        sample = _collect_labelled_sample(non_empty, labels, label, settings.max_labels)
        if 2 <= sample["label"].to_numpy().sum() <= len(sample) - 2:
            self._train(non_empty, *_split_train_calibration(sample))

    def _views_of(self, docs: DataFrame) -> DataFrame:
        views = extract_document_features(docs, self._settings.metadata)
        return views.withColumn("has_words", F.size("text_tokens") > 0)

    def _train(
        self, views: DataFrame, labelled: pa.Table, calibration: pa.Table
    ) -> None:
        positive_rate = smooth_labels(calibration).mean()
        self._prior = log_odds(positive_rate)
        self._models = [ViewModel.fit(view, labelled, calibration) for view in VIEWS]
        training_sets = {view: [labelled] for view in VIEWS}
        used_hashes = {*labelled["draw"].to_pylist(), *calibration["draw"].to_pylist()}
        for _ in range(self._settings.rounds):
            used_df = small_table(views.sparkSession, zip(used_hashes), "draw bigint")
            unlabelled = views.join(F.broadcast(used_df), "draw", "left_anti")
            margins = _with_margins(unlabelled, self._models, ["draw"])
            margins = materialize(margins.distinct(), "margins")
            pseudo_labelled = _collect_views(
                views, _select_pseudo_labels(margins, positive_rate, self._settings)
            )
            if not len(pseudo_labelled):
                break
            used_hashes.update(pseudo_labelled["draw"].to_pylist())
            self.exchanged.append(Counter(pseudo_labelled["teacher"].to_pylist()))
            for view in VIEWS:
                from_other_view = pseudo_labelled.filter(
                    pc.field("teacher") != view
                ).drop_columns("teacher")
                training_sets[view].append(from_other_view.cast(labelled.schema))
            self._models = [
                ViewModel.fit(view, pa.concat_tables(training_sets[view]), calibration)
                for view in VIEWS
            ]

    def _scored(self, views: DataFrame) -> DataFrame:
        if self._models:
            margins = _with_margins(views, self._models, ["key", "has_words"])
        else:
            margins = views.withColumns(dict.fromkeys(_MARGIN_COLUMNS, F.lit(0.0)))
        # Both calibrated margins include the prior log-odds; subtract one to avoid double counting.
        combined = sum(map(F.col, _MARGIN_COLUMNS)) - self._prior
        logits = {
            "score": combined,
            **{f"{view}_score": F.col(f"{view}_margin") for view in VIEWS},
        }
        scores = (
            F.when(F.col("has_words"), 1 / (1 + F.exp(-margin)))
            .otherwise(0.0)
            .alias(name)
            for name, margin in logits.items()
        )
        return margins.select("key", *scores)

    def scores(
        self, threshold: float = 0.5, docs: DataFrame | None = None
    ) -> DataFrame:
        """Return ``doc_id``, the probability ``score``, per-view scores and ``keep`` for each row.

        Scores the training corpus by default. Other ``docs`` with the same metadata columns, such
        as a later crawl, are scored in one pass without a shuffle.
        """
        views = self._views if docs is None else self._views_of(docs)
        keep = (F.col("score") >= threshold).alias("keep")
        return self._scored(views).select("key.doc_id", "*", keep).drop("key")

    def accepted(self, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`scores` marks as ``keep``, with all original columns."""
        rejected = self._scored(self._views).filter(F.col("score") < threshold)
        rejected = materialize(rejected.select("key").distinct(), "rejected")
        keyed_docs = self._docs.select(document_key(), row_as_struct())
        # Rejected keys grow with the corpus, so never broadcast them. A hash join avoids a sort.
        return keyed_docs.join(
            rejected.hint("shuffle_hash"), "key", "left_anti"
        ).select("row.*")
