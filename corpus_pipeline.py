"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and writes its result to the shared
directory before the next starts. See the operators' docstrings for how null, empty and duplicate
rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.exact_dedup import drop_exact_duplicates
from staylens.llm.jaccard_join import JaccardJoin, SimilarityConfig
from staylens.llm.mixing import SourceMixer
from staylens.llm.packing import pack_documents
from staylens.llm.quality import QualityClassifier
from staylens.llm.queries import SEQUENCE_WORDS, build_cyclic_weights
from staylens.llm.stages import run_stages
from staylens.llm.tables import read_corpus_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and empty texts."""
    return QualityClassifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).accepted()


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return JaccardJoin(
        docs, SimilarityConfig(n_words=5, threshold=0.8)
    ).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document appears zero to three times."""
    return SourceMixer(docs, build_cyclic_weights(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences without truncation. Repeats never share a sequence."""
    return pack_documents(docs, SEQUENCE_WORDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; return one row per packed chunk.

    Rerunning with the same ``work_dir`` resumes an interrupted run after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)
