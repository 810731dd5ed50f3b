"""Run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.exact_dedup import mark_exact_duplicates
from staylens.llm.jaccard_join import JaccardJoin, SimilarityConfig
from staylens.llm.mixing import SourceMixer
from staylens.llm.neighbours import nearest_neighbours
from staylens.llm.packing import pack_documents
from staylens.llm.quality import QualityClassifier
from staylens.llm.sharding import ShardLayout, assign_shards
from staylens.llm.site_templates import extract_main_text
from staylens.llm.steps import text_or_empty
from staylens.llm.tables import read_corpus_table
from staylens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from staylens.llm.warc import read_archives, write_archives
from staylens.operators.ordering import number_rows
from staylens.sources.workspace import new_scratch_path

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
N_SHARDS = 24
SEQUENCE_WORDS = 1024


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(n_words=3, threshold=0.9)).groups()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text SHA-256 and the ID retained among its exact duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    marked = mark_exact_duplicates(hashed, carry=["text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors for each vector whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, with no source or text repeated within a sequence."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_WORDS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, and read the records back."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in shuffled, size-balanced shards and its text's CRC-32.

    Shards are balanced by bytes, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksummed = docs.select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(checksummed, ShardLayout(N_SHARDS)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked = number_rows(sources, [F.asc_nulls_last("source")]).rows
    return ranked.selectExpr("source", "row_no % 3 + 1 AS weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized weighted mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return SourceMixer(docs, build_cyclic_weights(docs)).ledger()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's probability of being high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityClassifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).scores()
