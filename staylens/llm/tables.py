"""Read the corpus tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns. Each table has at least the following:

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(table_path(data_dir, name))
