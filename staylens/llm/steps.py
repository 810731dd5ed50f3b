"""Helpers shared by the corpus operators: materialization, row keys and skew-safe aggregation."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.sources.folders import Folder
from staylens.sources.workspace import scratch_folder, get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_RUN = 10_000

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _new_path(spark: SparkSession, purpose: str) -> str:
    return f"{_working_folder.get() or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, cleaning up its shuffle files immediately."""
    spark = df.sparkSession
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    The table survives executor loss. Spark knows its size, so it is broadcast only if it is small.
    """
    return write_and_reload(df, _new_path(df.sparkSession, purpose))


def materialize_bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by a unique ``key`` so joins on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"staylens_{uuid.uuid4().hex}"
    limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in limit_confs)
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    location = Folder(spark, _new_path(spark, purpose)).address()
    # Spark supports bucketing only for catalog tables. Dropping the external table keeps its files.
    try:
        with _enable_shuffle_cleanup(spark):
            writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def stored_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a large table that is only needed inside the ``with`` block."""
    with scratch_folder(df.sparkSession, purpose) as path:
        yield write_and_reload(df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that :func:`materialize` wrote inside the ``with`` block."""
    with scratch_folder(spark, "working-tables") as folder:
        token = _working_folder.set(folder)
        try:
            yield
        finally:
            _working_folder.reset(token)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a document even if ``doc_id`` is null or not unique.

    Rows with the same id and text are duplicates of one document. Keys sort by id, nulls first.
    """
    parts = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}
    # Make the fields nullable to match a materialized key. A cast between the two forces a shuffle.
    fields = (F.nullif(part, F.lit(None)).alias(name) for name, part in parts.items())
    return F.struct(*fields).alias("key")


def seeded_document_hash(purpose: str, seed: int) -> Column:
    """Return a seeded 64-bit hash per document, deterministic across runs and partitionings."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), "doc_id", text_or_empty())


def row_as_struct() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row_struct(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Undo :func:`row_as_struct` and append ``added_cols``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(df["row"][name].alias(name) for name in passthrough_cols), *added_cols
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose ``key`` is in ``excluded_keys``.

    All columns are kept. Among duplicates that differ in other columns, the choice is deterministic.
    """
    tiebreaker = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).cast("string")
    keyed_df = docs.select(document_key(), row_as_struct(), tiebreaker.alias("others"))
    # Spark would push an anti join below the aggregate and then shuffle the texts twice.
    return (
        keyed_df.groupBy("key")
        .agg(F.min_by("row", "others").alias("row"))
        .join(excluded_keys.selectExpr("key", "true AS unwanted"), "key", "left")
        .filter("unwanted IS NULL")
        .select("row.*")
    )


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, using null-safe equality.

    This join also never reuses the partitioning of an upstream aggregate, which is just as
    important: Spark splits a skewed key across tasks only if both sides come directly from a shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return df.join(lookup_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number duplicate rows from 0. Counting and exploding avoids sending them all to one task."""
    columns, chunk_size = df.columns, _COPIES_PER_RUN
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_n"))
        .withColumn("_first", F.expr(f"explode(sequence(0L, _n - 1, {chunk_size}L))"))
        .repartition(*columns, "_first")
        .withColumn(
            output_col,
            F.expr(f"explode(sequence(_first, least(_first + {chunk_size}, _n) - 1))"),
        )
        .drop("_n", "_first")
    )
