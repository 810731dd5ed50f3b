"""Read and write the Parquet tables of a data folder, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.schema import TABLES
from staylens.sources.folders import Folder, overwrite_writer


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schema.TABLES`` without a schema inference job. All columns are nullable."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write a Parquet table, replacing any existing one, and return the written data.

    If ``folder_per`` is given, the output is partitioned by that column and each partition can be
    read as its own table. This splits the rows into disjoint tables in a single pass.
    """
    overwrite_writer(df, path, folder_per).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
