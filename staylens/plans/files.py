"""Ingestion and export jobs: delivered CSV files, typed extracts, CSV and JSON exports.

The CSV ingestion jobs accept either a data directory containing the ``scoring_lines`` table or a
directory of raw CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import (
    is_invalid_label,
    is_unreadable,
    label,
    null_if_placeholder,
)
from staylens.functions.csv_text import FIELD_TYPES, infer_type_index
from staylens.functions.literals import complex_literal
from staylens.operators.cleaning import input_values
from staylens.operators.deliveries import Delivery
from staylens.schema import CHURN_SPEC, INPUTS, LABEL, NUMERIC_INPUTS, SATISFACTION
from staylens.sources.tables import read_table, write_table
from staylens.sources.text_files import (
    read_json_lines,
    read_typed_csv,
    write_csv,
    write_json_lines,
)
from staylens.sources.workspace import resolve_output_folder

DECLARED_COLUMNS = ("customer_id", *INPUTS, LABEL)
DELIVERED_COLUMNS = (*DECLARED_COLUMNS, SATISFACTION)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV data lines as string columns, mapping fields by each file's header."""
    lines = Delivery.at(spark, data_dir).data_lines(DELIVERED_COLUMNS)
    return lines.select("file_name", *DELIVERED_COLUMNS)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and column.

    Placeholders count as values here, so a single ``_`` makes the column a string.
    """
    batch = Delivery.at(spark, data_dir)
    header_columns = (
        batch.headers.select(
            "file_name", F.posexplode("names").alias("position", "column_name")
        )
        .filter("column_name != ''")
        .groupBy("file_name", "column_name")
        .agg(F.min("position").alias("position"))
    )
    field_stats = (
        batch.data_lines()
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .filter("field != ''")
        .groupBy("file_name", "position")
        .agg(
            F.count("*").alias("n_values"),
            F.max(infer_type_index(F.col("field"))).alias("width"),
        )
    )
    type_names = complex_literal(list(FIELD_TYPES), "array<string>")
    return header_columns.join(field_stats, ["file_name", "position"], "left").select(
        "file_name",
        "column_name",
        F.zeroifnull("n_values").alias("n_values"),
        F.get(type_names, F.zeroifnull("width")).alias("inferred_type"),
    )


def parse_typed_lines(batch: Delivery) -> DataFrame:
    """Cast each data line to the declared schema and flag malformed lines.

    A non-missing value that is invalid for its type becomes null and counts in ``n_bad_cells``. A
    line is ``quarantined`` if it has such a value or its field count differs from the header's.
    """
    raw_id = F.col("customer_id")
    is_valid_id = raw_id.rlike(r"^[0-9]{1,18}\z")
    invalid_flags = F.array(
        null_if_placeholder("customer_id").isNotNull() & ~is_valid_id,
        *map(is_unreadable, NUMERIC_INPUTS),
        is_invalid_label(LABEL),
    )
    lines = batch.data_lines(DECLARED_COLUMNS)
    typed_columns = {
        "customer_id": F.when(is_valid_id, raw_id.try_cast("bigint")),
        **input_values(lines, CHURN_SPEC),
        LABEL: label(LABEL),
        "n_bad_cells": F.size(F.array_remove(invalid_flags, False)),
    }
    return (
        lines.withColumns(typed_columns)
        .withColumn("quarantined", F.expr("n_bad_cells > 0 OR size(fields) != n_names"))
        .select("file_name", "line_no", *typed_columns, "line_text", "quarantined")
    )


def csv_typed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into a typed table and a quarantine table, and return the rows of both.

    The tables are the partitions ``quarantined=false`` and ``quarantined=true``. Only quarantined
    rows keep the raw line text, so that they can be repaired.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "typed-lines")
    lines = parse_typed_lines(Delivery.at(spark, data_dir))
    lines = lines.withColumn("line_text", F.expr("if(quarantined, line_text, NULL)"))
    stored = write_table(lines, output_dir, "quarantined")
    return stored.drop("line_text")


def typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed extract with its declared schema, in which every column is nullable."""
    return read_table(spark, data_dir, "typed_customers")


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training table as CSV and read it back.

    The round trip is lossless, except that CSV cannot distinguish empty strings from nulls.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "customers-csv")
    customers = read_table(spark, data_dir, "churn_source")
    write_csv(customers, output_dir)
    return read_typed_csv(spark, output_dir, customers.schema)


def json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the typed extract as JSON Lines, and return each line with its parsed values."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "customers-json")
    customers = typed_source(spark, data_dir)
    write_json_lines(customers, output_dir)
    return read_json_lines(spark, output_dir, customers.schema)
