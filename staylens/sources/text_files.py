"""Read and write CSV with headers and JSON Lines, using options that preserve values round-trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from staylens.functions.cells import quoted
from staylens.sources.csv_quoting import require_valid_quoting
from staylens.sources.folders import overwrite_writer

# Keeps each output file small enough to be read back by a single task.
ROWS_PER_CSV_FILE = 500_000

# RFC 4180 quoting. Trimming is disabled because a single space is a valid value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, multiline: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. Empty fields become null.

    By default each line is one record, even if malformed, and files of any size can be split across
    tasks. An unclosed quote consumes only the rest of its line. Short rows are padded with nulls,
    long rows are truncated and blank lines are skipped. Lines may end in LF, CRLF or CR.

    With ``multiline``, quoted fields may contain line breaks. Each file is then read by one task,
    and is rejected if its quotes or line endings could cause records to be merged.

    Columns are strings unless ``infer_types`` is set. A mismatched header fails the read instead of
    being matched by position; use :mod:`staylens.operators.deliveries` to read such folders.
    """
    if multiline:
        require_valid_quoting(spark, path)
    options = {
        "inferSchema": infer_types,
        "multiLine": multiline,
        "enforceSchema": False,
    }
    return spark.read.csv(path, **options, **_CSV_OPTIONS)


def file_order_key(df: DataFrame) -> Column:
    """Return a sort key of file path and row position. ``df`` must be read directly from files."""
    metadata = df.metadataColumn("_metadata")
    block_columns = (
        metadata[name].alias(name) for name in ("file_path", "file_block_start")
    )
    return F.struct(*block_columns, F.monotonically_increasing_id().alias("id"))


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write a folder of CSV files with headers, replacing any previous output."""
    writer = overwrite_writer(df, path, folder_per).option(
        "maxRecordsPerFile", ROWS_PER_CSV_FILE
    )
    writer.csv(path, **_CSV_OPTIONS)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` using its original schema."""
    return spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)


def _json_value(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(field.name)


def json_object(schema: StructType) -> Column:
    """Serialize the columns as one JSON object, keeping null fields.

    NaN and infinity become null because JSON cannot represent them.
    """
    return F.to_json(F.struct(*map(_json_value, schema)), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write the rows as JSON Lines, replacing any previous output."""
    overwrite_writer(df.select(json_object(df.schema)), path).text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with the given schema, keeping each raw line in ``json_text``."""
    lines_df = spark.read.text(path).toDF("json_text")
    return lines_df.withColumn("row", F.from_json("json_text", schema)).select(
        "row.*", "json_text"
    )
