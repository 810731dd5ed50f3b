"""Read incoming CSV files, parsing each with its own header.

Spark's CSV reader applies one header to all files, but incoming files vary in column order and may
omit columns. They are therefore read as lines (``file_name``, ``line_no``, ``line_text``) and each
line is joined to its file's header. No file has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.functions.csv_text import BYTE_ORDER_MARK, split_fields
from staylens.functions.literals import complex_literal
from staylens.operators.lookups import lookup_join
from staylens.operators.ordering import number_rows
from staylens.sources.tables import has_table, read_table
from staylens.sources.workspace import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, numbered from 1 within each file.

    A large file is read in blocks by many tasks. Each task numbers its own lines, and only the
    per-block counts are shuffled to compute the offset of each block.
    """
    lines = materialize(
        spark.read.text(folder).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select("file_name", "block", (last_line_no - F.col("last_id")).alias("shift"))
    )
    joined_df = lookup_join(lines, materialize(block_offsets), ["file_name", "block"])
    return joined_df.selectExpr("file_name", "id + shift AS line_no", "line_text")


def _missing_columns(columns: Sequence[str]) -> Column:
    return F.array_except(complex_literal(list(columns), "array<string>"), "names")


class Delivery:
    """A set of CSV files. Blank lines are skipped; a file's first non-blank line is its header.

    ``headers`` has one row per file, with the column names in the array ``names``.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines.filter("trim(line_text) != ''")
        header = F.regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")
        self.headers = materialize(
            self._lines.groupBy("file_name")
            .agg(
                F.min("line_no").alias("header_line_no"),
                F.min_by("line_text", "line_no").alias("header"),
            )
            .select("file_name", "header_line_no", split_fields(header).alias("names"))
        )

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Delivery:
        """Load a batch from the folder's ``scoring_lines`` table, falling back to its raw files."""
        if has_table(spark, folder, "scoring_lines"):
            return cls(read_table(spark, folder, "scoring_lines"))
        return cls(read_lines(spark, folder))

    def lacking(self, columns: Sequence[str]) -> DataFrame:
        """Return files whose header is missing any of ``columns``, listing those in ``lacking``."""
        files = self.headers.select(
            "file_name", _missing_columns(columns).alias("lacking")
        )
        return files.filter("size(lacking) > 0")

    def data_lines(
        self, columns: Sequence[str] = (), required: Sequence[str] = ()
    ) -> DataFrame:
        """Return the data lines with their ``fields`` and a string column for each of ``columns``.

        A value is null if its field is empty, the line is too short, or the header lacks the column.
        ``n_names`` is the header's column count. Files missing a ``required`` column are skipped.
        """
        indices = range(len(columns))
        headers = self.headers.filter(F.size(_missing_columns(required)) == 0)
        layouts = headers.withColumn(
            "wanted", complex_literal(list(columns), "array<string>")
        ).selectExpr(
            "file_name",
            "header_line_no",
            "size(names) AS n_names",
            *(
                f"int(array_position(names, wanted[{i}])) - 1 AS _at_{i}"
                for i in indices
            ),
        )
        field_exprs = [
            f"nullif(get(fields, _at_{i}), '') AS {quoted(c)}"
            for i, c in enumerate(columns)
        ]
        return (
            lookup_join(self._lines, layouts, ["file_name"])
            .filter("line_no > header_line_no")
            .withColumn("fields", split_fields(F.col("line_text")))
            .selectExpr(*self._lines.columns, "fields", "n_names", *field_exprs)
        )


def with_row_no(data_lines: DataFrame) -> DataFrame:
    """Add ``row_no``: each line's zero-based index among its file's rows in ``data_lines``."""
    numbered_df = number_rows(data_lines, ["file_name", "line_no"]).rows
    file_offsets = materialize(
        numbered_df.groupBy("file_name").agg(F.min("row_no").alias("_start"))
    )
    joined_df = lookup_join(numbered_df, file_offsets, ["file_name"])
    return joined_df.withColumn("row_no", F.expr("row_no - _start")).drop("_start")
