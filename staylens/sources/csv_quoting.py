"""Validate that CSV files are safe to read in multiline mode.

In that mode, an unclosed quote or an unexpected line ending would silently merge all later records
into one. Whether a line starts inside a quoted field depends on the preceding quotes, so each task
summarizes its lines for both starting states, and only those summaries are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.csv_text import BYTE_ORDER_MARK
from staylens.schema import InputError

_OPEN_FIELD = '"[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'[^",\r]*+'
_SOUND_LINE = (
    f'^{BYTE_ORDER_MARK}?(?:(?:{_OPEN_FIELD}"|{_UNQUOTED_FIELD}),)*+'
    rf'(?:{_OPEN_FIELD}"?|{_UNQUOTED_FIELD})\r?\z'
)
_SUMMARY_SCHEMA = """file string, block bigint, id bigint, inside boolean, flips bigint,
    n_unsound bigint, n_crlf bigint, n_lf bigint, ends_in_lf boolean"""


def _summarize_quoting(lines: DataFrame) -> DataFrame:
    """Summarize each chunk of a file's lines twice: starting inside and outside a quoted field."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            summaries = []
            for block_key, chunk in batch.groupby(["file", "block"]):
                for starts_inside in (False, True):
                    ends_inside = (chunk.flips.cumsum() % 2 == 1) ^ starts_inside
                    is_valid = np.where(
                        ends_inside ^ chunk.flips, chunk.if_inside, chunk.if_outside
                    )
                    crlf, lf = chunk.crlf & ~ends_inside, ~chunk.crlf & ~ends_inside
                    counts = (mask.sum() for mask in (chunk.flips, ~is_valid, crlf, lf))
                    summaries.append(
                        (
                            *block_key,
                            chunk.id.min(),
                            starts_inside,
                            *counts,
                            lf.iloc[-1],
                        )
                    )
            yield pd.DataFrame(summaries)

    # A line without quotes is invalid only outside a quoted field and with a CR before its end.
    line = F.col("value")
    has_no_quotes = ~line.contains('"')
    has_embedded_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS flips"""
        ),
        line.endswith("\r").alias("crlf"),
        F.when(has_no_quotes, ~has_embedded_cr)
        .otherwise(line.rlike(_SOUND_LINE))
        .alias("if_outside"),
        (has_no_quotes | F.concat(F.lit('"'), line).rlike(_SOUND_LINE)).alias(
            "if_inside"
        ),
    ).mapInPandas(summarize, _SUMMARY_SCHEMA)


def require_valid_quoting(spark: SparkSession, path: str) -> None:
    """Refuse a file with a stray or unclosed quote, or whose records end in different ways."""
    file_window = Window.partitionBy("file").orderBy("block", "id")
    starts_inside = (
        F.expr("sum(if(inside, flips, 0))").over(file_window) - F.col("flips")
    ) % 2 == 1
    # An unterminated last line is indistinguishable from one that ends in LF.
    n_lf = "sum(n_lf) - int(max_by(ends_in_lf, struct(block, id)))"
    error_expr = f"""CASE WHEN sum(n_unsound) + sum(flips) % 2 > 0 THEN 'a stray or unclosed quote'
        WHEN sum(n_crlf) > 0 AND {n_lf} > 0 THEN 'mixed line ends' END"""
    first_error = (
        _summarize_quoting(spark.read.text(path, lineSep="\n"))
        .withColumn("starts_inside", starts_inside)
        .where("inside = starts_inside")
        .groupBy("file")
        .agg(F.expr(error_expr).alias("fault"))
        .where("fault IS NOT NULL")
        .orderBy("file")
        .first()
    )
    if first_error:
        raise InputError(
            f"{first_error.file} has {first_error.fault}, so its fields cannot span lines"
        )
