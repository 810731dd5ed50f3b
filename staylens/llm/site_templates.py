"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed element subtrees, which are counted per host.
A subtree that appears on many of a host's pages is treated as template, regardless of its markup,
and removed from all of them. Elements marked up as menus, ads, comments or similar boilerplate are
removed even if they differ between pages.

Edge cases: a null or empty page yields empty text, and malformed markup is parsed best-effort.
Pages without a host have no template. Duplicate pages count once, so a frequently fetched article
is not mistaken for a template; each duplicate still gets an output row. Existing columns with the
same names as added ones are replaced, and empty input produces an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.llm.html_blocks import read_page
from staylens.llm.steps import null_safe_join, materialize, unpack_row_struct
from staylens.llm.urls import extract_host
from staylens.llm.words import map_texts
from staylens.schema import InputError

_PARSED_SCHEMA = (
    "blocks array<string>, subtrees array<struct<hash: bigint, first: int, last: int>>"
)
_SUBTREE_TYPE = pa.struct(
    [("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]
)

_DELETED_BLOCKS = """flatten(transform(
    filter(subtrees, subtree -> array_contains(template, subtree.hash)),
    subtree -> sequence(subtree.first, subtree.last)))"""
_KEPT_BLOCKS = f"""transform(
    array_except(transform(blocks, (block, i) -> i), {_DELETED_BLOCKS}), i -> blocks[i])"""

# Minimum z-score of a subtree's page count relative to the count expected from ``min_share``.
_EVIDENCE = 2


def _parse_pages(pages: pa.Array) -> list[pa.Array]:
    blocks, subtrees = zip(*map(read_page, pages.to_pylist()))
    return [
        pa.array(blocks, pa.list_(pa.string())),
        pa.array(subtrees, pa.list_(_SUBTREE_TYPE)),
    ]


def _detect_templates(parsed: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return the hashes of each host's recurring subtrees.

    Each list's length is bounded by the average subtree count per page divided by ``min_share``.
    """
    hashes = F.array_distinct("subtrees.hash").alias("hashes")
    pages = parsed.filter("host != ''").select("host", hashes).distinct()
    page_counts = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    subtree_counts = (
        pages.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    expected = min_share * F.col("n_pages")
    return (
        null_safe_join(
            subtree_counts.filter(F.col("count") >= min_pages), page_counts, ["host"]
        )
        .filter(
            F.col("count") >= expected + _EVIDENCE * F.sqrt(expected * (1 - min_share))
        )
        .groupBy("host")
        .agg(F.collect_list("hash").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.5
) -> DataFrame:
    """Replace ``html`` with its main ``text`` and ``n_chars``. The host is taken from ``url``.

    A subtree is part of the template if it appears on at least ``min_pages`` of its host's pages
    and on significantly more than ``min_share`` of them. A crawl only samples a site, so a few
    articles may share a line by chance. The defaults require 4 of 4 pages, 7 of 8, 60 of 100 or
    532 of 1,000.

    HTML character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise InputError(
            "a template recurs on two pages or more, and on a share in (0, 1]"
        )
    passthrough = F.struct(*(quoted(name) for name in pages.columns if name != "html"))
    raw_pages = pages.select(
        passthrough.alias("row"),
        extract_host().alias("host"),
        F.col("html").alias("text"),
    )
    parsed = materialize(
        map_texts(raw_pages, _parse_pages, _PARSED_SCHEMA), "parsed-pages"
    )
    templates = materialize(
        _detect_templates(parsed, min_pages, min_share), "templates"
    )
    texts = (
        parsed.join(templates, "host", "left")
        .withColumn("text", F.array_join(F.expr(_KEPT_BLOCKS), "\n\n"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    return unpack_row_struct(texts, ["text", "n_chars"])
