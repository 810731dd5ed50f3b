"""Prepare a text corpus step by step. Tables are Parquet, and every output is a new folder."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staylens.llm.exact_dedup import drop_exact_duplicates
from staylens.llm.jaccard_join import JaccardJoin, SimilarityConfig
from staylens.llm.mixing import SourceMixer
from staylens.llm.neighbours import nearest_neighbours
from staylens.llm.packing import pack_documents
from staylens.llm.quality import CoTrainingConfig, QualityClassifier
from staylens.llm.sharding import ShardLayout, write_shards
from staylens.llm.site_templates import extract_main_text
from staylens.llm.steps import temporary_tables, write_and_reload
from staylens.llm.url_filter import ALLOW, apply_url_rules
from staylens.llm.warc import read_pages, write_archives
from staylens.llm.words import token_count, word_count
from staylens.schema import InputError
from staylens.session import build_session
from staylens.sources.folders import Folder


def _size_column(args: argparse.Namespace) -> Column:
    return token_count(args.tokenizer) if args.tokenizer else word_count()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages (page_id, url, html) as Zstandard WARC archives."""
    write_archives(spark.read.parquet(args.input), args.output)


def _unarchive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read pages from Zstandard WARC archives, including revisit records."""
    write_and_reload(read_pages(spark, args.input), args.output)


def _filter_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the pages allowed by a table of URL rules (action, host, path)."""
    verdicts = apply_url_rules(
        spark.read.parquet(args.input), spark.read.parquet(args.rules)
    )
    write_and_reload(
        verdicts.filter(F.col("verdict") == ALLOW).drop("verdict"), args.output
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace each page's HTML with its main text."""
    write_and_reload(extract_main_text(spark.read.parquet(args.input)), args.output)


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a quality classifier on labels (doc_id, quality) and keep the accepted documents."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    classifier = QualityClassifier(
        docs, labels, settings=CoTrainingConfig(metadata=tuple(args.metadata))
    )
    write_and_reload(classifier.accepted(args.threshold), args.output)


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate documents by exact text."""
    write_and_reload(drop_exact_duplicates(spark.read.parquet(args.input)), args.output)


def _near_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document per near-duplicate cluster."""
    join = JaccardJoin(
        spark.read.parquet(args.input), SimilarityConfig(args.words, args.threshold)
    )
    write_and_reload(join.representatives(), args.output)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the nearest neighbours of each query in a table of vectors (vec_id, embedding)."""
    vectors = spark.read.parquet(args.input)
    queries = spark.read.parquet(args.queries)
    write_and_reload(nearest_neighbours(vectors, queries, args.k), args.output)


def _mix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Downsample or upsample documents to match a table of weights (source, weight)."""
    docs = spark.read.parquet(args.input)
    weights = spark.read.parquet(args.weights)
    mixer = SourceMixer(
        docs, weights, [args.budget], args.max_repeats, _size_column(args)
    )
    write_and_reload(mixer.documents(), args.output)


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack document chunks into training sequences."""
    write_and_reload(
        pack_documents(
            spark.read.parquet(args.input), args.capacity, _size_column(args)
        ),
        args.output,
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Shuffle documents into shards of roughly equal byte size."""
    write_shards(spark.read.parquet(args.input), args.output, ShardLayout(args.shards))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *other_inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in ("input", *other_inputs, "output"):
            subparser.add_argument(path_arg)
        return subparser

    add_command("archive", _archive)
    add_command("unarchive", _unarchive)
    add_command("filter-urls", _filter_urls, "rules")
    add_command("extract", _extract)
    quality = add_command("filter-quality", _filter_quality, "labels")
    quality.add_argument(
        "--threshold", type=float, default=0.5, help="the least score to keep"
    )
    quality.add_argument(
        "--metadata", nargs="*", default=CoTrainingConfig.metadata, metavar="COLUMN"
    )
    add_command("dedup", _dedup)
    near_dedup = add_command("near-dedup", _near_dedup)
    near_dedup.add_argument(
        "--words", type=int, default=SimilarityConfig.n_words, help="words in a shingle"
    )
    near_dedup.add_argument(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )
    add_command("search", _search, "queries").add_argument("-k", type=int, default=5)
    mix = add_command("mix", _mix, "weights")
    mix.add_argument(
        "--budget", type=float, default=1.0, help="size, as a share of the corpus"
    )
    mix.add_argument("--max-repeats", type=int, default=3)
    pack = add_command("pack", _pack)
    pack.add_argument(
        "--capacity", type=int, required=True, help="the size of a sequence"
    )
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)
    for cmd in (mix, pack):
        cmd.add_argument(
            "--tokenizer", help="count tokens under this file, and not words"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        if Folder(spark, args.output).exists():
            raise InputError(f"the output {args.output} exists already")
        with temporary_tables(spark):
            args.action(spark, args)
    except InputError as error:
        print(f"staylens.llm: {error}", file=sys.stderr)
        return 2
    return 0
