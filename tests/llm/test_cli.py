"""End-to-end tests that chain the corpus CLI commands. All pages are synthetic."""

import pytest

from staylens.llm.cli import main
from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    document,
    replace_words,
    junk,
    prose,
)


@pytest.fixture
def given(table, tmp_path):
    """Return a function that writes a named input table as Parquet."""
    return lambda name, rows, schema: table(rows, schema).write.parquet(
        f"{tmp_path}/{name}"
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on named tables, naming the output after the command."""

    def run_command(command, *inputs, options=()):
        paths = [f"{tmp_path}/{name}" for name in (*inputs, command)]
        assert main([command, *paths, *options]) == 0
        return paths[-1]

    return run_command


def test_pipeline_extracts_text_from_archives(spark, given, run):
    urls = ["http://a.test/1", "http://b.test/2", "http://www.spam.test/3"]
    text = " ".join(prose(0, 400).split())
    given(
        "pages",
        [(i, url, f"<nav>Menu</nav><p>{text}") for i, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    given(
        "rules",
        [("block", "spam.test", "/")],
        "action string, host string, path string",
    )
    run("archive", "pages")
    run("unarchive", "archive")
    run("filter-urls", "unarchive", "rules")
    extracted_df = spark.read.parquet(run("extract", "filter-urls"))
    assert sorted(collect_rows(extracted_df.select("page_id", "text"))) == [
        (0, text),
        (1, text),
    ]


def test_pipeline_packs_and_shards_documents(spark, given, run):
    texts = [prose(i, 200) for i in range(30)] + [junk(i, 200) for i in range(30)]
    texts += [texts[0], replace_words(texts[1], {100}, "new")]
    given(
        "docs",
        [document(i, text, "ab"[i % 2]) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    given("labels", [(i, int(i < 30)) for i in range(60)], LABELS_SCHEMA)
    given("weights", [("a", 0), ("b", 1)], "source string, weight int")
    run("filter-quality", "docs", "labels")
    run("dedup", "filter-quality")
    deduplicated_df = spark.read.parquet(run("near-dedup", "dedup"))
    assert sorted(collect_column(deduplicated_df, "doc_id")) == [*range(1, 30), 60]

    run("mix", "near-dedup", "weights")
    for command, options in {
        "pack": ["--capacity", "512"],
        "shard": ["--shards", "3"],
    }.items():
        result_df = spark.read.parquet(run(command, "mix", options=options))
        assert sorted(collect_column(result_df, "doc_id")) == sorted(
            [*range(1, 30, 2)] * 2
        )


def test_search_returns_nearest_neighbours(spark, given, run):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    given("vectors", vectors, "vec_id bigint, embedding array<double>")
    result_df = spark.read.parquet(
        run("search", "vectors", "vectors", options=["-k", "1"])
    )
    assert sorted(collect_rows(result_df.select("query_id", "vec_id"))) == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_rejects_existing_output_path(spark, tmp_path, capsys):
    assert main(["dedup", str(tmp_path), str(tmp_path)]) == 2
    assert "exists already" in capsys.readouterr().err
