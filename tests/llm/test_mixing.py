"""Test source mixing against exact redistributed targets and a full sort by sampling hash."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from staylens.llm.mixing import SourceMixer
from staylens.llm.queries import build_cyclic_weights
from staylens.llm.steps import seeded_document_hash
from tests.compare import collect_column, get_executed_plan, collect_rows
from tests.llm.corpus import edge_case_documents, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if rate * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_edge_cases_meet_redistributed_targets(odd_docs):
    sizes = Counter()
    for _, text, _, source, _ in edge_case_documents():
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = exact_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )

    mixer = SourceMixer(odd_docs, build_cyclic_weights(odd_docs))
    ledger = mixer.ledger().collect()
    assert len(ledger) == len(edge_case_documents())
    for source, target in targets.items():
        rows = [row for row in ledger if row.source == source]
        assert all(
            row.source_size == sizes[source] and 0 <= row.copies <= 3 for row in rows
        )
        assert [row.target for row in rows] == pytest.approx(
            [float(target)] * len(rows)
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 0.5
        )

    mixed_df = mixer.documents()
    assert mixed_df.columns == odd_docs.columns
    assert Counter(collect_column(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in ledger for _ in range(row.copies)
    )
    repartitioned_ledger = SourceMixer(
        odd_docs.repartition(5), build_cyclic_weights(odd_docs)
    ).ledger()
    assert Counter(collect_rows(repartitioned_ledger)) == Counter(map(tuple, ledger))


def test_threshold_samples_match_full_sort_and_nest_across_budgets(spark, table):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 4 = 0, 'rare', 'hot') AS source",
        "1 + id % 7 AS n",
    )
    weights = table([("rare", 1.0), ("hot", 1.0)], WEIGHTS_SCHEMA)
    mixer = SourceMixer(docs, weights, budgets=[0.1, 0.6, 4.0], size=F.col("n"))
    sorted_rows = docs.orderBy(
        F.shiftrightunsigned(seeded_document_hash("mix", 42), 4)
    ).collect()
    assert not re.search("Sort|Python|Arrow", get_executed_plan(mixer.documents()))

    small, medium, large = (
        Counter(collect_column(mixer.documents(budget), "doc_id"))
        for budget in (0.1, 0.6, 4.0)
    )
    assert small < medium < large == Counter(dict.fromkeys(range(30_000), 3))
    for actual, budget in ((small, 0.1), (medium, 0.6)):
        target, expected = (
            round(budget * sum(row.n for row in sorted_rows) / 2),
            Counter(),
        )
        for source in ("rare", "hot"):
            rows = [row for row in sorted_rows if row.source == source] * 3
            end_offsets = accumulate(row.n for row in rows)
            expected.update(
                row.doc_id
                for row, end in zip(rows, end_offsets)
                if end - row.n / 2 <= target
            )
        assert actual == expected


def test_sources_without_weight_or_words_are_not_sampled(table):
    rows = [
        (1, "a b", "x"),
        (2, "a b", "unlisted"),
        (3, None, "empty"),
        (4, "a b", "zero"),
    ]
    weights = table(
        [("x", 1.0), ("empty", 5.0), ("zero", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    ledger = SourceMixer(
        table(rows, "doc_id bigint, text string, source string"), weights
    ).ledger()
    assert collect_column(ledger.orderBy("doc_id"), "taken") == [6, 0, 0, 0]


def test_empty_input_returns_empty_mix(no_docs):
    assert SourceMixer(no_docs, build_cyclic_weights(no_docs)).documents().count() == 0
