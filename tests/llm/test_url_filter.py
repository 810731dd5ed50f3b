"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.llm import url_filter
from staylens.llm.bloom_cascade import BloomCascade
from staylens.llm.queries import URL_RULES
from staylens.llm.url_filter import apply_url_rules, create_rules_df
from staylens.schema import InputError
from tests.compare import collect_column, get_executed_plan, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns


def judged(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, action)
        for action, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def assert_expected_verdicts(verdicts, urls, rules):
    actual = collect_rows(verdicts.select("url", "host", "path", "rule", "verdict"))
    assert Counter(actual) == Counter(judged(url, rules) for url in urls)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    cascade = BloomCascade.build(universe.filter("id % 30 = 0"), universe)
    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.levels[0].passes(F.col("key"))).count() > 2500
    matched_ids = collect_column(universe.filter(cascade.contains(F.col("key"))), "id")
    assert sorted(matched_ids) == list(range(0, 60_000, 30))


def test_edge_case_urls_are_classified_without_join_shuffle_or_python_udf(spark, table):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "x://com/",
        "x://net/es",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a",
        "x://a.www.example.com/en/",
        "x://wwwexample.com/en/",
    ]
    urls += ["x://m.example.com/en/"] * 3 + [
        "x://example.com/EN/",
        "x://example.com:80/en/",
    ]
    urls += [
        "x://É.net/fr/?a#b",
        "x://a.net?/fr/",
        "x://a.org/?u=x://net/fr/",
        "x://.net/es/\n",
    ]
    urls += ["x://" + "a." * 50_000 + "net/es/" + "b/" * 50_000]
    pages = with_conflicting_columns(table(zip(urls), "url string"))
    verdicts = apply_url_rules(pages, create_rules_df(spark, URL_RULES))
    assert_expected_verdicts(verdicts, urls, URL_RULES)
    assert Counter(verdicts.columns) == Counter(
        {"url", *CONFLICTING_COLUMNS, "path", "rule", "verdict"}
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(verdicts))


def test_large_rule_list_is_applied_in_batches(spark, table, monkeypatch):
    monkeypatch.setattr(url_filter, "RULES_PER_CASCADE", 250)
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "d", "e"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(3000)]
    assert_expected_verdicts(
        apply_url_rules(table(zip(urls), "url string"), create_rules_df(spark, rules)),
        urls,
        rules,
    )


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), (["x://a.com/"], [])])
def test_empty_tables(spark, table, urls, rules):
    assert_expected_verdicts(
        apply_url_rules(table(zip(urls), "url string"), create_rules_df(spark, rules)),
        urls,
        rules,
    )


@pytest.mark.parametrize(
    "rule", [("deny", "com", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rule(spark, table, rule):
    with pytest.raises(InputError, match="a rule"):
        apply_url_rules(table([], "url string"), create_rules_df(spark, [rule]))
