"""Apply URL allow and block rules using Bloom filter cascades instead of a join.

A rule is a host and a path. It matches that host and all its subdomains if the URL's path starts
with the rule's path. The longest matching rule takes precedence, with ties going to the longer host.

A URL's candidate keys are its host suffixes concatenated with its path prefixes, at the lengths
used by the rules. One cascade tests whether a key is a rule, and is exact over the candidate keys
of all URLs. A second, built over the rules only, tests whether it blocks. Pages are never shuffled.

Edge cases: a URL that matches no rule is allowed, as is a null URL or one without a host. A rule
listed as both allow and block blocks. Duplicate rows get the same verdict, input columns named like
the added ones are replaced, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal
from staylens.llm.bloom_cascade import BloomCascade
from staylens.llm.steps import (
    materialize,
    text_or_empty,
    unpack_row_struct,
    row_as_struct,
)
from staylens.llm.urls import extract_host, lower_ascii, extract_path
from staylens.schema import InputError

ALLOW = "allow"
BLOCK = "block"

# A cascade is serialized with every task, so longer lists are applied in shards of about this size.
RULES_PER_CASCADE = 2_000_000


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(action, host, path)`` tuples."""
    records = [dict(zip(("action", "host", "path"), rule)) for rule in rules]
    rules_array = complex_literal(
        records, "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules into ``key``, ``n_labels``, ``path_length`` and ``blocks``."""
    rules = rules.select(
        "action",
        lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    is_valid = f"action IN ('{ALLOW}', '{BLOCK}') AND host RLIKE '^[^/]+$' AND path RLIKE '^(/|$)'"
    if invalid := rules.filter(f"({is_valid}) IS NOT TRUE").first():
        raise InputError(
            f"a rule allows or blocks a host, and its path starts with /: {invalid}"
        )
    return rules.groupBy(
        F.concat("host", "path").alias("key"),
        F.size(F.split("host", "[.]")).alias("n_labels"),
        F.length("path").alias("path_length"),
    ).agg(F.bool_or(F.col("action") == BLOCK).alias("blocks"))


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return the rule keys that could match a row's ``host`` and ``path``."""
    label_counts, path_lengths = (
        complex_literal(sorted(values), "array<int>")
        for values in rules.agg(
            F.collect_set("n_labels"), F.collect_set("path_length")
        ).first()
    )

    def build_keys(n_labels: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        )
        return F.transform(path_lengths, lambda n: F.concat(suffix, F.left("path", n)))

    return F.array_distinct(F.flatten(F.transform(label_counts, build_keys)))


def _best_match(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the best matching rule as a struct that sorts by precedence, or null if none match."""
    keys = _candidate_rule_keys(rules)
    rule_cascade = BloomCascade.build(rules, urls.select(F.explode(keys).alias("key")))
    block_cascade = BloomCascade.build(rules.filter("blocks"), rules)

    def build_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            block_cascade.contains(key).alias("blocks"),
        )

    return F.array_max(F.transform(F.filter(keys, rule_cascade.contains), build_match))


def apply_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` or null, and ``verdict`` for each ``url``.

    ``rules`` has the columns ``action``, ``host`` and ``path``. ``pages`` is read more than once
    and must return the same URLs each time, since the cascades are exact only for those URLs.
    """
    rules = materialize(_deduplicate_rules(rules), "rules")
    df = pages.select(
        row_as_struct(), extract_host().alias("host"), extract_path().alias("path")
    )
    urls = df.drop("row")
    df = df.withColumn("best", F.lit(None))
    n_shards = max(1, math.ceil(rules.count() / RULES_PER_CASCADE))
    for shard in range(n_shards):
        match = _best_match(
            urls, rules.filter(F.pmod(F.hash("key"), F.lit(n_shards)) == shard)
        )
        previous_df = materialize(df, "judged") if shard else df
        df = previous_df.withColumn("best", F.greatest("best", match))
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    result_df = df.withColumns({"rule": F.col("best.rule"), "verdict": verdict})
    return unpack_row_struct(result_df, ["host", "path", "rule", "verdict"])
