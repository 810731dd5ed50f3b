"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

The global shingle ordering is split into fragments, and each document into one segment per
fragment. A pair's overlap is computed per fragment and then summed, so no task compares two whole
documents (Rong et al., *Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics*, 2017).

Only candidate pairs that could reach the threshold are verified. All of these filters are lossless:

1. A document is pruned if its leading fragments already contain too many shingles unique to it.
2. Documents with identical shingle sets are deduplicated into one node.
3. Prefix and positional filters: two nodes must share one of their rarest shingles, and both must
   have enough shingles remaining after it.
4. Bitmap filter: the Hamming distance between their parity bitmaps must not exceed the largest
   symmetric difference the threshold allows.

Edge cases: a text shorter than the shingle size yields a single shingle of all its words. A null
text or one without words has no shingles and matches nothing. Rows with null or duplicate ids are
still processed. Other columns are ignored or passed through, and empty input gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.components import connected_components, with_component
from staylens.llm.shingles import PARITY_WORDS, build_shingle_sets
from staylens.llm.steps import (
    document_key,
    exclude_documents,
    null_safe_join,
    materialize,
    materialize_bucketed,
    stored_for_now,
)
from staylens.schema import InputError

# Approximate number of nodes per salt bucket when joining on a frequent shingle.
_HOLDERS_PER_LOT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``n_words``-grams is >= ``threshold``."""

    n_words: int = 5
    threshold: float = 0.8
    n_fragments: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.n_words, self.n_fragments) < 1:
            raise InputError(
                "the threshold lies in (0, 1]; words and fragments are positive"
            )

    def is_reached(self, overlap: Column, union_size: Column) -> Column:
        """Check the threshold using integer arithmetic, so a pair exactly at it still matches."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union_size * ratio.numerator

    def sets_of(self, docs: DataFrame) -> DataFrame:
        return build_shingle_sets(docs, self.n_words, self.n_fragments)


def _loners(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, n)`` for documents with too many unshared shingles to match any other.

    Scans enough fragments to prune a document when half of its shingles occur nowhere else. All
    other documents stay in the join, as do those without a unique, non-null id.
    """
    n_leading = max(1, math.ceil(2 * (1 - config.threshold) * config.n_fragments))
    leading_shingles = F.explode(F.flatten(F.slice("segments", 1, n_leading))).alias(
        "shingle"
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1")
    return (
        config.sets_of(docs.select("doc_id", "text"))
        .select("doc_id", "n", leading_shingles)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.max("doc_id").alias("doc_id"),
            F.max("n").alias("n"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "n")
        .agg(F.count("*").alias("own"))
        .filter(~config.is_reached(F.col("n") - F.col("own"), F.col("n")))
        .join(unique_ids, "doc_id", "left_semi")
        .select("doc_id", "n")
    )


def _filter_nodes(nodes: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Semi-join ``nodes`` to ``node_ids``, which grows with the corpus and so is never broadcast."""
    return nodes.join(
        node_ids.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
    )


def _prefixes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: its rarest shingles that also occur in another node.

    The rarest shingle shared by a matching pair is always in both prefixes. ``remaining`` counts
    the node's shingles from the current one through its most frequent.
    """
    postings = nodes.select("node", F.explode(F.flatten("segments")).alias("shingle"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    with stored_for_now(
        postings.groupBy("shingle").count().filter("count > 1"), "counts"
    ) as counts:
        prefixes = (
            postings.join(counts, "shingle")
            .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
            .join(nodes.select("node", "n", "parity"), "node")
            .filter(config.is_reached(F.col("remaining"), F.col("n")))
        )
        return materialize(prefixes.drop("count"), "prefixes")


def _deduplicate_sets(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-``node`` mapping and the distinct sets. Each empty set gets its own node."""
    numbered_sets = shingle_sets.withColumn("row_no", F.monotonically_increasing_id())
    with stored_for_now(numbered_sets, "shingle-sets") as rows:
        node_ids = (
            rows.filter("n > 0").groupBy("set_hash").agg(F.min("row_no").alias("node"))
        )
        members = null_safe_join(rows, node_ids, ["set_hash"], "left")
        nodes = _filter_nodes(rows.withColumnRenamed("row_no", "node"), node_ids)
        return (
            materialize(
                members.selectExpr("key", "n", "coalesce(node, row_no) AS node"),
                "members",
            ),
            materialize_bucketed(
                nodes.select("node", "n", "segments", "parity"), "node", "distinct-sets"
            ),
        )


class JaccardJoin:
    """Find near-duplicate rows in ``docs``, which must have ``doc_id`` and ``text`` columns."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self._docs, self._similarity = docs, config
        texts = docs.select("doc_id", "text")
        self._loners = materialize(_loners(texts, config), "loners")
        # The pruned ids grow with the corpus, so never broadcast them. A hash join avoids a sort.
        candidate_docs = texts.join(
            self._loners.hint("shuffle_hash"), "doc_id", "left_anti"
        )
        shingle_sets = config.sets_of(candidate_docs.select(document_key(), "text"))
        self._members, self._nodes = _deduplicate_sets(shingle_sets)
        self._prefixes = _prefixes(self._nodes, config)

    def _segments_at(self, pairs: DataFrame, side: str) -> DataFrame:
        """Return the segments of the nodes on one side of ``pairs``. No other sets are shuffled."""
        nodes = _filter_nodes(self._nodes, pairs.select(F.col(side).alias("node")))
        segments = nodes.select("node", F.posexplode("segments"))
        return segments.toDF(side, "fragment", f"segment_{side}")

    def _linked(self, candidates: DataFrame) -> DataFrame:
        """Return the verified matches among prefix entries ``x`` and ``y`` that share a shingle."""
        meets_threshold = self._similarity.is_reached
        total_size = F.col("x.n") + F.col("y.n")
        hamming = sum(
            F.expr(f"bit_count(x.parity[{i}] ^ y.parity[{i}])")
            for i in range(PARITY_WORDS)
        )
        max_overlap = F.least(
            "x.remaining", "y.remaining", F.shiftright(total_size - hamming, 1)
        )
        pairs = candidates.filter(
            meets_threshold(max_overlap, total_size - max_overlap)
        ).select(
            F.greatest("x.node", "y.node").alias("a"),
            F.least("x.node", "y.node").alias("b"),
            total_size.alias("total"),
        )
        pairs = materialize(pairs.distinct(), "pairs")
        partial_overlaps = (
            null_safe_join(pairs, self._segments_at(pairs, "a"), ["a"])
            .join(self._segments_at(pairs, "b"), ["b", "fragment"])
            .withColumn("partial", F.size(F.array_intersect("segment_a", "segment_b")))
        )
        return (
            partial_overlaps.groupBy("a", "b", "total")
            .agg(F.sum("partial").alias("shared"))
            .selectExpr("a", "b", "shared", "total - shared AS union")
            .filter(meets_threshold(F.col("shared"), F.col("union")))
        )

    def _meet_hubs(self) -> DataFrame:
        """Pair each node containing a shingle with its hub, the one with fewest rarer shingles."""
        entries = self._prefixes.select("shingle", F.struct("*").alias("x"))
        hub = F.min_by("x", F.struct(F.col("x.n") - F.col("x.remaining"), "x.node"))
        hubs = entries.groupBy("shingle").agg(hub.alias("y"))
        return null_safe_join(entries, hubs, ["shingle"]).filter("x.node != y.node")

    @staticmethod
    def _meet_across(entries: DataFrame) -> DataFrame:
        """Generate candidate pairs of nodes that share a shingle but are in different components.

        Nodes in a shingle's largest component appear only on the lookup side of the join, so they
        are never paired with each other, however large the component is.
        """
        shared_shingles = (
            entries.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("component", F.struct("count", "component")).alias("largest"),
                F.ceil(F.sum("count") / _HOLDERS_PER_LOT).alias("n_lots"),
                F.count("*").alias("n_components"),
            )
            .filter("n_components > 1")
        )
        postings = materialize(
            null_safe_join(entries, shared_shingles, ["shingle"]), "holders"
        )
        replicated = postings.filter("component != largest").selectExpr(
            "shingle", "struct(*) AS x", "explode(sequence(0L, n_lots - 1)) AS lot"
        )
        salted = postings.selectExpr(
            "shingle", "struct(*) AS y", "pmod(hash(node), n_lots) AS lot"
        )
        dedup_condition = "y.component = y.largest OR x.component < y.component"
        return replicated.join(salted, ["shingle", "lot"]).filter(dedup_condition)

    def _grouped_members(self) -> DataFrame:
        """Label each member with its connected component.

        The first pass uses hubs to connect large near-duplicate clusters with one pair per member.
        Only cross-component pairs can then change the result, and the second pass checks them all.
        """
        hub_components = connected_components(
            self._linked(self._meet_hubs()).select("a", "b")
        )
        cross_edges = self._linked(
            self._meet_across(with_component(self._prefixes, hub_components))
        )
        components = connected_components(
            hub_components.union(cross_edges.select("a", "b"))
        )
        return materialize(with_component(self._members, components), "components")

    def _per_document(self, members: DataFrame, group_col: str, name: str) -> DataFrame:
        group_ids = members.groupBy(group_col).agg(F.min("key.doc_id").alias(name))
        labelled = null_safe_join(members, group_ids, [group_col]).select(
            "key.doc_id", "n", name
        )
        all_docs = labelled.union(self._loners.select("doc_id", "n", "doc_id"))
        return all_docs.withColumnRenamed("n", "n_shingles")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component.
        """
        return self._per_document(self._grouped_members(), "component", "component_id")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each row.

        ``class_id`` is the smallest id among rows with an identical shingle set.
        """
        return self._per_document(self._members, "node", "class_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of :meth:`classes` as ``class_a``, ``class_b``, ``jaccard``."""
        singleton_entries = self._prefixes.withColumn("component", F.col("node"))
        edges = self._linked(self._meet_across(singleton_entries))
        class_ids = self._members.groupBy("node").agg(F.min("key.doc_id"))
        for side in ("a", "b"):
            edges = null_safe_join(edges, class_ids.toDF(side, f"id_{side}"), [side])
        return edges.selectExpr(
            "least(id_a, id_b) AS class_a",
            "greatest(id_a, id_b) AS class_b",
            "shared / union AS jaccard",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate to the row with the smallest id (nulls last) per component, with all columns."""
        members = self._grouped_members()
        first_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias(
            "first"
        )
        canonical_keys = members.groupBy("component").agg(first_key)
        duplicates = null_safe_join(members, canonical_keys, ["component"]).filter(
            "key != first"
        )
        return exclude_documents(self._docs, duplicates)
