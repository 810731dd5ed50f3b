"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., *Connected Components in MapReduce and Beyond* (2014). The edge count never
grows, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.steps import null_safe_join, materialize


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = null_safe_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = null_safe_join(edges, _find_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has two parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("n")
    )
    return degrees.filter("parents > 0 AND n > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an edge list given as two non-null id columns.

    Each component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = pairs.toDF("a", "b").filter("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent"), "edges"
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
