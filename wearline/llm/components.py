"""Connected components of a document graph, computed by repeated hooking and shortcutting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.scratch import Scratch


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the smallest id reachable from it.

    ``pairs`` is a two-column edge list. The smallest document of each component is omitted.

    Every edge points from a larger id to a smaller one, and a document's *parent* is its smallest
    target. Each iteration redirects the parent edge to the grandparent, and every other edge to
    the parents of its endpoints. The edge count never grows, and paths halve until only stars
    remain (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    """
    edges = scratch.store(_orient_edges(pairs))
    while True:
        endpoints = edges.union(edges.select("target", F.lit(None)))
        # A document has converged when it has exactly one distinct target and no incoming edges.
        converged = (F.min("target") == F.max("target")) & (
            F.count("target") == F.count("*")
        )
        parent = F.min("target").alias("parent")
        nodes = endpoints.groupBy("doc_id").agg(parent, converged.alias("settled"))
        nodes = scratch.store(nodes.dropna(subset="parent"))
        parents = nodes.drop("settled")
        if nodes.filter("NOT settled").isEmpty():
            return parents.toDF("doc_id", "component_id")
        next_edges = (
            edges.join(parents, "doc_id")
            .join(parents.toDF("target", "onward"), "target", "left")
            .selectExpr(
                "if(target = parent, doc_id, parent)", "coalesce(onward, target)"
            )
        )
        edges = scratch.store(_orient_edges(next_edges))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").filter("one != other")
    return edges.selectExpr(
        "greatest(one, other) AS doc_id", "least(one, other) AS target"
    )
