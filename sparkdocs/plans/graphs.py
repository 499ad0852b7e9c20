"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.scratch import materialize

_JUMPS_PER_PASS = 3


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` links and return each node's terminal node (``end``) and distance to it (``steps``).

    A chain ends at a node with no outgoing link. Both columns are null for nodes that lead into a cycle.
    Uses pointer jumping (Wyllie, 1979): each iteration quadruples the distance covered by unresolved nodes.
    """
    current = materialize(
        links.selectExpr("node", "next AS end", "1L AS steps", "false AS done")
    )
    resolved = []
    while True:
        pointers = reduce(DataFrame.union, resolved, current).toDF(
            "end", "further_end", "further_steps", "further_done"
        )
        resolved.append(current.where("done"))
        active = current.where("NOT done")
        for _ in range(_JUMPS_PER_PASS):
            active = join_skewed(active, pointers, ["end"], "left").selectExpr(
                "node",
                "coalesce(further_end, end) AS end",
                "steps + coalesce(further_steps, 0) AS steps",
                "coalesce(further_done, true) AS done",
            )
        current = materialize(active)
        num_resolved, num_active = current.agg(F.count_if("done"), F.count("*")).first()
        # The active node closest to a terminal node always resolves, so no progress means only cycles remain.
        if num_resolved in (0, num_active):
            chains = reduce(DataFrame.union, resolved, current)
            return chains.selectExpr(
                "node", "IF(done, end, NULL) AS end", "IF(done, steps, NULL) AS steps"
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(node, other)`` edges.

    Each component is identified by its minimum node, which has no row of its own in the result.
    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. Neither step collects adjacency lists or increases the number of edges.
    """
    node, other = F.col("node"), F.col("other")
    edges = materialize(
        edges.where(node != other)
        .select(
            F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return join_skewed(edges, min_neighbours, ["other"], "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = join_skewed(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return degrees.where("points_down = 1 AND degree > 1").isEmpty()
