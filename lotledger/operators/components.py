"""Compute connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbours under a pseudo-random
ordering. This removes a constant fraction of the nodes on average, so even a long chain converges
in a logarithmic number of progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Adjacency lists are never collected.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from lotledger.operators.skew import lookup_join
from lotledger.session import materialize

_EDGES_PER_TASK = 20_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``.

    Edges are undirected. Nodes that only have self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edge_list.toDF("a", "b")))
    contractions = []
    while edge_count := edges.count():
        # The graph shrinks quickly, so later iterations don't need a task per shuffle partition.
        num_partitions = ceil(edge_count / _EDGES_PER_TASK)
        edges = edges.coalesce(num_partitions)
        # Use each seed twice: a star graph needs two iterations with the same ordering to collapse.
        parents = _assign_parents(edges, seed=len(contractions) // 2)
        contractions.append((parents, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, parents.toDF(endpoint, "parent"), [endpoint], "inner", edge_count
            )
            edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
        edges = materialize(_normalize_edges(edges).coalesce(num_partitions))

    labels = edges.toDF("node", "component")
    for parents, max_nodes in reversed(contractions):
        parent_labels = labels.withColumnRenamed("node", "parent")
        labelled = lookup_join(parents, parent_labels, ["parent"], "left", max_nodes)
        labels = labelled.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def components_by_shared_tag(memberships: DataFrame) -> DataFrame:
    """Compute connected components from (node, tag) rows, connecting nodes that share a tag.

    Each node is connected only to the minimum node of its tag, which avoids generating all pairs.
    """
    node_tags = materialize(memberships.toDF("node", "tag").distinct())
    hubs = (
        node_tags.groupBy("tag")
        .agg(F.min("node").alias("hub"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return connected_components(
        lookup_join(node_tags, hubs, ["tag"], "inner").select("node", "hub")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_edges.distinct()


def _assign_parents(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("parent"))
