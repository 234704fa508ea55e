"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in an undirected ``(a, b)`` edge list.

    Nodes are strings or integers, and each component is labeled with one of its nodes. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the nodes by a
    new hash and merges each into the lowest-ranked nearby node, until no edges remain. The graph
    shrinks by a constant factor per iteration, so even a path graph takes only O(log n) iterations,
    and no adjacency list is ever collected in a single task.
    """
    edges_df = materialize(edges_df.select("a", "b").distinct())
    components_df = None
    for iteration in count():
        merges_df = materialize(_find_local_representatives(edges_df, iteration))
        components_df = (
            merges_df
            if components_df is None
            else _update_merge_targets(components_df, merges_df)
        )
        edges_df = materialize(_contract_edges(edges_df, merges_df))
        if edges_df.isEmpty():
            return components_df.select("node", F.col("into").alias("component"))


def _find_local_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to ``into``, the lowest-ranked node reachable within any one Arrow batch.

    This covers all direct neighbours and, like a partial aggregate, goes further at no extra cost.
    """

    def find_batch_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoint_codes, nodes = pd.factorize(np.concatenate([batch.a, batch.b]))
            ranks = np.empty(len(nodes), dtype=np.int64)
            ranks[endpoint_codes] = np.concatenate([batch.rank_a, batch.rank_b])
            rank_order = np.lexsort([nodes, ranks])
            nodes = nodes[rank_order]
            ranks = ranks[rank_order]
            a, b = np.split(rank_order.argsort()[endpoint_codes], 2)
            # Union-find: attach each edge's higher root to its lower root, then compress paths.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame(
                {"node": nodes, "rank": ranks[root], "into": nodes[root]}
            )

    ranked_df = edges_df.withColumns(
        {
            f"rank_{endpoint}": F.xxhash64(F.lit(iteration), endpoint)
            for endpoint in ("a", "b")
        }
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        ranked_df.mapInPandas(
            find_batch_roots, f"node {node_type}, rank long, into {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "into"))["into"].alias("into"))
    )


def _update_merge_targets(components_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Replace each merge target in ``components_df`` with its representative in ``merges_df``."""
    next_targets_df = merges_df.select(
        F.col("node").alias("into"), F.col("into").alias("next")
    )
    joined_df = lookup(components_df, next_targets_df, ["into"], "left", costly=True)
    return joined_df.select("node", F.coalesce("next", "into").alias("into"))


def _contract_edges(edges_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        targets_df = merges_df.select(
            F.col("node").alias(endpoint), F.col("into").alias(f"new_{endpoint}")
        )
        edges_df = lookup(edges_df, targets_df, [endpoint], "left")
    return (
        edges_df.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
