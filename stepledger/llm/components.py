"""Distributed connected components for graphs of any size.

Iterates the small-star and large-star steps (Kiveris et al., 2014), sped up by contracting edges locally within
each task. Every round is written to the shared staging directory; no edges or labels are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.llm.tables import write_to_staging
from stepledger.operators.salting import broadcast_or_salted_join
from stepledger.sources.workspace import keeping_last_table

_EDGES_PER_BLOCK = 2**20


@keeping_last_table()
def smallest_reachable(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Return ``node, root`` rows mapping each node to the smallest id in its connected component.

    ``edges`` holds pairs of non-null ids. Root nodes are omitted from the output. The number of rounds is
    logarithmic in the longest path; raises ``RuntimeError`` if it does not converge within ``max_rounds``.
    """
    for _ in range(max_rounds):
        # After contraction a node has at most one parent per block, regardless of its degree.
        # Sorting keeps the blocks deterministic across task retries; otherwise edges could be lost between attempts.
        parents_df = write_to_staging(
            edges.toDF("node", "parent")
            .sortWithinPartitions("node", "parent")
            .mapInArrow(_contract_edge_blocks, "node BIGINT, parent BIGINT")
            .groupBy("node")
            .agg(
                F.min("parent").alias("root"), F.collect_set("parent").alias("parents")
            ),
            "components",
        )
        nodes_to_relink = F.array_append(
            F.array_remove("parents", F.col("root")), F.col("node")
        )
        grandparents_df = parents_df.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        relinked_df = broadcast_or_salted_join(
            parents_df.select(
                "node", "root", F.explode(nodes_to_relink).alias("follower")
            ),
            grandparents_df,
            "root",
            "node",
        )
        if not relinked_df.filter("follower != node OR above IS NOT NULL").count():
            return parents_df.select("node", "root")
        edges = relinked_df.select("follower", F.coalesce("above", "root"))
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def _contract_edge_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BLOCK:
            yield _to_star_edges(np.hstack(block))
            block, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(np.hstack(block))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Contract a block of edges so each node points to the smallest node it can reach within the block."""
    nodes, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    parents = np.arange(len(nodes))
    while (
        (edge_roots := parents[node_indices.reshape(2, -1)])[0] != edge_roots[1]
    ).any():
        np.minimum.at(parents, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    is_child = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
