"""Detect accounts that belong to one person, using identical attempts submitted under several accounts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.dates import play_date
from stepledger.operators.salting import MIN_CROWD_ROWS, broadcast_or_salted_join
from stepledger.sources.workspace import keeping_last_table, materialize

_ATTEMPT = ["tournament_year", "chart_id", "date_added", "ex", "points"]


def find_linked_accounts(submissions: DataFrame) -> DataFrame:
    """Return each linked account's ``group_id`` (the lowest id in its connected component) and group size."""
    groups = connected_groups(build_account_edges(submissions))
    sizes = materialize(
        groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes"
    )
    return broadcast_or_salted_join(
        groups, sizes, "group_id", "player_id", "inner"
    ).select("player_id", "group_id", "group_size")


def build_account_edges(submissions: DataFrame) -> DataFrame:
    """Build edges from each account that shares an attempt (``high``) to the lowest such account (``low``).

    This gives the same components as linking all pairs, with one edge per account. Duplicates of a frequently
    resubmitted attempt are identical in every column, so the join is salted by input partition id.
    """
    attempts = submissions.dropna(subset=_ATTEMPT)
    shared_attempts = materialize(
        attempts.filter(play_date(F.col("date_added")).isNotNull())
        .groupBy(_ATTEMPT)
        .agg(
            F.min("player_id").alias("low"),
            F.max("player_id").alias("highest"),
            F.count("*").alias("copies"),
        )
        .filter((F.col("low") < F.col("highest")) | (F.col("copies") > MIN_CROWD_ROWS)),
        "shared-attempts",
    )
    submitters = attempts.select(
        *_ATTEMPT,
        F.col("player_id").alias("high"),
        F.spark_partition_id().alias("split")
    )
    joined = broadcast_or_salted_join(
        submitters,
        shared_attempts,
        _ATTEMPT,
        "split",
        "inner",
        counts=shared_attempts.select(*_ATTEMPT, "copies"),
    )
    return joined.filter("high > low").select("high", "low").distinct()


@keeping_last_table()
def connected_groups(links: DataFrame) -> DataFrame:
    """Label every ``player_id`` in the edges (``high``, ``low``) with the lowest id in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count and shorten long paths
    geometrically. It stops when every component is a star centred on its lowest id.
    """
    while True:
        links = materialize(_contract_edge_batches(links).distinct(), "links")
        if _is_star_forest(links):
            members = links.selectExpr("high AS player_id", "low AS group_id")
            return members.union(
                links.selectExpr("low AS player_id", "low AS group_id").distinct()
            )
        links = _small_star(materialize(_large_star(links), "links"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    relinked = broadcast_or_salted_join(
        links, min_neighbours, "low", "high"
    ).selectExpr("high", "coalesce(lowest, low) AS low")
    return relinked.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = broadcast_or_salted_join(
        links, _get_min_neighbours(links), "high", "low", "inner"
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    # Materialize so that the choice between a broadcast and a salted join uses the actual size.
    return materialize(
        links.groupBy("high").agg(F.min("low").alias("lowest")), "lowest-neighbours"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (account, points_down)"
    )
    violates_star = F.bool_or("points_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("account")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_edge_batches(links: DataFrame) -> DataFrame:
    """Contract the edges within each Arrow batch into stars, which saves iterations without a shuffle.

    The output depends on the batch boundaries. Sorting makes it deterministic when a task is
    recomputed; otherwise edges could be lost between task attempts.
    """

    def contract_batches(batches):
        for batch in batches:
            endpoints = np.concatenate(
                [batch["high"].to_numpy(), batch["low"].to_numpy()]
            )
            account_ids, node_indices = np.unique(endpoints, return_inverse=True)
            src, dst = np.split(node_indices, 2)
            root = np.arange(len(account_ids))
            while (root[src] != root[dst]).any():
                edge_roots = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, edge_roots[1], edge_roots[0])
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(account_ids))
            yield pa.record_batch(
                {"high": account_ids[is_leaf], "low": account_ids[root[is_leaf]]}
            )

    return links.sortWithinPartitions("low", "high").mapInArrow(
        contract_batches, "high BIGINT, low BIGINT"
    )
