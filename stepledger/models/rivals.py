"""Find rivals: each player's approximate nearest neighbours by Jaccard similarity of played charts.

Nearly everyone plays the popular charts, so a self-join on chart would approach a cross join. Instead,
each pass sorts a season's players by a newly seeded MinHash signature, which puts similar sets near each
other, and splits the sorted rows into blocks. One matrix product gives the exact similarities within a
block, and the task emits only each player's top matches. The per-player cost of a pass is independent
of the number of players, and many identical sets just fill more blocks rather than causing skew.

The number of passes is doubled until no season's total similarity over all its players improves noticeably.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import PLAYER_SEASON_KEY
from stepledger.sources.workspace import keeping_last_table, materialize

_RIVALS_SCHEMA = (
    "player_id BIGINT, tournament_year STRING, rival_id BIGINT, shared_charts BIGINT, "
    "similarity DOUBLE"
)
_SIGNATURE_LENGTH = 4
_INITIAL_PASSES = 3
_CHARTS_PER_MATMUL = 4_096


@keeping_last_table()
def similar_players(
    best_scores: DataFrame,
    rivals: int = 5,
    min_charts: int = 10,
    block_players: int = 512,
    least_gain: float = 0.03,
    max_passes: int = 200,
) -> DataFrame:
    """Return up to ``rivals`` most similar players for each player and season with at least ``min_charts`` charts.

    Every returned similarity is exact. The search converges when doubling the passes raises no season's
    total similarity by more than the fraction ``least_gain``. Raises if it does not converge within ``max_passes``.
    """
    chart_sets = materialize(
        best_scores.groupBy(PLAYER_SEASON_KEY)
        .agg(F.collect_set("chart_id").alias("charts"))
        .where(F.size("charts") >= min_charts),
        "chart-sets",
    )
    match_block = _make_block_matcher(rivals)
    prev_results, prev_totals, passes = [], None, range(_INITIAL_PASSES)
    while passes.stop <= max_passes:
        candidates = reduce(
            DataFrame.unionByName,
            prev_results,
            _match_within_blocks(chart_sets, match_block, passes, block_players),
        )
        top_rivals = materialize(_select_top_rivals(candidates, rivals), "rivals")
        totals = dict(top_rivals.groupBy("tournament_year").sum("similarity").collect())
        if prev_totals is not None and all(
            totals[season] <= (1 + least_gain) * prev_totals.get(season, 0)
            for season in totals
        ):
            return top_rivals
        prev_results, prev_totals, passes = (
            [top_rivals],
            totals,
            range(passes.stop, 2 * passes.stop),
        )
    raise RuntimeError(f"the rivals were still improving after {passes.start} passes")


def _make_block_matcher(rivals: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that finds up to ``rivals`` nearest neighbours for each player within a block."""

    def match_block(players):
        sizes = players["charts"].map(len).to_numpy()
        row_idx = np.repeat(np.arange(len(players)), sizes)
        charts, col_idx = np.unique(
            np.concatenate(players["charts"].to_numpy()), return_inverse=True
        )
        intersection = np.zeros((len(players), len(players)), np.float32)
        for start in range(0, len(charts), _CHARTS_PER_MATMUL):
            incidence = np.zeros(
                (len(players), min(_CHARTS_PER_MATMUL, len(charts) - start)), np.float32
            )
            in_chunk = (start <= col_idx) & (col_idx < start + _CHARTS_PER_MATMUL)
            incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
            intersection += incidence @ incidence.T
        np.fill_diagonal(intersection, 0)
        similarity = intersection / (sizes[:, None] + sizes - intersection)
        top_k = min(rivals, len(players))
        player_idx = np.repeat(np.arange(len(players)), top_k)
        rival_idx = np.argpartition(similarity, -top_k, axis=1)[:, -top_k:].ravel()
        player_ids = players["player_id"].to_numpy()
        matches = {
            "player_id": player_ids[player_idx],
            "tournament_year": players["tournament_year"].iloc[0],
            "rival_id": player_ids[rival_idx],
            "shared_charts": intersection[player_idx, rival_idx].astype(np.int64),
            "similarity": similarity[player_idx, rival_idx],
        }
        return pd.DataFrame(matches)[matches["shared_charts"] > 0]

    return match_block


def _match_within_blocks(
    chart_sets: DataFrame, match_block: Callable, passes: range, block_players: int
) -> DataFrame:
    """Find each player's nearest neighbours within their block, for each of the ``passes``."""

    def match_partition(batches):
        current_key, pending = None, None
        for batch in batches:
            for key, players in batch.groupby(["tournament_year", "seed"], sort=False):
                if key == current_key:
                    players = pd.concat([pending, players])
                elif current_key:
                    yield match_block(pending)
                while len(players) > block_players:
                    block = players.iloc[:block_players]
                    players = players.iloc[block_players:]
                    yield match_block(block)
                current_key, pending = key, players
        if current_key:
            yield match_block(pending)

    hashes = F.sort_array(
        F.transform("charts", lambda chart: F.xxhash64("seed", chart))
    )
    sort_keys = [
        "tournament_year",
        "seed",
        "signature",
        F.xxhash64("seed", "player_id"),
    ]
    return (
        chart_sets.withColumn("seed", F.explode(F.lit(list(passes))))
        .withColumn("signature", F.slice(hashes, 1, _SIGNATURE_LENGTH))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInPandas(match_partition, _RIVALS_SCHEMA)
    )


def _select_top_rivals(matches: DataFrame, rivals: int) -> DataFrame:
    deduplicated = matches.repartition(*PLAYER_SEASON_KEY).distinct()
    return top_n_per_group(
        deduplicated, PLAYER_SEASON_KEY, [F.desc("similarity"), "rival_id"], rivals
    ).drop("rank")
