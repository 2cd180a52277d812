"""Tests that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepledger.operators import sketches
from stepledger.queries import audience
from stepledger.queries.inputs import FEED_INPUTS_SQL
from tests.support import sorted_rows, run_sql

EXACT_ACTIVE_PLAYERS_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, day, count(*) FILTER (score_date = day) AS attempts,
    count(DISTINCT player_id) FILTER (score_date = day) AS of_day,
    count(DISTINCT player_id) FILTER (score_date > day - 7) AS of_week,
    count(DISTINCT player_id) AS of_season
FROM (SELECT DISTINCT tournament_year, score_date AS day FROM scores) JOIN scores USING (tournament_year)
WHERE score_date <= day GROUP BY ALL
"""
SORTED_ACCURACIES_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, level, list(ex / 100 ORDER BY ex) AS accuracies
FROM scores LEFT JOIN charts USING (tournament_year, chart_id) WHERE ex IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_active_player_estimates_are_within_five_percent(spark, folders, tables):
    estimated = sorted_rows(audience.approx_active_players(spark, folders[tables]))
    exact = sorted_rows(run_sql(folders[tables], EXACT_ACTIVE_PLAYERS_SQL))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_large_season_estimates_ignore_duplicates_and_row_order(spark):
    scores_df = spark.range(200_000).selectExpr(
        "id AS player_id",
        "'2024' AS tournament_year",
        "DATE'2024-04-01' + int(id % 8) AS score_date",
    )
    columns = "score_date", "day_players", "week_players", "season_players"

    baseline = sorted_rows(sketches.estimate_active_players(scores_df), *columns)

    assert baseline[-1][1:] == pytest.approx((25_000, 175_000, 200_000), rel=0.03)
    assert (
        sorted_rows(
            sketches.estimate_active_players(scores_df.union(scores_df)), *columns
        )
        == baseline
    )
    assert (
        sorted_rows(
            sketches.estimate_active_players(scores_df.orderBy(F.rand(1)).coalesce(1)),
            *columns,
        )
        == baseline
    )
    assert (
        sorted_rows(
            sketches.estimate_active_players(scores_df.repartition(64)), *columns
        )
        == baseline
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_quantiles_are_observed_values_within_rank_error(spark, folders, tables):
    estimated = sorted_rows(audience.approx_ex_quantiles(spark, folders[tables]))
    exact = sorted_rows(run_sql(folders[tables], SORTED_ACCURACIES_SQL))

    assert [row[:3] for row in estimated] == [
        (season, level, len(accuracies)) for season, level, accuracies in exact
    ]
    for estimated_row, (_, _, accuracies) in zip(estimated, exact):
        tolerance = 0.005 * len(accuracies) + 1
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), estimated_row[3:]):
            min_rank = bisect_left(accuracies, value) + 1
            max_rank = bisect_right(accuracies, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(accuracies)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("order", ["heavy first", "heavy last", "shuffled"])
def test_finds_heavy_hitters_at_high_cardinality(spark, order):
    true_counts = {1: 33_000, 2: 200, 3: 201, 4: 160, 5: 99}
    players = list(Counter(true_counts).elements())
    players += range(100, 100 + 100_000 - len(players))
    if order == "heavy last":
        players.reverse()
    if order == "shuffled":
        random.Random(1).shuffle(players)
    feed = pa.table(
        {"tournament_year": ["2024"] * 100_000 + ["2023"], "player_id": [*players, 5]}
    )

    heavy_hitters = sorted_rows(
        sketches.find_heavy_submitters(spark.createDataFrame(feed).coalesce(2))
    )

    assert heavy_hitters[0] == ("2023", 5, 1, 1)
    assert (
        {1, 2, 3} <= {player for _, player, _, _ in heavy_hitters[1:]} <= {1, 2, 3, 4}
    )
    for _, player, season_rows, estimate in heavy_hitters[1:]:
        assert (
            season_rows == 100_000
            and true_counts[player] - 50 <= estimate <= true_counts[player]
        )
