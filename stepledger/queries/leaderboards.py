"""Queries for leaderboards, chart rankings and potential point gains."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import goals, leaderboards
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.queries.progression import DAILY_SNAPSHOTS_SQL


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's players by song points, with the rank change since the previous season."""
    return leaderboards.season_leaderboard(CompetitionData(spark, data_dir).best_scores)


SEASON_LEADERBOARD_SQL = f"""{FEED_INPUTS_SQL},
ranked AS (
    SELECT player_id, tournament_year, list_sum(max(points, 75))::BIGINT AS song_points,
        sum(points)::BIGINT AS total_points,
        rank() OVER (PARTITION BY tournament_year ORDER BY song_points DESC) AS rank,
        dense_rank() OVER (ORDER BY tournament_year) AS season_number
    FROM best WHERE points IS NOT NULL GROUP BY player_id, tournament_year
)
SELECT r.* EXCLUDE (season_number), p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r LEFT JOIN ranked p
    ON r.player_id = p.player_id AND r.season_number = p.season_number + 1
"""


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the top 10 players in each season."""
    return leaderboards.build_leaderboard_history(
        CompetitionData(spark, data_dir).scores
    )


LEADERBOARD_HISTORY_SQL = f"""{FEED_INPUTS_SQL},
played AS (FROM scores WHERE points IS NOT NULL), {DAILY_SNAPSHOTS_SQL},
standings AS (
    SELECT tournament_year, board_date, player_id, arg_max(running_sp, date_played) AS running_sp
    FROM (SELECT DISTINCT tournament_year, date_played AS board_date FROM days)
    JOIN progression USING (tournament_year)
    WHERE date_played <= board_date GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tournament_year, board_date ORDER BY running_sp DESC)::INT AS rank
FROM standings QUALIFY rank <= 10
"""


def chart_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank best scores by accuracy within each season and chart."""
    return leaderboards.chart_standings(CompetitionData(spark, data_dir).best_scores)


CHART_STANDINGS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, chart_id, b.ex / 100 AS ex, count(*) OVER chart AS players,
    rank() OVER (chart ORDER BY b.ex DESC) AS rank,
    (rank() OVER (chart ORDER BY b.ex) - 1) / players AS share_beaten,
    (max(b.ex) OVER chart - b.ex) / 100 AS ex_behind_leader
FROM best b WINDOW chart AS (PARTITION BY tournament_year, chart_id)
"""


def song_points_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five charts in each player's level range where a perfect play adds the most song points."""
    data = CompetitionData(spark, data_dir)
    return goals.find_song_points_targets(data.best_scores, data.charts)


SONG_POINTS_TARGETS_SQL = f"""{FEED_INPUTS_SQL},
players AS (
    SELECT player_id, tournament_year, max(level) AS top_level,
        list_sum(max(b.points, 75)) AS song_points,
        max({{'points': b.points, 'chart_id': chart_id}}, 76) AS leading_scores
    FROM best b LEFT JOIN charts USING (tournament_year, chart_id)
    WHERE b.points IS NOT NULL GROUP BY ALL
),
tried AS (
    SELECT player_id, tournament_year, chart_id, points AS max_points,
        [s.points FOR s IN leading_scores IF s.chart_id <> c.chart_id] || [points] AS after_perfect,
        (list_sum(list_reverse_sort(after_perfect)[:75]) - song_points)::BIGINT AS gain
    FROM players JOIN charts c USING (tournament_year)
    WHERE level <= top_level AND points IS NOT NULL
)
SELECT player_id, tournament_year, chart_id, points AS current_points, max_points, gain
FROM tried LEFT JOIN best USING (player_id, tournament_year, chart_id) WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year ORDER BY gain DESC, chart_id) <= 5
"""


def level_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charts played and points earned with those available, per player, season and level."""
    data = CompetitionData(spark, data_dir)
    return goals.level_completion(data.best_scores, data.charts)


LEVEL_COMPLETION_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, level, count(*) AS charts_available, count(ex) AS charts_played,
    coalesce(sum(c.points), 0)::BIGINT AS points_available,
    coalesce(sum(b.points), 0)::BIGINT AS points_earned, count(ex) / count(*) AS completion
FROM (SELECT DISTINCT player_id, tournament_year FROM best) JOIN charts c USING (tournament_year)
LEFT JOIN best b USING (player_id, tournament_year, chart_id)
WHERE level IS NOT NULL GROUP BY ALL
"""
