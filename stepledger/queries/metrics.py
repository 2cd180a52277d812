"""Queries for key metrics per player and season."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import metrics, season_change
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData

# CTE with all key metrics per player and season. Requires ``scores`` and ``best``.
FIGURES_SQL = """
figures AS (
    SELECT * FROM (
        SELECT player_id, tournament_year, max(ex) / 100 AS max_ex,
            count(DISTINCT [score_date]) AS session_count,
            sum(fantastic_plus)::BIGINT AS fa_plus_steps, count(*) AS submission_count
        FROM scores GROUP BY ALL
    ) FULL JOIN (
        SELECT player_id, tournament_year, sum(points)::BIGINT AS total_points,
            list_sum(max(points, 75))::BIGINT AS song_points
        FROM best GROUP BY ALL
    ) USING (player_id, tournament_year)
)"""


def max_ex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum accuracy (EX) per player and season."""
    return metrics.max_ex(CompetitionData(spark, data_dir).scores)


MAX_EX_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, max(ex) / 100 AS max_ex FROM scores GROUP BY ALL
"""


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the points of all best scores per player and season."""
    return metrics.total_points(CompetitionData(spark, data_dir).best_scores)


TOTAL_POINTS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, sum(points)::BIGINT AS total_points FROM best GROUP BY ALL
"""


def song_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking metric: the sum of points over each player's top 75 best scores in a season."""
    return metrics.song_points(CompetitionData(spark, data_dir).best_scores)


SONG_POINTS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, list_sum(max(points, 75))::BIGINT AS song_points
FROM best GROUP BY ALL
"""


def play_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per player, season and play date."""
    return metrics.play_days(CompetitionData(spark, data_dir).scores)


PLAY_DAYS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, score_date, count(*) AS num_submissions FROM scores GROUP BY ALL
"""


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct play dates per player and season."""
    return metrics.session_count(CompetitionData(spark, data_dir).scores)


SESSION_COUNT_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, count(DISTINCT [score_date]) AS session_count
FROM scores GROUP BY ALL
"""


def fa_plus_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum FA+ steps (those hit with the best timing) over all attempts per player and season."""
    return metrics.fa_plus_steps(CompetitionData(spark, data_dir).scores)


FA_PLUS_STEPS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, sum(fantastic_plus)::BIGINT AS fa_plus_steps
FROM scores GROUP BY ALL
"""


def submission_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per player and season."""
    return metrics.submission_count(CompetitionData(spark, data_dir).scores)


SUBMISSION_COUNT_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, count(*) AS submission_count FROM scores GROUP BY ALL
"""


def season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max accuracy, total points and session, FA+ step and submission counts per player and season."""
    data = CompetitionData(spark, data_dir)
    return metrics.season_metrics(data.scores, data.best_scores)


SEASON_METRICS_SQL = f"""{FEED_INPUTS_SQL}, {FIGURES_SQL}
SELECT player_id, tournament_year, max_ex, total_points, coalesce(session_count, 0) AS session_count,
    fa_plus_steps, coalesce(submission_count, 0) AS submission_count
FROM figures
"""


def season_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's absolute and relative change in song points and FA+ steps from 2023 to 2024."""
    data = CompetitionData(spark, data_dir)
    player_metrics = metrics.song_points(data.best_scores).unionByName(
        metrics.fa_plus_steps(data.scores), allowMissingColumns=True
    )
    return metrics.compute_season_delta(
        player_metrics, ["song_points", "fa_plus_steps"]
    )


SEASON_DELTA_SQL = f"""{FEED_INPUTS_SQL}, {FIGURES_SQL}
SELECT player_id, metric,
    max(figure) FILTER (tournament_year = '2023') AS base_value,
    max(figure) FILTER (tournament_year = '2024') AS other_value,
    other_value - base_value AS diff, diff / nullif(base_value, 0) AS growth
FROM figures UNPIVOT INCLUDE NULLS (figure FOR metric IN (song_points, fa_plus_steps))
WHERE tournament_year IN ('2023', '2024')
GROUP BY player_id, metric
"""


def song_points_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each player's change in song points into performance, chart revaluation and other songs."""
    data = CompetitionData(spark, data_dir)
    return season_change.song_points_change_breakdown(data.best_scores, data.charts)


SONG_POINTS_CHANGE_BREAKDOWN_SQL = f"""{FEED_INPUTS_SQL},
counted AS (
    FROM best WHERE points IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year ORDER BY points DESC, chart_id) <= 75
),
single AS (
    SELECT player_id, tournament_year, b.points, c.points AS worth,
        [lower(trim(coalesce(label, ''), ' ')) FOR label IN [title, subtitle, difficulty]] AS song
    FROM counted b JOIN charts c USING (tournament_year, chart_id) WHERE title IS NOT NULL AND c.points > 0
    QUALIFY count(*) OVER (PARTITION BY player_id, tournament_year, song) = 1
),
pairs AS (
    SELECT player_id, sum(later.points - floor(earlier.points * later.worth / earlier.worth)) AS played,
        sum(floor(earlier.points * later.worth / earlier.worth) - earlier.points) AS revalued
    FROM single earlier JOIN single later USING (player_id, song)
    WHERE earlier.tournament_year = '2023' AND later.tournament_year = '2024' GROUP BY ALL
),
totals AS (
    SELECT player_id, (sum(points) FILTER (tournament_year = '2023'))::BIGINT AS sp_2023,
        (sum(points) FILTER (tournament_year = '2024'))::BIGINT AS sp_2024
    FROM counted GROUP BY ALL
)
SELECT totals.*, coalesce(played, 0)::BIGINT AS from_play, coalesce(revalued, 0)::BIGINT AS from_revaluing,
    sp_2024 - sp_2023 - from_play - from_revaluing AS from_other_songs
FROM totals LEFT JOIN pairs USING (player_id) WHERE sp_2023 IS NOT NULL AND sp_2024 IS NOT NULL
"""
