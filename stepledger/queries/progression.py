"""Queries for point-in-time snapshots and daily progression of song points."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import progression, snapshots
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.rules import AS_OF_DATE

# CTEs that snapshot the best points per chart on each play date, recomputed from all ``played`` rows to date.
DAILY_SNAPSHOTS_SQL = """
days AS (
    SELECT DISTINCT player_id, tournament_year, score_date AS date_played
    FROM played WHERE score_date IS NOT NULL
),
snapshots AS (
    SELECT player_id, tournament_year, date_played, chart_id, max(points) AS points
    FROM days JOIN played USING (player_id, tournament_year)
    WHERE score_date <= date_played GROUP BY ALL
),
progression AS (
    SELECT player_id, tournament_year, date_played, list_sum(max(points, 75))::BIGINT AS running_sp
    FROM snapshots GROUP BY ALL
),
overlaid AS (
    SELECT *, (date_played - min(date_played) OVER season)::INT AS day_offset,
        (date_played - min(date_played) OVER season)
            / nullif(max(date_played) OVER season - min(date_played) OVER season, 0)
            AS season_fraction
    FROM progression WINDOW season AS (PARTITION BY player_id, tournament_year)
)"""

_SNAPSHOT_SQL = f"""{FEED_INPUTS_SQL},
snapshot AS (
    SELECT player_id, tournament_year, chart_id, max(points) AS points
    FROM scores WHERE score_date <= DATE '{AS_OF_DATE}' GROUP BY ALL
)"""
_PROGRESSION_SQL = f"{FEED_INPUTS_SQL}, played AS (FROM scores), {DAILY_SNAPSHOTS_SQL}"


def best_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's best points per chart as of ``AS_OF_DATE``."""
    return snapshots.compute_best_points_as_of(
        CompetitionData(spark, data_dir).scores, AS_OF_DATE
    )


BEST_AS_OF_SQL = f"{_SNAPSHOT_SQL} SELECT * FROM snapshot"


def song_points_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's song points as of ``AS_OF_DATE``."""
    return snapshots.compute_song_points_as_of(
        CompetitionData(spark, data_dir).scores, AS_OF_DATE
    )


SONG_POINTS_AS_OF_SQL = f"""{_SNAPSHOT_SQL}
SELECT player_id, tournament_year, list_sum(max(points, 75))::BIGINT AS running_sp
FROM snapshot GROUP BY ALL
"""


def counting_charts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top 75 charts by points as of ``AS_OF_DATE``, with titles."""
    data = CompetitionData(spark, data_dir)
    return snapshots.get_top_charts_as_of(data.scores, data.charts, AS_OF_DATE)


COUNTING_CHARTS_AS_OF_SQL = f"""{_SNAPSHOT_SQL}
SELECT s.*, title FROM snapshot s LEFT JOIN charts USING (tournament_year, chart_id)
QUALIFY row_number() OVER (
    PARTITION BY player_id, tournament_year ORDER BY s.points DESC NULLS LAST, chart_id NULLS FIRST
) <= 75
"""


def song_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's running song points at the end of each play date."""
    return progression.compute_song_points_progression(
        CompetitionData(spark, data_dir).scores
    )


SONG_POINTS_PROGRESSION_SQL = f"{_PROGRESSION_SQL} SELECT * FROM progression"


def progression_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily song points on a normalised timeline so that seasons can be plotted together."""
    return progression.with_normalised_timeline(
        song_points_progression(spark, data_dir)
    )


PROGRESSION_OVERLAY_SQL = f"{_PROGRESSION_SQL} SELECT * FROM overlaid"


def progression_pace_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's 2024 song points minus their 2023 song points at the same day offset."""
    return progression.compute_pace_gap(CompetitionData(spark, data_dir).scores)


PROGRESSION_PACE_GAP_SQL = f"""{FEED_INPUTS_SQL},
played AS (FROM scores WHERE points IS NOT NULL AND tournament_year IN ('2023', '2024')),
{DAILY_SNAPSHOTS_SQL}
SELECT player_id, o.day_offset,
    arg_max(running_sp, p.day_offset) FILTER (tournament_year = '2023') AS sp_2023,
    arg_max(running_sp, p.day_offset) FILTER (tournament_year = '2024') AS sp_2024,
    sp_2024 - sp_2023 AS gap
FROM (SELECT DISTINCT player_id, day_offset FROM overlaid) o JOIN overlaid p USING (player_id)
WHERE p.day_offset <= o.day_offset
GROUP BY player_id, o.day_offset HAVING count(DISTINCT tournament_year) = 2
"""


def song_points_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each player first reached each song-point milestone and the sessions needed."""
    return progression.find_milestones(song_points_progression(spark, data_dir))


SONG_POINTS_MILESTONES_SQL = f"""{_PROGRESSION_SQL},
reached AS (
    SELECT player_id, tournament_year, milestone, min(date_played) AS reached_on
    FROM progression JOIN generate_series(75000, 525000, 75000) AS marks(milestone)
        ON running_sp >= milestone
    GROUP BY ALL
)
SELECT player_id, tournament_year, milestone, reached_on, count(*) AS sessions_needed
FROM reached JOIN days USING (player_id, tournament_year)
WHERE date_played <= reached_on GROUP BY ALL
"""


def counting_chart_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date intervals during which each chart was in a player's top 75."""
    return progression.compute_top_chart_intervals(
        CompetitionData(spark, data_dir).scores
    )


COUNTING_CHART_SPELLS_SQL = f"""{FEED_INPUTS_SQL},
played AS (FROM scores WHERE points IS NOT NULL AND chart_id IS NOT NULL),
{DAILY_SNAPSHOTS_SQL},
calendar AS (
    SELECT *, row_number() OVER season AS day_number, lead(date_played) OVER season AS next_day
    FROM days WINDOW season AS (PARTITION BY player_id, tournament_year ORDER BY date_played)
),
listed AS (
    FROM snapshots QUALIFY row_number() OVER (
        PARTITION BY player_id, tournament_year, date_played ORDER BY points DESC, chart_id
    ) <= 75
),
runs AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY player_id, tournament_year, chart_id ORDER BY date_played
    ) AS spell
    FROM listed JOIN calendar USING (player_id, tournament_year, date_played)
)
SELECT player_id, tournament_year, chart_id, min(date_played) AS entered_on,
    arg_max_null(next_day, date_played) AS left_on
FROM runs GROUP BY player_id, tournament_year, chart_id, spell
"""


def personal_best_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt that set a personal best on a chart, with its attempt number and point gain."""
    return progression.personal_best_history(CompetitionData(spark, data_dir).scores)


PERSONAL_BEST_HISTORY_SQL = f"""{FEED_INPUTS_SQL},
tries AS (
    SELECT player_id, tournament_year, chart_id, date_added, max(points) AS points FROM scores
    WHERE score_date IS NOT NULL AND chart_id IS NOT NULL AND points IS NOT NULL GROUP BY ALL
)
SELECT player_id, tournament_year, chart_id, date_added,
    (count(*) OVER earlier + 1)::INT AS try_number, points,
    max(points) OVER earlier AS previous_best, points - previous_best AS gain
FROM tries
WINDOW earlier AS (
    PARTITION BY player_id, tournament_year, chart_id ORDER BY date_added
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY try_number = 1 OR gain > 0
"""
