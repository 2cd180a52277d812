"""Queries for exact and approximate competition-wide aggregates."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import audience, sketches
from stepledger.plans.feed_jobs import publish_dashboard
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.sources.workspace import new_scratch_path


def chart_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity and accuracy statistics for every chart, including unplayed charts."""
    data = CompetitionData(spark, data_dir)
    return audience.chart_statistics(data.scores, data.charts)


CHART_STATISTICS_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, chart_id, title, level, coalesce(sum(n), 0)::BIGINT AS num_submissions,
    count(player_id) AS players, median(ex) / 100 AS median_best_ex, max(ex) / 100 AS max_ex
FROM charts LEFT JOIN (
    SELECT player_id, tournament_year, chart_id, count(*) AS n, max(ex) AS ex FROM scores GROUP BY ALL
) USING (tournament_year, chart_id)
GROUP BY ALL
"""


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of activity and accuracy by season, level and difficulty, with all subtotals."""
    data = CompetitionData(spark, data_dir)
    return publish_dashboard(
        data.scores, data.charts, new_scratch_path(spark, "dashboard")
    )


DASHBOARD_ROLLUP_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, level, difficulty,
    grouping(tournament_year, level, difficulty)::INT AS rolled_up, count(*) AS num_submissions,
    count(DISTINCT player_id) AS players, avg(ex) / 100 AS avg_ex,
    sum(fantastic_plus)::BIGINT AS fa_plus_steps
FROM scores LEFT JOIN charts USING (tournament_year, chart_id)
GROUP BY CUBE (tournament_year, level, difficulty) HAVING count(*) > 0
"""


def season_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-season retention and average session count for each cohort of new players."""
    return audience.season_retention(CompetitionData(spark, data_dir).scores)


SEASON_RETENTION_SQL = f"""{FEED_INPUTS_SQL},
active AS (
    SELECT player_id, tournament_year, count(DISTINCT [score_date]) AS sessions FROM scores GROUP BY ALL
),
cohorts AS (
    SELECT player_id, min(tournament_year) AS first_season,
        count(*) OVER (PARTITION BY first_season) AS cohort_players
    FROM active GROUP BY player_id
)
SELECT first_season, tournament_year, cohort_players, count(*) AS active_players,
    count(*) / cohort_players AS retention, avg(sessions) AS avg_sessions
FROM active JOIN cohorts USING (player_id) GROUP BY first_season, tournament_year, cohort_players
"""


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and season-to-date active player counts."""
    return sketches.estimate_active_players(CompetitionData(spark, data_dir).scores)


def approx_ex_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy percentiles for each season and level."""
    data = CompetitionData(spark, data_dir)
    return sketches.estimate_ex_quantiles(data.scores, data.charts)


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared or automated accounts: heavy hitters in a season's submissions."""
    return sketches.find_heavy_submitters(
        CompetitionData(spark, data_dir).table("submissions")
    )
