"""Queries for the chart summary (the analytical base table built from the feed) and its views."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import summary
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.rules import HARDEST_LEVELS

# Aggregate expressions that compute a summary row's metrics from its attempts.
SUMMARY_FIGURES_SQL = """count(*) AS num_submissions,
    min(ex) / 100 AS min_ex, round(sum(ex) / count(ex)) / 100 AS avg_ex, max(ex) / 100 AS max_ex,
    min(points) AS min_points, round(100 * sum(points) / count(points)) / 100 AS avg_points,
    max(points) AS max_points,
    min(date_added) AS first_submit_timestamp, max(date_added) AS last_submit_timestamp"""

# CTEs that build the summary table. Requires ``scores`` and the chart attributes in ``chart_details``.
SUMMARY_ROWS_SQL = f"""
tallies AS (
    SELECT player_id, tournament_year, chart_id, {SUMMARY_FIGURES_SQL} FROM scores GROUP BY ALL
),
summary AS (
    SELECT player_id,
        tournament_year || repeat('0', 3 - length(chart_id::TEXT)) || chart_id AS id,
        title, subtitle, difficulty, level, is_no_cmod, points AS point_value,
        t.* EXCLUDE (player_id, tournament_year), tournament_year
    FROM tallies t NATURAL LEFT JOIN chart_details
)"""

_SUMMARY_SQL = f"{FEED_INPUTS_SQL}, chart_details AS (FROM charts), {SUMMARY_ROWS_SQL}"


def chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission statistics and chart attributes per player, season and played chart."""
    data = CompetitionData(spark, data_dir)
    return summary.build_chart_summary(data.scores, data.charts)


CHART_SUMMARY_SQL = f"{_SUMMARY_SQL} SELECT * EXCLUDE (chart_id) FROM summary"


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the summary table in deterministic order."""
    data = CompetitionData(spark, data_dir)
    return summary.preview_chart_summary(data.scores, data.charts)


SUMMARY_PREVIEW_SQL = f"""{CHART_SUMMARY_SQL}
ORDER BY player_id, tournament_year, id NULLS FIRST LIMIT 100
"""


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's charts within each of the hardest levels by ascending accuracy."""
    data = CompetitionData(spark, data_dir)
    return summary.compute_level_distribution(data.scores, data.charts, HARDEST_LEVELS)


LEVEL_DISTRIBUTION_SQL = f"""{_SUMMARY_SQL}
SELECT player_id, tournament_year, level, id, title, point_value, max_ex, max_points,
    row_number() OVER (
        PARTITION BY player_id, tournament_year, level ORDER BY max_ex NULLS FIRST, chart_id
    )::INT AS list_order
FROM summary
WHERE (tournament_year = '2023' AND level IN (13, 14, 15)) OR (tournament_year = '2024' AND level = 15)
"""
