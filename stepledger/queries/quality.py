"""Data-quality checks on the submission feed and the site's best scores."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import quality
from stepledger.plans.feed_jobs import validate_submissions
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.queries.metrics import FIGURES_SQL
from stepledger.rules import PLAYER_CHART_KEY
from stepledger.sources.workspace import new_scratch_path


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined rows, and return the latter with rejection reasons."""
    data = CompetitionData(spark, data_dir)
    output_path = new_scratch_path(spark, "validation")
    rejected = validate_submissions(data.table("submissions"), data.charts, output_path)
    return rejected.select(*PLAYER_CHART_KEY, "date_added", "ex", "points", "reason")


SUBMISSION_VALIDATION_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, chart_id, date_added, ex, s.points,
    CASE
        WHEN score_date IS NULL THEN 'bad_date'
        WHEN c.chart_id IS NULL THEN 'unknown_chart'
        WHEN ex IS NULL OR ex < 0 OR ex > 10000 THEN 'bad_ex'
        WHEN s.points IS NULL OR s.points < 0 OR s.points > c.points THEN 'bad_points'
    END AS reason
FROM dated_submissions s LEFT JOIN charts c USING (tournament_year, chart_id)
WHERE reason IS NOT NULL
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (player, season, chart, play timestamp) keys in the feed."""
    submissions = CompetitionData(spark, data_dir).table("submissions")
    return quality.find_duplicate_keys(submissions, [*PLAYER_CHART_KEY, "date_added"])


DUPLICATE_KEYS_SQL = """
SELECT player_id, tournament_year, chart_id, date_added, count(*) AS count FROM submissions
WHERE chart_id IS NOT NULL AND date_added IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each player's best-score row count with their number of distinct played charts."""
    data = CompetitionData(spark, data_dir)
    return quality.count_reconciliation(data.scores, data.best_scores)


COUNT_RECONCILIATION_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, coalesce(b.n, 0) AS best_rows, coalesce(s.n, 0) AS summary_rows,
    best_rows = summary_rows AS ok
FROM (SELECT player_id, count(*) AS n FROM best GROUP BY ALL) b
FULL JOIN (
    SELECT player_id, count(DISTINCT (tournament_year, chart_id)) AS n FROM scores GROUP BY ALL
) s USING (player_id)
"""


def expected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate player-reported metrics against the values computed from the feed and best scores."""
    data = CompetitionData(spark, data_dir)
    return quality.expected_totals(
        data.table("stated_figures"), data.scores, data.best_scores
    )


# CTE comparing each player-reported metric with its actual value. Requires ``actual_figures``.
CHECKED_FIGURES_SQL = """
checked AS (
    SELECT player_id, tournament_year, metric, expected,
        CASE metric
            WHEN 'max_ex' THEN max_ex WHEN 'total_points' THEN total_points
            WHEN 'song_points' THEN song_points WHEN 'session_count' THEN session_count
        END AS actual,
        expected IS NOT DISTINCT FROM actual AS ok
    FROM stated_figures LEFT JOIN actual_figures USING (player_id, tournament_year)
)"""

EXPECTED_TOTALS_SQL = f"""{FEED_INPUTS_SQL}, {FIGURES_SQL},
actual_figures AS (FROM figures), {CHECKED_FIGURES_SQL}
SELECT * FROM checked
"""


def top_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the site's best scores and those derived from submissions."""
    data = CompetitionData(spark, data_dir)
    return quality.find_top_score_mismatches(data.scores, data.best_scores)


TOP_SCORE_MISMATCHES_SQL = f"""{FEED_INPUTS_SQL},
derived AS (
    SELECT player_id, tournament_year, chart_id, max(points) AS points
    FROM scores WHERE chart_id IS NOT NULL GROUP BY ALL
)
SELECT player_id, tournament_year, chart_id, b.points AS supplied_points, d.points AS derived_points,
    CASE
        WHEN b.player_id IS NULL THEN 'no_best_score'
        WHEN d.player_id IS NULL THEN 'no_submission'
        WHEN b.points IS DISTINCT FROM d.points THEN 'points_differ'
    END AS problem
FROM best b FULL JOIN derived d USING (player_id, tournament_year, chart_id)
WHERE problem IS NOT NULL
"""
