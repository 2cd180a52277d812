"""Queries for player accuracy by level, song and technique."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import accuracy
from stepledger.operators.catalog import with_chart_attributes
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData

# CTEs that compare per-level statistics across two seasons. Requires a ``levelled`` CTE of best scores.
LEVEL_STATISTICS_SQL = """
levels AS (
    SELECT player_id, tournament_year, level,
        min(ex) / 100 AS min_ex, avg(ex) / 100 AS avg_ex, max(ex) / 100 AS max_ex
    FROM levelled GROUP BY ALL
),
compared AS (
    SELECT a.player_id, a.level,
        a.min_ex AS min_ex_2023, a.avg_ex AS avg_ex_2023, a.max_ex AS max_ex_2023,
        b.min_ex AS min_ex_2024, b.avg_ex AS avg_ex_2024, b.max_ex AS max_ex_2024,
        b.min_ex - a.min_ex AS min_ex_diff, b.avg_ex - a.avg_ex AS avg_ex_diff,
        b.max_ex - a.max_ex AS max_ex_diff
    FROM levels a LEFT JOIN levels b
        ON a.player_id = b.player_id AND a.level = b.level AND b.tournament_year = '2024'
    WHERE a.tournament_year = '2023'
)"""

_LEVELS_SQL = f"""{FEED_INPUTS_SQL},
levelled AS (SELECT best.*, level FROM best LEFT JOIN charts USING (tournament_year, chart_id)),
{LEVEL_STATISTICS_SQL}"""


def ex_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's minimum, mean and maximum best-score accuracy per season and level."""
    data = CompetitionData(spark, data_dir)
    return accuracy.compute_ex_per_level(
        with_chart_attributes(data.best_scores, data.charts, "level")
    )


EX_PER_LEVEL_SQL = f"{_LEVELS_SQL} SELECT * FROM levels"


def avg_ex_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean best-score accuracy per season and level."""
    return ex_per_level(spark, data_dir).drop("min_ex", "max_ex")


AVG_EX_PER_LEVEL_SQL = f"{_LEVELS_SQL} SELECT * EXCLUDE (min_ex, max_ex) FROM levels"


def min_ex_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's minimum best-score accuracy per season and level."""
    return ex_per_level(spark, data_dir).drop("avg_ex", "max_ex")


MIN_EX_PER_LEVEL_SQL = f"{_LEVELS_SQL} SELECT * EXCLUDE (avg_ex, max_ex) FROM levels"


def max_ex_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's maximum best-score accuracy per season and level."""
    return ex_per_level(spark, data_dir).drop("min_ex", "avg_ex")


MAX_EX_PER_LEVEL_SQL = f"{_LEVELS_SQL} SELECT * EXCLUDE (min_ex, avg_ex) FROM levels"


def level_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's change from 2023 to 2024 in minimum, mean and maximum accuracy per level."""
    return accuracy.compute_level_deltas(ex_per_level(spark, data_dir))


LEVEL_DELTAS_SQL = f"""{_LEVELS_SQL}
SELECT player_id, level, min_ex_diff, avg_ex_diff, max_ex_diff FROM compared
"""


def song_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's accuracy on the songs they played in both 2023 and 2024."""
    data = CompetitionData(spark, data_dir)
    return accuracy.song_comparison(data.best_scores, data.charts)


SONG_COMPARISON_SQL = f"""{FEED_INPUTS_SQL},
songs AS (
    SELECT player_id, tournament_year, lower(trim(c.title, ' ')) AS title,
        lower(trim(coalesce(c.subtitle, ''), ' ')) AS subtitle,
        lower(trim(coalesce(c.difficulty, ''), ' ')) AS difficulty, max(ex) AS ex
    FROM best JOIN charts c USING (tournament_year, chart_id)
    WHERE c.title IS NOT NULL GROUP BY ALL
)
SELECT player_id, title, subtitle, difficulty, a.ex / 100 AS ex_2023, b.ex / 100 AS ex_2024,
    (b.ex - a.ex) / 100 AS ex_diff,
    CASE sign(b.ex - a.ex) WHEN 1 THEN 'improved' WHEN -1 THEN 'declined' ELSE 'same' END AS trend
FROM songs a JOIN songs b USING (player_id, title, subtitle, difficulty)
WHERE a.tournament_year = '2023' AND b.tournament_year = '2024'
"""


def tech_tag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean best-score accuracy per technique, to show strengths and weaknesses."""
    data = CompetitionData(spark, data_dir)
    return accuracy.tech_tag_accuracy(data.best_scores, data.charts)


TECH_TAG_ACCURACY_SQL = f"""{FEED_INPUTS_SQL},
tags AS (
    SELECT DISTINCT tournament_year, chart_id,
        lower(unnest(regexp_split_to_array(tech_description, '[^A-Za-z]'))) AS tag
    FROM charts
)
SELECT player_id, tournament_year, tag, count(*) AS charts_played, avg(ex) / 100 AS avg_ex
FROM best JOIN tags USING (tournament_year, chart_id) WHERE tag <> '' GROUP BY ALL
"""


def ex_trend_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily accuracy trend (regression slope) per season and level."""
    data = CompetitionData(spark, data_dir)
    return accuracy.compute_ex_trend_per_level(data.scores, data.charts)


EX_TREND_PER_LEVEL_SQL = f"""{FEED_INPUTS_SQL},
trends AS (
    SELECT player_id, tournament_year, level, count(DISTINCT score_date) AS days_played,
        count(*) AS num_submissions, regr_slope(ex / 100, score_date - DATE '2024-01-01') AS slope
    FROM scores JOIN charts USING (tournament_year, chart_id)
    WHERE score_date IS NOT NULL AND ex IS NOT NULL AND level IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS ex_per_day
FROM trends WHERE days_played >= 2
"""
