"""Queries for each player's best plays."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators import best_plays
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData

_PLAY_COLUMNS_SQL = """player_id, tournament_year, chart_id, level, difficulty, title,
    c.points AS max_points, s.points, s.ex / 100 AS ex, date_added"""


def highest_ex_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's highest-accuracy submissions per season, including ties."""
    data = CompetitionData(spark, data_dir)
    return best_plays.highest_ex_plays(data.scores, data.charts)


HIGHEST_EX_PLAYS_SQL = f"""{FEED_INPUTS_SQL}
SELECT {_PLAY_COLUMNS_SQL}
FROM scores s LEFT JOIN charts c USING (tournament_year, chart_id)
QUALIFY s.ex = max(s.ex) OVER (PARTITION BY player_id, tournament_year)
"""


def top_ex_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three best scores by accuracy per season and level, including ties."""
    data = CompetitionData(spark, data_dir)
    return best_plays.top_ex_per_level(data.best_scores, data.charts)


TOP_EX_PER_LEVEL_SQL = f"""{FEED_INPUTS_SQL}
SELECT {_PLAY_COLUMNS_SQL},
    rank() OVER (PARTITION BY player_id, tournament_year, level ORDER BY s.ex DESC)::INT AS rank
FROM best s LEFT JOIN charts c USING (tournament_year, chart_id)
QUALIFY rank <= 3
"""


def top_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top ten best scores by points per season."""
    data = CompetitionData(spark, data_dir)
    return best_plays.top_plays(data.best_scores, data.charts)


TOP_PLAYS_SQL = f"""{FEED_INPUTS_SQL}
SELECT {_PLAY_COLUMNS_SQL}
FROM best s LEFT JOIN charts c USING (tournament_year, chart_id)
QUALIFY row_number() OVER (
    PARTITION BY player_id, tournament_year ORDER BY s.points DESC NULLS LAST, chart_id
) <= 10
"""
