"""Clean raw attempts and filter them to in-season scores."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once
from stepledger.functions.dates import is_within_season, play_date
from stepledger.operators.joins import broadcast_if_small
from stepledger.rules import PLAYER_CHART_KEY

ATTEMPT_COLUMNS = [
    *PLAYER_CHART_KEY,
    "date_added",
    "clear_type",
    "fantastic_plus",
    "ex",
    "points",
]
SCORE_COLUMNS = [*ATTEMPT_COLUMNS, "score_date"]


def clean_scores(attempts: DataFrame) -> DataFrame:
    """Convert ``ex`` from hundredths to percent and add ``score_date``. No rows are dropped."""
    return attempts.withColumn("ex", F.col("ex") / 100).withColumn(
        "score_date", evaluate_once(play_date(F.col("date_added")))
    )


def clean_best_scores(top_scores: DataFrame) -> DataFrame:
    """Clean the site's best-score records, dropping unplayed charts (null ``ex``)."""
    return clean_scores(top_scores.filter("ex IS NOT NULL"))


def with_end_date(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the season's ``end_date``, which is null for open seasons and those missing from ``seasons``."""
    end_dates = seasons.select("tournament_year", "end_date")
    return df.join(broadcast_if_small(end_dates), "tournament_year", "left")


def filter_within_season(scores: DataFrame, seasons: DataFrame) -> DataFrame:
    """Drop plays dated after their season's end, and undated plays of seasons that have ended."""
    is_in_season = is_within_season(F.col("score_date"), F.col("end_date"))
    return with_end_date(scores, seasons).filter(is_in_season).select(scores.columns)


def union_seasons(dfs_by_season: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each DataFrame with its season label and union them by column name."""
    if not dfs_by_season:
        raise ValueError("at least one season is needed")
    tagged_dfs = [
        df.withColumn("tournament_year", F.lit(str(season)))
        for season, df in dfs_by_season.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def union_with_best_score_flag(scores: DataFrame, best_scores: DataFrame) -> DataFrame:
    """Union attempts and best scores, adding an ``is_best_score`` flag to distinguish them."""
    flagged_attempts = scores.select(
        *SCORE_COLUMNS, F.lit(False).alias("is_best_score")
    )
    flagged_best_scores = best_scores.select(
        *SCORE_COLUMNS, F.lit(True).alias("is_best_score")
    )
    return flagged_attempts.unionByName(flagged_best_scores)
