"""Headline metrics per player and season, and their deltas between two seasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import (
    BASE_SEASON,
    MAX_COUNTING_CHARTS,
    COMPARISON_SEASON,
    PLAYER_SEASON_KEY,
)

HEADLINE_METRICS = (
    "max_ex",
    "total_points",
    "song_points",
    "session_count",
    "fa_plus_steps",
    "submission_count",
)


def max_ex(scores: DataFrame) -> DataFrame:
    """Return the highest accuracy per player and season."""
    return scores.groupBy(PLAYER_SEASON_KEY).agg(F.max("ex").alias("max_ex"))


def total_points(best_scores: DataFrame) -> DataFrame:
    """Sum the points of all best scores per player and season."""
    return best_scores.groupBy(PLAYER_SEASON_KEY).agg(
        F.sum("points").alias("total_points")
    )


def song_points(best_scores: DataFrame, limit: int = MAX_COUNTING_CHARTS) -> DataFrame:
    """Compute the ranking score: the sum of a player's top ``limit`` best scores by points."""
    top_scores = top_n_per_group(
        best_scores, PLAYER_SEASON_KEY, [F.desc("points")], limit
    )
    return top_scores.groupBy(PLAYER_SEASON_KEY).agg(
        F.sum("points").alias("song_points")
    )


def compute_point_totals(
    best_scores: DataFrame, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Compute ``song_points`` and ``total_points`` in one pass. Each window partition has one row per chart."""
    points_rank = F.row_number().over(
        Window.partitionBy(PLAYER_SEASON_KEY).orderBy(F.desc("points"))
    )
    return (
        best_scores.withColumn(
            "counting", F.when(points_rank <= limit, F.col("points"))
        )
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.sum("counting").alias("song_points"),
            F.sum("points").alias("total_points"),
        )
    )


def play_days(scores: DataFrame) -> DataFrame:
    """Count submissions per player session. Each play date is a session, and undated plays form one more."""
    return scores.groupBy(*PLAYER_SEASON_KEY, "score_date").agg(
        F.count("*").alias("num_submissions")
    )


def session_count(scores: DataFrame) -> DataFrame:
    """Return the number of sessions per player and season, as defined by ``play_days``."""
    return (
        play_days(scores)
        .groupBy(PLAYER_SEASON_KEY)
        .agg(F.count("*").alias("session_count"))
    )


def fa_plus_steps(scores: DataFrame) -> DataFrame:
    """Count Fantastic+ (best timing) steps across all attempts, per player and season."""
    return scores.groupBy(PLAYER_SEASON_KEY).agg(
        F.sum("fantastic_plus").alias("fa_plus_steps")
    )


def submission_count(scores: DataFrame) -> DataFrame:
    """Count attempts per player and season."""
    return scores.groupBy(PLAYER_SEASON_KEY).agg(F.count("*").alias("submission_count"))


def season_metrics(scores: DataFrame, best_scores: DataFrame) -> DataFrame:
    """Compute five summary metrics per player and season, scanning each input once."""
    daily_stats = scores.groupBy(*PLAYER_SEASON_KEY, "score_date").agg(
        F.max("ex").alias("ex"),
        F.sum("fantastic_plus").alias("steps"),
        F.count("*").alias("attempts"),
    )
    best_points = best_scores.select(*PLAYER_SEASON_KEY, "points")
    return (
        daily_stats.unionByName(best_points, allowMissingColumns=True)
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.max("ex").alias("max_ex"),
            F.sum("points").alias("total_points"),
            F.count("attempts").alias("session_count"),
            F.sum("steps").alias("fa_plus_steps"),
            F.coalesce(F.sum("attempts"), F.lit(0)).alias("submission_count"),
        )
    )


def filter_seasons(df: DataFrame, *seasons: str) -> DataFrame:
    """Filter ``df`` to the given seasons."""
    return df.filter(F.col("tournament_year").isin(*seasons))


def max_in_season(column_name: str, season: str) -> Column:
    """Return an aggregate expression for the maximum of a column within one season."""
    return F.max(F.when(F.col("tournament_year") == season, F.col(column_name)))


def compute_season_delta(
    season_metrics: DataFrame,
    metrics: Sequence[str],
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Return one row per player and metric with both seasons' values, their difference and growth.

    ``season_metrics`` holds values per player and season, with one column per metric. ``growth`` is a
    fraction of the base value. A missing season or a base value of zero yields nulls.
    """
    unpivoted_metrics = filter_seasons(
        season_metrics, base_season, comparison_season
    ).unpivot(PLAYER_SEASON_KEY, list(metrics), "metric", "value")
    return (
        unpivoted_metrics.groupBy("player_id", "metric")
        .agg(
            max_in_season("value", base_season).alias("base_value"),
            max_in_season("value", comparison_season).alias("other_value"),
        )
        .withColumn("diff", F.expr("other_value - base_value"))
        .withColumn("growth", F.try_divide("diff", "base_value"))
    )
