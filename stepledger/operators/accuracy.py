"""Player accuracy by level, song and technique, within and across seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.numbers import to_hundredths, mean_ex
from stepledger.functions.text import song_label, tech_tags
from stepledger.operators.catalog import select_chart_attributes, with_chart_attributes
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.metrics import max_in_season, filter_seasons
from stepledger.rules import (
    BASE_SEASON,
    COMPARISON_SEASON,
    PLAYER_SEASON_KEY,
    SEASON_CHART_KEY,
)

_EX_STAT_COLUMNS = ("min_ex", "avg_ex", "max_ex")
_SONG_KEY = ("title", "subtitle", "difficulty")
# Slopes with a magnitude below this threshold, in percent per day, are reported as zero.
_FLAT_SLOPE_TOLERANCE = 1e-9


def compute_ex_per_level(scores_with_level: DataFrame) -> DataFrame:
    """Compute min, mean and max accuracy per player, season and level. Null levels form one group.

    ``scores_with_level`` holds best scores with a ``level`` column.
    """
    return scores_with_level.groupBy(*PLAYER_SEASON_KEY, "level").agg(
        F.min("ex").alias("min_ex"),
        mean_ex(F.col("ex")).alias("avg_ex"),
        F.max("ex").alias("max_ex"),
    )


def compare_levels(
    level_stats: DataFrame,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Pivot two seasons of ``compute_ex_per_level`` output into columns and add their differences.

    Returns one row per level the player has in the base season. The null level groups charts
    of unknown difficulty, so it is not compared across seasons.
    """
    year = F.col("tournament_year")
    comparable_stats = filter_seasons(
        level_stats, base_season, comparison_season
    ).filter((year == base_season) | F.col("level").isNotNull())
    season_columns = [
        max_in_season(name, season).alias(f"{name}_{season}")
        for season in (base_season, comparison_season)
        for name in _EX_STAT_COLUMNS
    ]
    diff_columns = [
        (
            max_in_season(name, comparison_season) - max_in_season(name, base_season)
        ).alias(f"{name}_diff")
        for name in _EX_STAT_COLUMNS
    ]
    return (
        comparable_stats.groupBy("player_id", "level")
        .agg(
            *season_columns,
            *diff_columns,
            F.bool_or(year == base_season).alias("in_base"),
        )
        .filter("in_base")
        .drop("in_base")
    )


def compute_level_deltas(
    level_stats: DataFrame,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Return only the key and difference columns of ``compare_levels``."""
    diff_columns = [f"{name}_diff" for name in _EX_STAT_COLUMNS]
    return compare_levels(level_stats, base_season, comparison_season).select(
        "player_id", "level", *diff_columns
    )


def song_comparison(
    best_scores: DataFrame,
    charts: DataFrame,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Compare each player's best accuracy on the songs they played in both seasons.

    Song ids change between seasons, so songs are matched on title, subtitle and difficulty,
    ignoring case and leading or trailing spaces.
    """
    normalized_keys = [song_label(F.col(name)).alias(name) for name in _SONG_KEY]
    songs = (
        charts.filter("title IS NOT NULL")
        .select(*SEASON_CHART_KEY, *normalized_keys)
        .distinct()
    )
    base_ex = max_in_season("ex", base_season)
    comparison_ex = max_in_season("ex", comparison_season)
    ex_diff = F.col("ex_diff")
    trend = (
        F.when(ex_diff > 0, "improved").when(ex_diff < 0, "declined").otherwise("same")
    )
    return (
        filter_seasons(best_scores, base_season, comparison_season)
        .join(broadcast_if_small(songs), SEASON_CHART_KEY)
        .groupBy("player_id", *_SONG_KEY)
        .agg(
            base_ex.alias(f"ex_{base_season}"),
            comparison_ex.alias(f"ex_{comparison_season}"),
            (comparison_ex - base_ex).alias("ex_diff"),
        )
        .filter(ex_diff.isNotNull())
        .withColumn("trend", trend)
    )


def tech_tag_accuracy(best_scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute mean best-score accuracy per player, season and technique tag."""
    tags = select_chart_attributes(charts, "tech_description").select(
        *SEASON_CHART_KEY, F.explode(tech_tags(F.col("tech_description"))).alias("tag")
    )
    return (
        best_scores.join(broadcast_if_small(tags), SEASON_CHART_KEY)
        .groupBy(*PLAYER_SEASON_KEY, "tag")
        .agg(F.count("*").alias("charts_played"), mean_ex(F.col("ex")).alias("avg_ex"))
    )


def compute_ex_trend_per_level(scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute the least-squares slope of accuracy against play date, per player, season and level.

    A slope requires plays on at least two days. The sums are integers stored as decimals, so the
    subtraction in the formula loses no precision.
    """
    group_keys = [*PLAYER_SEASON_KEY, "level"]
    daily_totals = (
        with_chart_attributes(scores, charts, "level")
        .filter("score_date IS NOT NULL AND ex IS NOT NULL AND level IS NOT NULL")
        .groupBy(*group_keys, "score_date")
        .agg(F.count("*").alias("n"), F.sum(to_hundredths(F.col("ex"))).alias("y"))
        .withColumn("x", F.unix_date("score_date").cast("decimal(8, 0)"))
    )
    covariance = F.expr("sum(n) * sum(x * y) - sum(n * x) * sum(y)").cast("double")
    variance = F.expr("sum(n) * sum(n * x * x) - sum(n * x) * sum(n * x)").cast(
        "double"
    )
    slope = F.try_divide(covariance, variance * 100)
    return (
        daily_totals.groupBy(group_keys)
        .agg(
            F.count("*").alias("days_played"),
            F.sum("n").alias("num_submissions"),
            F.when(F.abs(slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("ex_per_day"),
        )
        .filter("days_played >= 2")
    )
