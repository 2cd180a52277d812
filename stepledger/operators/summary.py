"""The analytical base table: one row per player, season and played chart."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.numbers import to_hundredths, rounded_ratio
from stepledger.functions.text import summary_id
from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.metrics import filter_seasons
from stepledger.rules import PLAYER_CHART_KEY, PLAYER_SEASON_KEY, SEASON_CHART_KEY

SUMMARY_METRICS = [
    "num_submissions",
    "min_ex",
    "avg_ex",
    "max_ex",
    "min_points",
    "avg_points",
    "max_points",
    "first_submit_timestamp",
    "last_submit_timestamp",
]

# The function that merges each partial aggregate across loads.
PARTIAL_AGG_MERGE_FUNCS = {
    "num_submissions": F.sum,
    "ex_count": F.sum,
    "ex_total": F.sum,
    "min_ex": F.min,
    "max_ex": F.max,
    "points_count": F.sum,
    "points_total": F.sum,
    "min_points": F.min,
    "max_points": F.max,
    "first_submit_timestamp": F.min,
    "last_submit_timestamp": F.max,
}


def compute_partial_aggregates(scores: DataFrame) -> DataFrame:
    """Compute counts, sums, minimums and maximums per player and chart. Unlike means, these can be merged later.

    The two timestamps are the lexicographic minimum and maximum of ``date_added``, including invalid values.
    """
    return scores.groupBy(PLAYER_CHART_KEY).agg(
        F.count("*").alias("num_submissions"),
        F.count("ex").alias("ex_count"),
        F.sum(to_hundredths(F.col("ex"))).alias("ex_total"),
        F.min("ex").alias("min_ex"),
        F.max("ex").alias("max_ex"),
        F.count("points").alias("points_count"),
        F.sum("points").alias("points_total"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
        F.min("date_added").alias("first_submit_timestamp"),
        F.max("date_added").alias("last_submit_timestamp"),
    )


def with_means(partial_aggs: DataFrame) -> DataFrame:
    """Add ``avg_ex`` and ``avg_points``, exact to two decimal places and rounded half away from zero."""
    avg_ex_hundredths = rounded_ratio(F.col("ex_total"), F.col("ex_count"))
    avg_points_hundredths = rounded_ratio(
        F.col("points_total"), F.col("points_count"), scale=100
    )
    return partial_aggs.withColumns(
        {"avg_ex": avg_ex_hundredths / 100, "avg_points": avg_points_hundredths / 100}
    )


def build_chart_summary(scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Aggregate each player's attempts per chart, adding the chart's attributes and a summary id."""
    attributes = ["title", "subtitle", "difficulty", "level", "is_no_cmod"]
    summary = with_means(compute_partial_aggregates(scores))
    return with_chart_attributes(
        summary, charts, *attributes, point_value="points"
    ).select(
        "player_id",
        summary_id(F.col("tournament_year"), F.col("chart_id")).alias("id"),
        *attributes,
        "point_value",
        *SUMMARY_METRICS,
        "tournament_year",
    )


def preview_chart_summary(
    scores: DataFrame, charts: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` rows of ``build_chart_summary``, ordered by player, season and id.

    Every player with a score has a summary row, so these rows all belong to the first ``limit``
    players. Finding those players first lets the second scan skip all other players' attempts.
    """
    first_players = (
        scores.select("player_id").distinct().orderBy("player_id").limit(limit)
    )
    summary = build_chart_summary(
        scores.filter(
            F.col("player_id") <= first_players.agg(F.max("player_id")).scalar()
        ),
        charts,
    )
    return summary.orderBy(*PLAYER_SEASON_KEY, "id").limit(limit)


def is_selected_level(levels_by_season: Mapping[str, Sequence[int]]) -> Column:
    """Return a predicate that is true when a row's level is selected for its season."""
    year = F.col("tournament_year")
    level = F.col("level")
    return reduce(
        or_,
        [
            (year == season) & level.isin(list(levels))
            for season, levels in levels_by_season.items()
        ],
        F.lit(False),
    )


def compute_level_distribution(
    scores: DataFrame, charts: DataFrame, levels_by_season: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Rank each player's charts by ascending best accuracy within each level selected for the season."""
    selected_charts = charts.filter(is_selected_level(levels_by_season))
    max_scores = (
        filter_seasons(scores, *levels_by_season)
        .join(broadcast_if_small(selected_charts), SEASON_CHART_KEY, "left_semi")
        .groupBy(PLAYER_CHART_KEY)
        .agg(F.max("ex").alias("max_ex"), F.max("points").alias("max_points"))
    )
    level_window = Window.partitionBy(*PLAYER_SEASON_KEY, "level").orderBy(
        "max_ex", "chart_id"
    )
    return with_chart_attributes(
        max_scores, selected_charts, "level", "title", point_value="points"
    ).select(
        *PLAYER_SEASON_KEY,
        "level",
        summary_id(F.col("tournament_year"), F.col("chart_id")).alias("id"),
        "title",
        "point_value",
        "max_ex",
        "max_points",
        F.row_number().over(level_window).alias("list_order"),
    )
