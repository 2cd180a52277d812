"""Level completion and target chart recommendations per player and season."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once
from stepledger.operators.catalog import select_chart_attributes, with_chart_attributes
from stepledger.operators.joins import broadcast_if_small
from stepledger.rules import MAX_COUNTING_CHARTS, PLAYER_SEASON_KEY, SEASON_CHART_KEY

_TARGET_COLUMNS = ("chart_id", "current_points", "max_points")


def level_completion(best_scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Compare each player's charts played and points earned to each level's totals, including unplayed levels."""
    total_points = F.coalesce(F.sum("points"), F.lit(0))
    level_totals = (
        select_chart_attributes(charts.filter("level IS NOT NULL"), "level", "points")
        .groupBy("tournament_year", "level")
        .agg(
            F.count("*").alias("charts_available"),
            total_points.alias("points_available"),
        )
    )
    level_map_entry = F.when(F.col("level").isNotNull(), F.struct("level", "collected"))
    player_totals = (
        with_chart_attributes(best_scores, charts, "level")
        .groupBy(*PLAYER_SEASON_KEY, "level")
        .agg(
            F.struct(F.count("*").alias("charts"), total_points.alias("points")).alias(
                "collected"
            )
        )
        .groupBy(PLAYER_SEASON_KEY)
        .agg(F.map_from_entries(F.collect_list(level_map_entry)).alias("by_level"))
    )
    return (
        player_totals.join(broadcast_if_small(level_totals), "tournament_year")
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "level",
            "charts_available",
            "coalesce(by_level[level].charts, 0) AS charts_played",
            "points_available",
            "coalesce(by_level[level].points, 0) AS points_earned",
        )
        .withColumn("completion", F.expr("charts_played / charts_available"))
    )


def find_song_points_targets(
    best_scores: DataFrame,
    charts: DataFrame,
    num_targets: int = 5,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Find the charts where a perfect play gains the most song points, up to each player's highest level.

    A perfect play replaces the chart's current points or, if the player already has ``limit`` scores,
    the lowest counting score if that is higher. All unplayed charts replace the same value, so only
    the top few by points can qualify. They are sliced from a pre-sorted array per season and level,
    which avoids cross joining players with the full catalog.
    """
    catalog = select_chart_attributes(
        charts.filter("level IS NOT NULL"), "level", max_points="points"
    )
    top_charts = F.slice("ladder", 1, F.size("played") + num_targets)
    unplayed_ids = F.slice(F.array_except("rungs.chart_id", "played"), 1, num_targets)
    unplayed_charts = F.filter(
        "rungs", lambda chart: F.array_contains("untried_ids", chart["chart_id"])
    )

    def with_gain_sort_key(chart: Column) -> Column:
        replaced_points = F.coalesce(
            F.greatest(chart["current_points"], "last_counting"), F.lit(0)
        )
        sort_key = (replaced_points - chart["max_points"]).alias("minus_gain")
        return F.struct(
            sort_key, *[chart[name].alias(name) for name in _TARGET_COLUMNS]
        )

    candidates = F.transform(F.concat("replays", unplayed_charts), with_gain_sort_key)
    return (
        _summarise_player_progress(best_scores, catalog, limit)
        .join(
            broadcast_if_small(_rank_charts_up_to_level(catalog)),
            ["tournament_year", "level"],
        )
        .withColumn("rungs", evaluate_once(top_charts))
        .withColumn("untried_ids", evaluate_once(unplayed_ids))
        .select(
            *PLAYER_SEASON_KEY,
            F.inline(F.slice(F.sort_array(candidates), 1, num_targets)),
        )
        .selectExpr(*PLAYER_SEASON_KEY, *_TARGET_COLUMNS, "-minus_gain AS gain")
        .filter("gain > 0")
    )


def _summarise_player_progress(
    best_scores: DataFrame, catalog: DataFrame, limit: int
) -> DataFrame:
    """Return each player's highest level, score at rank ``limit``, and played catalog charts."""
    points_rank = F.row_number().over(
        Window.partitionBy(PLAYER_SEASON_KEY).orderBy(F.desc("current_points"))
    )
    return (
        best_scores.filter("points IS NOT NULL")
        .withColumnRenamed("points", "current_points")
        .withColumn("place", points_rank)
        .join(broadcast_if_small(catalog), SEASON_CHART_KEY, "left")
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.max("level").alias("level"),
            F.max(F.when(F.col("place") == limit, F.col("current_points"))).alias(
                "last_counting"
            ),
            F.collect_list(
                F.when(F.col("max_points").isNotNull(), F.struct(*_TARGET_COLUMNS))
            ).alias("replays"),
        )
        .withColumn("played", F.col("replays.chart_id"))
    )


def _rank_charts_up_to_level(catalog: DataFrame) -> DataFrame:
    """For each season and level, collect the charts at or below that level, sorted by points descending."""
    unplayed_chart_sql = "struct(chart_id, bigint(NULL) AS current_points, max_points)"
    sortable_chart = F.expr(
        f"IF(max_points IS NULL, NULL, struct(-max_points, {unplayed_chart_sql} AS chart))"
    )
    cumulative_window = Window.partitionBy("tournament_year").orderBy("level")
    ranked_charts = F.sort_array(
        F.flatten(F.collect_list("rungs").over(cumulative_window))
    )["chart"]
    return (
        catalog.groupBy("tournament_year", "level")
        .agg(F.collect_list(sortable_chart).alias("rungs"))
        .select("tournament_year", "level", ranked_charts.alias("ladder"))
    )
