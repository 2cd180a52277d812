"""Recommend popular charts at or near the levels a player already plays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.operators.catalog import select_chart_attributes
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import PLAYER_CHART_KEY, PLAYER_SEASON_KEY, SEASON_CHART_KEY
from stepledger.sources.workspace import materialize

# Typical deviation from a player's mean level, in levels.
_LEVEL_SPREAD = 1.5
# Additive smoothing for level affinity and chart interest, so that no chart scores zero.
_AFFINITY_SMOOTHING = 1e-6
_BASE_INTEREST = 0.5


class ChartRecommender:
    """Recommends catalogue charts that are missing from a player's ``history`` of attempts.

    A player's interest in a chart is the square root of the number of days they played it, so repeat
    plays count but one very active account cannot dominate. Interest is summed as a decimal so that
    ties do not depend on row order.
    """

    def __init__(self, history: DataFrame, charts: DataFrame):
        catalog = select_chart_attributes(charts, "level")
        self._players = materialize(
            history.join(broadcast_if_small(catalog), SEASON_CHART_KEY)
            .select(*PLAYER_CHART_KEY, "level", "score_date")
            .distinct()
            .repartition(*PLAYER_SEASON_KEY)
            .groupBy(*PLAYER_CHART_KEY, "level")
            .agg(F.sqrt(F.count("*")).cast("decimal(8, 2)").alias("interest"))
            .groupBy(PLAYER_SEASON_KEY)
            .agg(
                F.collect_list(F.struct("chart_id", "interest")).alias("played"),
                F.avg("level").alias("usual_level"),
            ),
            "played-charts",
        )
        chart_popularity = (
            self._players.select("tournament_year", F.inline("played"))
            .groupBy(SEASON_CHART_KEY)
            .agg(F.count("*").alias("players"), F.sum("interest").alias("interest"))
        )
        weight = F.col("interest") + _BASE_INTEREST
        self._charts = materialize(
            catalog.join(chart_popularity, SEASON_CHART_KEY, "left")
            .fillna(0, ["players", "interest"])
            .withColumn(
                "share",
                weight
                / F.sum(weight).over(Window.partitionBy("tournament_year", "level")),
            ),
            "chart-audiences",
        )

    def recommend(self, count: int = 10) -> DataFrame:
        """Rank by a Gaussian kernel around the player's mean level, times the chart's share of interest in its level."""
        distance = (F.col("level") - F.col("usual_level")) / _LEVEL_SPREAD
        affinity = (
            F.coalesce(F.exp(distance * distance / -2), F.lit(0.0))
            + _AFFINITY_SMOOTHING
        )
        return self._best(["tournament_year", "level"], "share", affinity, count)

    def most_popular(self, count: int = 10) -> DataFrame:
        """Rank by player count alone, as a baseline."""
        return self._best(["tournament_year"], "players", F.lit(1), count)

    def _best(
        self, group_key: list[str], popularity_col: str, affinity: Column, count: int
    ) -> DataFrame:
        """Return each player's top ``count`` unplayed charts by affinity times popularity.

        The order within a group is the same for all players, so only its first ``count`` unplayed charts are candidates.
        """
        sorted_charts = F.sort_array(
            F.collect_list(F.struct(-F.col(popularity_col), "chart_id"))
        )
        group_rankings = self._charts.groupBy(group_key).agg(
            sorted_charts["chart_id"].alias("ladder")
        )
        unplayed = F.array_except(
            F.slice("ladder", 1, F.size("played") + count), "played.chart_id"
        )
        candidates = (
            self._players.join(broadcast_if_small(group_rankings), "tournament_year")
            .withColumn("taste", affinity)
            .select(
                *PLAYER_SEASON_KEY,
                "taste",
                F.explode(F.slice(unplayed, 1, count)).alias("chart_id")
            )
            .join(broadcast_if_small(self._charts), SEASON_CHART_KEY)
        )
        top_charts = top_n_per_group(
            candidates,
            PLAYER_SEASON_KEY,
            [F.desc(F.col("taste") * F.col(popularity_col)), "chart_id"],
            count,
        )
        return top_charts.selectExpr(*PLAYER_SEASON_KEY, "rank AS place", "chart_id")


def count_recommendation_hits(
    recommended: DataFrame, baseline: DataFrame, holdout_scores: DataFrame
) -> DataFrame:
    """Count, for each method, the recommendations that the players went on to play."""
    played = holdout_scores.select(
        *PLAYER_CHART_KEY, F.lit(True).alias("hit")
    ).distinct()
    all_recommendations = recommended.withColumn(
        "method", F.lit("recommended")
    ).unionByName(baseline.withColumn("method", F.lit("most_popular")))
    return (
        all_recommendations.join(played, PLAYER_CHART_KEY, "left")
        .groupBy("method")
        .agg(F.count("*").alias("recommendations"), F.count("hit").alias("hits"))
    )
