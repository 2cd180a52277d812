"""Decomposition of the change in a player's song points between two seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.functions.text import song_label
from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.metrics import max_in_season, filter_seasons
from stepledger.operators.snapshots import get_top_charts
from stepledger.rules import BASE_SEASON, MAX_COUNTING_CHARTS, COMPARISON_SEASON


def song_points_change_breakdown(
    best_scores: DataFrame,
    charts: DataFrame,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Split the song points change into three additive components, for players who scored in both seasons.

    A song is matched if it counts exactly once in each season. Its base-season points are rescaled to its
    comparison-season point value and rounded down. The change due to rescaling is ``from_revaluing``, and the
    rest of the song's change is ``from_play``. The residual not explained by matched songs is ``from_other_songs``.
    """
    song_key = F.struct(
        *[
            song_label(F.col(name)).alias(name)
            for name in ("title", "subtitle", "difficulty")
        ]
    )
    songs = charts.filter("title IS NOT NULL AND points > 0").withColumn(
        "song", song_key
    )
    top_charts = get_top_charts(
        filter_seasons(best_scores, base_season, comparison_season).filter(
            "points IS NOT NULL"
        ),
        limit,
    )

    def aggregate_season(season: str) -> Column:
        in_season = F.col("tournament_year") == season
        points = F.sum(F.when(in_season, F.col("points"))).alias("points")
        return F.struct(
            F.count_if(in_season).alias("charts"),
            points,
            max_in_season("worth", season).alias("worth"),
        )

    product_sql = "CAST(old.points AS DECIMAL(19)) * CAST(new.worth AS DECIMAL(19))"
    rescaled_sql = f"IF(old.charts = 1 AND new.charts = 1, ({product_sql} - pmod({product_sql}, old.worth)) DIV old.worth, NULL)"
    return (
        with_chart_attributes(top_charts, songs, "song", worth="points")
        .repartition("player_id")
        .groupBy("player_id", "song")
        .agg(
            aggregate_season(base_season).alias("old"),
            aggregate_season(comparison_season).alias("new"),
        )
        .withColumn("rescaled", F.expr(rescaled_sql))
        .groupBy("player_id")
        .agg(
            F.sum("old.points").alias("before"),
            F.sum("new.points").alias("after"),
            F.expr("coalesce(sum(new.points - rescaled), 0) AS from_play"),
            F.expr("coalesce(sum(rescaled - old.points), 0) AS from_revaluing"),
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .withColumn(
            "from_other_songs", F.expr("after - before - from_play - from_revaluing")
        )
        .withColumnsRenamed(
            {"before": f"sp_{base_season}", "after": f"sp_{comparison_season}"}
        )
    )
