"""Point-in-time snapshots of a player's points and top charts, derived from their attempts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.metrics import song_points
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import MAX_COUNTING_CHARTS, PLAYER_CHART_KEY, PLAYER_SEASON_KEY


def compute_best_points(scores: DataFrame) -> DataFrame:
    """Return each player's highest points per chart. Attempts with a null chart id are grouped as one chart."""
    return scores.groupBy(PLAYER_CHART_KEY).agg(F.max("points").alias("points"))


def get_top_charts(
    best_points: DataFrame, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Return the rows of ``best_points`` that count towards song points. Ties go to the lower chart id."""
    return top_n_per_group(
        best_points, PLAYER_SEASON_KEY, [F.desc("points"), "chart_id"], limit
    ).drop("rank")


def compute_best_points_as_of(scores: DataFrame, as_of_date: date) -> DataFrame:
    """Apply ``compute_best_points`` to the attempts dated on or before ``as_of_date``.

    Valid timestamps sort lexicographically, so the same bound on ``date_added`` lets the scan skip later files.
    """
    pushdown_filter = F.col("date_added") < f"{as_of_date.isoformat()}T24"
    return compute_best_points(
        scores.filter(pushdown_filter & (F.col("score_date") <= F.lit(as_of_date)))
    )


def compute_song_points_as_of(
    scores: DataFrame, as_of_date: date, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Return song points at the end of ``as_of_date`` as ``running_sp``."""
    return song_points(
        compute_best_points_as_of(scores, as_of_date), limit
    ).withColumnRenamed("song_points", "running_sp")


def get_top_charts_as_of(
    scores: DataFrame,
    charts: DataFrame,
    as_of_date: date,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Return the charts that count towards ``compute_song_points_as_of``, with their titles."""
    top_charts = get_top_charts(compute_best_points_as_of(scores, as_of_date), limit)
    return with_chart_attributes(top_charts, charts, "title").select(
        *PLAYER_CHART_KEY, "points", "title"
    )
