"""Streaming top-N rankings over cleaned scores that count towards the standings.

An entry outside the top N can only enter it through a new, better score, so the current top N is
the only state required. Each micro-batch is ranked together with the stored rankings for its keys,
using the same operators as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once, total
from stepledger.operators.leaderboards import get_chart_leaders
from stepledger.operators.progression import compute_running_top_n
from stepledger.operators.snapshots import compute_best_points, get_top_charts
from stepledger.rules import (
    LEADERBOARD_SIZE,
    MAX_COUNTING_CHARTS,
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
    SEASON_CHART_KEY,
)
from stepledger.streaming.live_table import MergingTable


class LiveSongPoints(MergingTable):
    """Maintain each player's song points and the number of charts that contribute to them."""

    key = merged_by = PLAYER_SEASON_KEY

    def __init__(
        self, spark: SparkSession, path: str, limit: int = MAX_COUNTING_CHARTS
    ):
        super().__init__(spark, path)
        self.limit = limit

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PLAYER_CHART_KEY, "points")

    def changes(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        if existing_df is not None:
            batch_df = batch_df.unionByName(
                existing_df.select(*PLAYER_SEASON_KEY, F.inline("listed"))
            )
        return (
            get_top_charts(compute_best_points(batch_df), self.limit)
            .groupBy(PLAYER_SEASON_KEY)
            .agg(
                F.sum("points").alias("song_points"),
                F.count("points").cast("int").alias("charts_counted"),
                F.collect_list(F.struct("chart_id", "points")).alias("listed"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("listed")


class LiveProgression(MergingTable):
    """Maintain each player's song points per play day. A late-arriving play updates its day and all later ones.

    Each row also stores the personal bests set on that day, so that the series can be recomputed.
    """

    key = (*PLAYER_SEASON_KEY, "date_played")
    merged_by = PLAYER_SEASON_KEY

    def __init__(
        self, spark: SparkSession, path: str, limit: int = MAX_COUNTING_CHARTS
    ):
        super().__init__(spark, path)
        self.limit = limit

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("score_date IS NOT NULL").select(
            *PLAYER_CHART_KEY, "score_date", "points"
        )

    def changes(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        scores_df = batch_df.selectExpr(
            "*", "bigint(NULL) AS stored_points", "bigint(NULL) AS stored_sp"
        )
        if existing_df is not None:
            history_df = existing_df.selectExpr(
                *PLAYER_SEASON_KEY,
                "date_played AS score_date",
                "running_sp AS stored_sp",
                "inline_outer(new_bests)"
            )
            scores_df = scores_df.unionByName(
                history_df.withColumn("stored_points", F.col("points"))
            )
        daily_bests_df = scores_df.groupBy(*PLAYER_CHART_KEY, "score_date").agg(
            *[
                F.max(name).alias(name)
                for name in ("points", "stored_points", "stored_sp")
            ]
        )
        running_top_df = compute_running_top_n(
            daily_bests_df,
            F.col("points"),
            self.limit,
            new_bests=F.expr(
                "collect_list(IF(gained IS NULL, NULL, struct(chart_id, points)))"
            ),
            has_news=F.expr(
                "bool_or(gained IS NOT NULL AND NOT (points <=> stored_points))"
            ),
            stored_sp=F.max("stored_sp"),
        )
        return (
            running_top_df.withColumn("running_sp", evaluate_once(total(F.col("top"))))
            .filter("has_news OR stored_sp IS NULL OR running_sp <> stored_sp")
            .select(*self.key, "running_sp", "new_bests")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("new_bests")


class LiveChartLeaderboards(MergingTable):
    """Maintain a leaderboard of the most accurate players for each chart."""

    key = merged_by = SEASON_CHART_KEY

    def __init__(
        self, spark: SparkSession, path: str, leaderboard_size: int = LEADERBOARD_SIZE
    ):
        super().__init__(spark, path)
        self.places = leaderboard_size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("score_date IS NOT NULL").select(
            *PLAYER_CHART_KEY, "ex", "date_added"
        )

    def changes(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        if existing_df is not None:
            batch_df = batch_df.unionByName(
                existing_df.select(*SEASON_CHART_KEY, F.inline("board")).drop("place")
            )
        entry_struct = F.struct("place", "player_id", "ex", "date_added")
        leaders_df = get_chart_leaders(batch_df, self.places)
        return leaders_df.groupBy(SEASON_CHART_KEY).agg(
            F.collect_list(entry_struct).alias("board")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*SEASON_CHART_KEY, F.inline("board"))
