"""Streaming activity aggregations over cleaned, eligible scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.dates import longest_streak, parse_play_time
from stepledger.rules import PLAYER_SEASON_KEY
from stepledger.streaming.live_table import LiveTable


class LivePlayerActivity(LiveTable):
    """Session count, longest daily streak, submission count and FA+ steps per player and season.

    The state stores the set of dates played, so a late-arriving play can still merge two streaks.
    """

    key = PLAYER_SEASON_KEY

    def prepare(self, stream: DataFrame) -> DataFrame:
        play_dates = F.collect_set("score_date")
        undated_session_count = (F.count("*") > F.count("score_date")).cast("bigint")
        return stream.groupBy(*self.key).agg(
            (F.size(play_dates) + undated_session_count).alias("session_count"),
            longest_streak(play_dates).alias("longest_streak"),
            F.count("*").alias("submission_count"),
            F.sum("fantastic_plus").alias("fa_plus_steps"),
        )


class LiveLevelActivity(LiveTable):
    """Daily submission count, late submission count, FA+ steps and maximum EX score per level.

    The input must have a ``level`` column. The state holds one row per day and level, regardless of volume.
    """

    key = ("tournament_year", "score_date", "level")

    def prepare(self, stream: DataFrame) -> DataFrame:
        late_cutoff = parse_play_time(F.col("date_added")) + F.expr("INTERVAL 1 HOUR")
        return (
            stream.filter("score_date IS NOT NULL")
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("num_submissions"),
                F.count_if(F.col("received_at") > late_cutoff).alias(
                    "late_submissions"
                ),
                F.sum("fantastic_plus").alias("fa_plus_steps"),
                F.max("ex").alias("max_ex"),
            )
        )
