"""Streaming queries that populate the live tables by replaying historical data in micro-batches."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.cleaning import clean_scores, filter_within_season
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.queries.progression import SONG_POINTS_PROGRESSION_SQL
from stepledger.queries.reports import EXPORT_FIGURES_SQL
from stepledger.sources.export_files import stream_export_files
from stepledger.sources.workspace import new_scratch_path, staging_folder
from stepledger.streaming.activity import LiveLevelActivity, LivePlayerActivity
from stepledger.streaming.feed import replay_feed
from stepledger.streaming.intake import LiveDistinctAttempts, LiveExportTotals
from stepledger.streaming.rankings import (
    LiveChartLeaderboards,
    LiveProgression,
    LiveSongPoints,
)

_BATCHES = 3


@contextmanager
def _replay_raw_feed(data: CompetitionData) -> Iterator[DataFrame]:
    with staging_folder(data.spark, "feed") as staging_dir:
        yield replay_feed(data.table("submissions"), staging_dir, _BATCHES)


@contextmanager
def _replay_in_season_feed(data: CompetitionData) -> Iterator[DataFrame]:
    with _replay_raw_feed(data) as feed:
        yield filter_within_season(clean_scores(feed), data.seasons)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's season totals from a file stream of exports."""
    data = CompetitionData(spark, data_dir)
    files_per_batch = max(1, math.ceil(data.table("exports").count() / _BATCHES))
    live_table = LiveExportTotals(
        spark, new_scratch_path(spark, "export-totals"), data.seasons
    )
    with data.export_files() as export_dir:
        return live_table.catch_up(
            stream_export_files(spark, export_dir, files_per_batch)
        )


STREAM_EXPORT_INGEST_SQL = f"""{EXPORT_FIGURES_SQL}
SELECT player_id, tournament_year, export_id, submission_count, total_points, song_points
FROM actual_figures
"""


def stream_song_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's song points from the submission stream."""
    live_table = LiveSongPoints(spark, new_scratch_path(spark, "song-points"))
    with _replay_in_season_feed(CompetitionData(spark, data_dir)) as feed:
        return live_table.catch_up(feed)


STREAM_SONG_POINTS_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, list_sum(max(points, 75))::BIGINT AS song_points,
    least(count(points), 75)::INT AS charts_counted
FROM (SELECT player_id, tournament_year, chart_id, max(points) AS points FROM scores GROUP BY ALL)
GROUP BY ALL
"""


def stream_song_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily song points from the stream, correcting past days for late-arriving plays."""
    live_table = LiveProgression(spark, new_scratch_path(spark, "progression"))
    with _replay_in_season_feed(CompetitionData(spark, data_dir)) as feed:
        return live_table.catch_up(feed)


STREAM_SONG_POINTS_PROGRESSION_SQL = SONG_POINTS_PROGRESSION_SQL


def stream_submission_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed attempts, which clients may resend minutes or weeks later."""
    live_table = LiveDistinctAttempts(
        spark, new_scratch_path(spark, "distinct-attempts")
    )
    with _replay_raw_feed(CompetitionData(spark, data_dir)) as feed:
        return live_table.catch_up(feed)


STREAM_SUBMISSION_DEDUP_SQL = """
SELECT DISTINCT player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus, ex,
    points
FROM submissions
"""


def stream_level_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by day and level, including a count of late-arriving submissions."""
    data = CompetitionData(spark, data_dir)
    live_table = LiveLevelActivity(spark, new_scratch_path(spark, "level-activity"))
    with _replay_in_season_feed(data) as feed:
        return live_table.catch_up(with_chart_attributes(feed, data.charts, "level"))


STREAM_LEVEL_ACTIVITY_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, score_date, level, count(*) AS num_submissions,
    count(*) FILTER (received_at > try_cast(date_added[:23] AS TIMESTAMP) + INTERVAL 1 HOUR)
        AS late_submissions,
    sum(fantastic_plus)::BIGINT AS fa_plus_steps, max(ex) / 100 AS max_ex
FROM scores LEFT JOIN charts USING (tournament_year, chart_id)
WHERE score_date IS NOT NULL GROUP BY ALL
"""


def stream_chart_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each chart's top 10 players by accuracy."""
    live_table = LiveChartLeaderboards(
        spark, new_scratch_path(spark, "chart-leaderboards")
    )
    with _replay_in_season_feed(CompetitionData(spark, data_dir)) as feed:
        return live_table.catch_up(feed)


STREAM_CHART_LEADERBOARDS_SQL = f"""{FEED_INPUTS_SQL},
marks AS (
    SELECT tournament_year, chart_id, player_id, max(ex) / 100 AS top_ex,
        first(date_added ORDER BY ex DESC, date_added) AS reached
    FROM scores WHERE score_date IS NOT NULL AND chart_id IS NOT NULL AND ex IS NOT NULL GROUP BY ALL
)
SELECT tournament_year, chart_id,
    row_number() OVER (
        PARTITION BY tournament_year, chart_id ORDER BY top_ex DESC, reached, player_id
    )::INT AS place,
    player_id, top_ex AS ex, reached AS date_added
FROM marks QUALIFY place <= 10
"""


def stream_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's longest daily streak and session, submission and FA+ step counts."""
    live_table = LivePlayerActivity(spark, new_scratch_path(spark, "player-activity"))
    with _replay_in_season_feed(CompetitionData(spark, data_dir)) as feed:
        return live_table.catch_up(feed)


STREAM_SESSION_COUNT_SQL = f"""{FEED_INPUTS_SQL},
days AS (
    SELECT player_id, tournament_year, score_date, count(*) AS n, sum(fantastic_plus) AS steps,
        score_date - row_number() OVER (PARTITION BY player_id, tournament_year ORDER BY score_date)::INT
            AS streak
    FROM scores GROUP BY player_id, tournament_year, score_date
)
SELECT player_id, tournament_year, count(*) AS session_count, max(streak_days)::INT AS longest_streak,
    sum(n)::BIGINT AS submission_count, sum(steps)::BIGINT AS fa_plus_steps
FROM (
    SELECT *, count(score_date) OVER (PARTITION BY player_id, tournament_year, streak) AS streak_days
    FROM days
)
GROUP BY ALL
"""
