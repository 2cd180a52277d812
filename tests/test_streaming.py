"""Tests for streaming tables: restarts, replayed batches and late-arriving data."""

import os
import random
import time
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.cleaning import clean_scores, filter_within_season
from stepledger.operators.progression import compute_song_points_progression
from stepledger.queries import live as stated
from stepledger.queries.inputs import CompetitionData
from stepledger.sources.export_files import stream_export_files, write_export_files
from stepledger.sources.tables import build_seasons_table
from stepledger.streaming.activity import LiveLevelActivity, LivePlayerActivity
from stepledger.streaming.feed import stream_feed
from stepledger.streaming.intake import LiveDistinctAttempts, LiveExportTotals
from stepledger.streaming.rankings import (
    LiveChartLeaderboards,
    LiveProgression,
    LiveSongPoints,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SEASON_ENDS,
    make_arrow_table,
    assert_same_rows,
    make_attempt,
    write_invalid_export_files,
    make_entry,
    make_play,
    sorted_rows,
    count_scanned_rows,
    run_sql,
    make_scores_df,
    table,
    make_upload,
)

REFERENCE_SQL = {
    LiveSongPoints: stated.STREAM_SONG_POINTS_SQL,
    LiveProgression: stated.STREAM_SONG_POINTS_PROGRESSION_SQL,
    LiveChartLeaderboards: stated.STREAM_CHART_LEADERBOARDS_SQL,
    LivePlayerActivity: stated.STREAM_SESSION_COUNT_SQL,
    LiveLevelActivity: stated.STREAM_LEVEL_ACTIVITY_SQL,
    LiveDistinctAttempts: stated.STREAM_SUBMISSION_DEDUP_SQL,
}


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a submissions file to the landing folder and returns the folder's raw stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(attempts):
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(make_arrow_table("submissions", attempts), tmp_path / "draft")
        (tmp_path / "draft").rename(landing_dir / f"{file_index}.parquet")
        return stream_feed(spark, str(landing_dir), files_per_batch=1)

    return write_batch


def read_last_published_rows(spark, live_table, *columns):
    return sorted_rows(spark.read.parquet(live_table.table.folders()[-1]), *columns)


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, folders, output, land, stopping, kind
):
    data = CompetitionData(spark, folders["awkward"])
    feed = generate_edge_case_tables()["submissions"]
    random.Random(1).shuffle(feed)

    def restart_with(attempts):
        stream = land(attempts) if attempts else raw_stream
        if kind is not LiveDistinctAttempts:
            stream = with_chart_attributes(
                filter_within_season(clean_scores(stream), data.seasons),
                data.charts,
                "level",
            )
        return kind(spark, output).catch_up(stream)

    raw_stream = land(feed[0::3])
    restart_with([])
    with stopping("output"):
        restart_with(feed[1::3])
    with stopping("output", after=True):
        restart_with([])
    result_df = restart_with(feed[2::3])

    assert_same_rows(
        sorted_rows(result_df),
        sorted_rows(run_sql(folders["awkward"], REFERENCE_SQL[kind])),
    )


def test_small_top_n_stays_exact_across_out_of_order_batches(spark, output, land):
    feed = [
        row
        for row in generate_edge_case_tables()["submissions"]
        if row["tournament_year"] == "2024"
    ]
    random.Random(2).shuffle(feed)
    for batch in range(10):
        stream = land(feed[batch::10])

    progression_df = LiveProgression(spark, output, limit=3).catch_up(
        clean_scores(stream)
    )

    assert sorted_rows(progression_df) == sorted_rows(
        compute_song_points_progression(make_scores_df(spark, feed), limit=3)
    )


def test_late_play_updates_only_its_day_and_later_days(spark, output, land):
    live_table = LiveProgression(spark, output, limit=2)
    on_time_attempts = [
        make_attempt(chart=n, day=f"2024-04-0{n}", points=n * 10) for n in (1, 3, 5, 7)
    ]
    live_table.catch_up(clean_scores(land([*on_time_attempts, make_attempt(player=2)])))

    progression_df = live_table.catch_up(
        clean_scores(land([make_attempt(chart=1, day="2024-04-02", points=40)]))
    )

    assert sorted_rows(progression_df.filter("player_id = 1"), "running_sp") == [
        (10,),
        (40,),
        (70,),
        (90,),
        (120,),
    ]
    assert read_last_published_rows(spark, live_table, "date_played") == [
        (date(2024, 4, n),) for n in (2, 3, 5)
    ]


def test_new_best_scores_are_persisted_when_total_is_unchanged(spark, output, land):
    land([make_attempt(chart=1, points=10)])
    land([make_attempt(chart=2, points=5), make_attempt(chart=3, points=-5)])
    stream = land([make_attempt(chart=3, day="2024-04-02", points=1)])

    assert sorted_rows(
        LiveProgression(spark, output).catch_up(clean_scores(stream)), "running_sp"
    ) == [(10,), (16,)]


def test_late_play_merges_two_streaks(spark, output, land):
    live_table = LivePlayerActivity(spark, output)
    on_time_attempts = [make_attempt(day=f"2024-04-0{n}") for n in (1, 2, 4, 5)]
    initial_df = live_table.catch_up(
        clean_scores(land([*on_time_attempts, make_attempt(player=2, date_added="")]))
    )
    assert sorted_rows(initial_df, "player_id", "session_count", "longest_streak") == [
        (1, 4, 2),
        (2, 1, 0),
    ]

    live_table.catch_up(
        clean_scores(
            land([make_attempt(day="2024-04-03", received_at=datetime(2024, 9, 1))])
        )
    )

    assert read_last_published_rows(
        spark, live_table, "player_id", "session_count", "longest_streak"
    ) == [(1, 5, 5)]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, output, land):
    live_table = LivePlayerActivity(spark, output)
    live_table.catch_up(clean_scores(land([make_attempt()])))

    stream = clean_scores(land([make_attempt()]))
    old_mtime = time.time() - timedelta(days=200).total_seconds()
    os.utime(tmp_path / "landing" / "1.parquet", (old_mtime, old_mtime))

    assert sorted_rows(live_table.catch_up(stream), "submission_count") == [(2,)]


def test_running_stream_ingests_new_files(spark, output, land):
    live_table = LiveSongPoints(spark, output)
    query = live_table.follow(
        clean_scores(land([make_attempt(chart=1)])), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert sorted_rows(live_table.read(), "song_points") == [(100,)]
        land([make_attempt(chart=2)])
        # Wait twice: the first call can return after a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert sorted_rows(live_table.read(), "song_points") == [(200,)]
    finally:
        query.stop()


def test_evicted_chart_reenters_top_n_with_higher_score(spark, output, land):
    live_table = LiveSongPoints(spark, output, limit=2)
    live_table.catch_up(
        clean_scores(land([make_attempt(chart=n, points=n * 10) for n in (1, 2, 3)]))
    )

    result_df = live_table.catch_up(
        clean_scores(
            land([make_attempt(chart=1, points=25), make_attempt(chart=3, points=29)])
        )
    )

    assert sorted_rows(result_df, "song_points", "charts_counted") == [(55, 2)]


def test_play_is_late_only_when_delay_exceeds_one_hour(spark, output, land):
    arrival_times = datetime(2024, 4, 1, 13), datetime(2024, 4, 1, 13, 0, 0, 1)
    stream = clean_scores(
        land([make_attempt(received_at=arrival_time) for arrival_time in arrival_times])
    )

    result_df = LiveLevelActivity(spark, output).catch_up(
        stream.selectExpr("*", "7 AS level")
    )

    assert sorted_rows(result_df, "num_submissions", "late_submissions") == [(2, 1)]


def test_stale_or_corrupt_export_does_not_overwrite_latest(
    spark, tmp_path, output, stopping
):
    folder = str(tmp_path / "uploads")
    live_table = LiveExportTotals(
        spark, output, build_seasons_table(spark, SEASON_ENDS)
    )

    def ingest(*uploads):
        write_export_files(table(spark, "exports", uploads), folder)
        return sorted_rows(
            live_table.catch_up(stream_export_files(spark, folder, 10)),
            "export_id",
            "song_points",
        )

    assert ingest(make_upload(5, [make_entry(1, make_play(points=50))])) == [(5, 50)]
    # The second upload is deliberately truncated.
    with stopping("output"):
        ingest(
            make_upload(4, [make_entry(1, make_play(points=40))]),
            make_upload(6, '{"charts": ['),
        )
    assert ingest() == [(5, 50)]
    assert ingest(make_upload(7, [])) == [(7, None)]
    assert sorted_rows(live_table.quarantine.read(), "export_id") == [(6,)]

    # An empty file is quarantined exactly once, even if it is the only file in its batch.
    assert ingest(make_upload(8, "")) == [(7, None)]
    assert sorted_rows(live_table.quarantine.read(), "export_id") == [(6,), (8,)]
    invalid_rows = write_invalid_export_files(folder)
    assert ingest() == [(7, None)]
    quarantined_rows = sorted_rows(live_table.quarantine.read().drop("file"))
    assert len(quarantined_rows) == 5 and invalid_rows < set(quarantined_rows)


def test_empty_files_are_quarantined_once_across_source_log_compaction(
    spark, tmp_path, output
):
    session = spark.newSession()
    folder = str(tmp_path / "uploads é")
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    uploads = [
        make_upload(1, "", season="cup 7/8"),
        make_upload(2, ""),
        make_upload(3, [], season="cup 7/8"),
    ]
    write_export_files(table(session, "exports", uploads), folder)
    live_table = LiveExportTotals(session, output, build_seasons_table(session, {}))

    live_table.catch_up(stream_export_files(session, folder, 1))

    assert sorted_rows(
        live_table.quarantine.read(), "export_id", "tournament_year"
    ) == [(1, "cup 7/8"), (2, "2024")]


@pytest.mark.parametrize("kind", [LiveSongPoints, LiveProgression])
def test_single_player_batch_avoids_full_season_scan(
    spark, output, land, monkeypatch, kind
):
    live_table = kind(spark, output)
    scanned_row_counts = []
    live_table.catch_up(
        clean_scores(land([make_attempt(player) for player in range(40_000)]))
    )
    original_lookup = live_table.table.lookup

    def instrumented_lookup(keys):
        scanned_row_counts.append(count_scanned_rows(original_lookup(keys), output))
        return original_lookup(keys)

    monkeypatch.setattr(live_table.table, "lookup", instrumented_lookup)
    result_df = live_table.catch_up(clean_scores(land([make_attempt(1234, chart=2)])))

    assert (
        result_df.filter("player_id = 1234").first()[2 if kind is LiveSongPoints else 3]
        == 200
    )
    assert 0 < sum(scanned_row_counts) <= 2_000
