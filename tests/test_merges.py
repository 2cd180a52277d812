"""Tests for merges into stored tables: load order, idempotency and failure recovery."""

import pytest

from stepledger.plans.merges import BestScores, ExportScores, RunningSummary
from stepledger.sources.store import LoadId
from stepledger.sources.tables import build_seasons_table
from tests.support import (
    SEASON_ENDS,
    iso_timestamp,
    make_attempt,
    make_entry,
    make_exports_df,
    make_play,
    sorted_rows,
    make_scores_df,
    make_upload,
)

FIRST_UPLOADS = [
    make_upload(10 + player, [make_entry(1, make_play(points=10))], player)
    for player in range(1, 6)
]
# In order: a newer export, a newer one without attempts, a deliberately malformed one, a stale one, a new player.
SECOND_UPLOADS = [
    make_upload(21, [make_entry(2, make_play(points=20), make_play(points=20))], 1),
    make_upload(22, [], 2),
    make_upload(23, "<html></html>", 3),
    make_upload(4, [make_entry(1, make_play(points=20))], 4),
    make_upload(26, [make_entry(1, make_play(points=20))], 6),
]
EXPECTED_MERGED_ROWS = [
    (1, 21, 20),
    (1, 21, 20),
    (3, 13, 10),
    (4, 14, 10),
    (5, 15, 10),
    (6, 26, 20),
]


@pytest.mark.parametrize("order", ["12", "21", "1221"])
def test_merge_keeps_latest_valid_export_regardless_of_load_order(spark, output, order):
    target = ExportScores(spark, output)
    for batch in order:
        uploads = FIRST_UPLOADS if batch == "1" else SECOND_UPLOADS
        target.merge(
            make_exports_df(spark, uploads), build_seasons_table(spark, SEASON_ENDS)
        )

    assert (
        sorted_rows(target.read(), "player_id", "export_id", "points")
        == EXPECTED_MERGED_ROWS
    )


def test_export_merge_is_atomic_and_retryable(spark, output, stopping):
    target = ExportScores(spark, output)
    seasons = build_seasons_table(spark, SEASON_ENDS)
    target.merge(make_exports_df(spark, FIRST_UPLOADS), seasons)
    rows_before = sorted_rows(target.read())

    with stopping("output"):
        target.merge(make_exports_df(spark, SECOND_UPLOADS), seasons)
    assert sorted_rows(target.read()) == rows_before

    target.merge(make_exports_df(spark, SECOND_UPLOADS), seasons)
    assert (
        sorted_rows(target.read(), "player_id", "export_id", "points")
        == EXPECTED_MERGED_ROWS
    )
    assert sorted_rows(spark.read.parquet(target.table.folders()[-1]), "player_id") == [
        (1,),
        (2,),
        (6,),
    ]


def test_best_scores_upsert_updates_only_on_higher_points(spark, output, stopping):
    initial_rows = [
        make_attempt(chart=1),
        make_attempt(chart=2),
        make_attempt(chart=3, points=None),
        make_attempt(chart=4),
    ]
    incoming_rows = [
        make_attempt(chart=1, ex=9999),
        make_attempt(chart=2, points=200, date_added=None),
        make_attempt(chart=2, points=200, day="2024-04-03"),
        make_attempt(chart=2, points=200, day="2024-04-02", ex=1),
        make_attempt(chart=3, points=-5),
        make_attempt(chart=4, points=900, ex=None),
        make_attempt(chart=5),
        make_attempt(chart=None),
    ]
    expected = [
        (1, 100, iso_timestamp("2024-04-01"), "kept"),
        (2, 200, iso_timestamp("2024-04-03"), "updated"),
        (3, -5, iso_timestamp("2024-04-01"), "updated"),
        (4, 100, iso_timestamp("2024-04-01"), "kept"),
        (5, 100, iso_timestamp("2024-04-01"), "inserted"),
    ]
    target = BestScores(spark, output)
    target.start_from(make_scores_df(spark, initial_rows))
    with stopping("output"):
        target.merge(make_scores_df(spark, incoming_rows))

    for _ in range(2):
        target.start_from(make_scores_df(spark, initial_rows))
        target.merge(make_scores_df(spark, incoming_rows * 2))
        assert (
            sorted_rows(target.read(), "chart_id", "points", "date_added", "outcome")
            == expected
        )


@pytest.mark.parametrize("committed", [False, True])
def test_summary_load_is_applied_exactly_once_after_interruption(
    spark, output, stopping, committed
):
    first_batch = [
        make_attempt(chart=1),
        make_attempt(chart=None, ex=9000),
        make_attempt(chart=None, ex=None),
    ]
    second_batch = [
        make_attempt(chart=None, ex=9001, day="2024-03-01"),
        make_attempt(chart=2),
    ]
    target = RunningSummary(spark, output)
    target.merge(make_scores_df(spark, first_batch), LoadId("monday"))

    with stopping("output", after=committed):
        target.merge(make_scores_df(spark, second_batch), LoadId("tuesday"))
    target.merge(make_scores_df(spark, second_batch), LoadId("tuesday"))
    target.merge(make_scores_df(spark, first_batch), LoadId("monday"))

    columns = (
        "chart_id",
        "num_submissions",
        "avg_ex",
        "first_submit_timestamp",
        "outcome",
    )
    assert sorted_rows(target.read(), *columns) == [
        (None, 3, 90.01, iso_timestamp("2024-03-01"), "updated"),
        (1, 1, 90.0, iso_timestamp("2024-04-01"), "kept"),
        (2, 1, 90.0, iso_timestamp("2024-04-01"), "inserted"),
    ]
