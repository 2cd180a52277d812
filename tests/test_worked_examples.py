"""Test the built-in queries against hand-calculated results on a small synthetic dataset with ties and nulls."""

from datetime import date

import pytest

from stepledger.queries.index import all_queries
from tests.support import (
    SEASON_ENDS,
    assert_same_rows,
    iso_timestamp,
    make_attempt,
    make_chart,
    sorted_rows,
    make_upload,
    write_tables,
)

A, B = "2023", "2024"

CATALOG = [
    make_chart(1, 7, 90_000, A, title="Oak", tech_description="Twist+, twist-"),
    make_chart(1, 7, 90_000, A, title="Oak", tech_description="Twist+, twist-"),
    make_chart(2, 8, None, A, title=None, tech_description="twist/STALL2"),
    make_chart(1, 7, 1_000, B, title="Elm"),
    make_chart(5, 7, 160_000, B, title=" OAK ", subtitle="", tech_description="+-"),
    make_chart(6, None, 500, B, title="Fir"),
]
FEED = [
    # Player 1 in 2023: a duplicate submission, a tied score, plays on and after the season end date, and an empty date.
    make_attempt(1, 1, "2023-06-01", 70_000, 9000, A),
    make_attempt(1, 1, "2023-06-01", 70_000, 9000, A),
    make_attempt(1, 1, "2023-06-03", 70_000, 9000, A, fantastic_plus=None),
    make_attempt(1, 1, "2023-06-19", 75_000, 9501, A),
    make_attempt(1, 2, "2023-06-20", 99, 10_000, A),
    make_attempt(1, 2, season=A, date_added=""),
    # Player 1 in 2024: an out-of-range accuracy, a null chart ID, an invalid date and a null date.
    make_attempt(1, 5, "2024-04-01", 150_000, 10_050),
    make_attempt(1, None, "2024-04-02", 7, None),
    make_attempt(1, 5, points=None, date_added=iso_timestamp("2024-02-30")),
    make_attempt(1, 5, points=None, date_added=None),
    make_attempt(2, 1, "2023-06-01", 10, 8000, A),
    make_attempt(3, 1, "2024-04-01", None, None, fantastic_plus=None),
]
TOP_SCORES = [
    make_attempt(1, 1, "2023-06-19", 100, 9500, A),
    make_attempt(1, 2, "2023-06-02", None, 8001, A),
    make_attempt(1, 5, "2024-04-01", 40, 9400),
    make_attempt(2, 1, "2023-06-01", 100, 9500, A),
    make_attempt(2, 2, "2023-06-20", 999, 9900, A),
    make_attempt(2, 5, "2024-04-01", 50, 9500),
    make_attempt(3, 1, "2024-04-01", None, None),
    make_attempt(4, 1, "2023-06-01", 30, 7000, A),
    make_attempt(5, 9, "2024-04-01", None, 6000),
]
STATED_FIGURES = [
    (1, A, "max_ex", 95.01),
    (1, A, "max_ex", 95.01),
    (1, A, "MAX_EX", 95.01),
    (1, B, "session_count", 2.0),
    (2, A, "song_points", 100.0),
    (4, A, "session_count", 0.0),
    (5, B, "total_points", None),
]
UPLOADS = [
    make_upload(
        1,
        [
            {"id": 1, "points": 10},
            {"id": 1, "points": 10},
            {"id": 2, "title": None},
            {"points": 1},
        ],
    ),
    make_upload(2, [{"id": 1, "points": 20}, {"id": 2}, {"points": 2}, None]),
    make_upload(3, [{"id": 1}]),
    make_upload(4, [{"id": "2", "Id": [], "isNoCmod": False}]),
]

# Expected rows per query. Each key is a query name, optionally followed by the columns to compare (default: all).
EXPECTED = {
    "max_ex": [(1, A, 95.01), (1, B, 100.5), (2, A, 80), (3, B, None)],
    "total_points": [
        (1, A, 100),
        (1, B, 40),
        (2, A, 100),
        (2, B, 50),
        (4, A, 30),
        (5, B, None),
    ],
    "session_count": [(1, A, 3), (1, B, 3), (2, A, 1), (3, B, 1)],
    "fa_plus_steps": [(1, A, 30), (1, B, 40), (2, A, 10), (3, B, None)],
    "submission_count": [(1, A, 4), (1, B, 4), (2, A, 1), (3, B, 1)],
    "play_days": [
        (1, A, date(2023, 6, 1), 2),
        (1, A, date(2023, 6, 3), 1),
        (1, A, date(2023, 6, 19), 1),
        (1, B, None, 2),
        (1, B, date(2024, 4, 1), 1),
        (1, B, date(2024, 4, 2), 1),
        (2, A, date(2023, 6, 1), 1),
        (3, B, date(2024, 4, 1), 1),
    ],
    "season_metrics": [
        (1, A, 95.01, 100, 3, 30, 4),
        (1, B, 100.5, 40, 3, 40, 4),
        (2, A, 80, 100, 1, 10, 1),
        (2, B, None, 50, 0, None, 0),
        (3, B, None, None, 1, None, 1),
        (4, A, None, 30, 0, None, 0),
        (5, B, None, None, 0, None, 0),
    ],
    "expected_totals": [
        (1, A, "MAX_EX", 95.01, None, False),
        (1, A, "max_ex", 95.01, 95.01, True),
        (1, A, "max_ex", 95.01, 95.01, True),
        (1, B, "session_count", 2, 3, False),
        (2, A, "song_points", 100, 100, True),
        (4, A, "session_count", 0, None, False),
        (5, B, "total_points", None, None, True),
    ],
    "count_reconciliation": [
        (1, 3, 3, True),
        (2, 2, 1, False),
        (3, 0, 1, False),
        (4, 1, 0, False),
        (5, 1, 0, False),
    ],
    "summary_preview player_id id title num_submissions avg_ex avg_points first_submit_timestamp": [
        (1, None, None, 1, None, 7, iso_timestamp("2024-04-02")),
        (1, "2023001", "Oak", 4, 91.25, 71_250, iso_timestamp("2023-06-01")),
        (1, "2024005", " OAK ", 3, 93.5, 150_000, iso_timestamp("2024-02-30")),
        (2, "2023001", "Oak", 1, 80, 10, iso_timestamp("2023-06-01")),
        (3, "2024001", "Elm", 1, None, None, iso_timestamp("2024-04-01")),
    ],
    "scores_with_best_flag is_best_score player_id ex": [
        *[(False, 1, ex) for ex in (None, 90, 90, 90, 90, 90, 95.01, 100.5)],
        *[(False, 2, 80), (False, 3, None)],
        *[
            (True, 1, 80.01),
            (True, 1, 94),
            (True, 1, 95),
            (True, 2, 95),
            (True, 2, 95),
            (True, 4, 70),
            (True, 5, 60),
        ],
    ],
    "song_comparison": [
        (1, "oak", "", "", 95, 94, -1, "declined"),
        (2, "oak", "", "", 95, 95, 0, "same"),
    ],
    "tech_tag_accuracy": [
        (1, A, "stall", 1, 80.01),
        (1, A, "twist", 2, 87.505),
        (2, A, "twist", 1, 95),
        (4, A, "twist", 1, 70),
    ],
    "progression_pace_gap": [
        (1, 0, 70_000, 150_000, 80_000),
        (1, 1, 70_000, 150_007, 80_007),
        (1, 2, 70_000, 150_007, 80_007),
        (1, 18, 75_000, 150_007, 75_007),
    ],
    "song_points_milestones": [
        (1, A, 75_000, date(2023, 6, 19), 3),
        (1, B, 75_000, date(2024, 4, 1), 1),
        (1, B, 150_000, date(2024, 4, 1), 1),
    ],
    "personal_best_history": [
        (1, A, 1, iso_timestamp("2023-06-01"), 1, 70_000, None, None),
        (1, A, 1, iso_timestamp("2023-06-19"), 3, 75_000, 70_000, 5_000),
        (1, B, 5, iso_timestamp("2024-04-01"), 1, 150_000, None, None),
        (2, A, 1, iso_timestamp("2023-06-01"), 1, 10, None, None),
    ],
    "season_leaderboard": [
        (1, A, 100, 100, 1, None, None),
        (1, B, 40, 40, 2, 1, -1),
        (2, A, 100, 100, 1, None, None),
        (2, B, 50, 50, 1, 1, 0),
        (4, A, 30, 30, 3, None, None),
    ],
    "chart_standings": [
        (1, A, 1, 95, 3, 1, 1 / 3, 0),
        (1, A, 2, 80.01, 1, 1, 0, 0),
        (1, B, 5, 94, 2, 2, 0, 1),
        (2, A, 1, 95, 3, 1, 1 / 3, 0),
        (2, B, 5, 95, 2, 1, 0.5, 0),
        (4, A, 1, 70, 3, 3, 0, 25),
        (5, B, 9, 60, 1, 1, 0, 0),
    ],
    "chart_statistics": [
        (A, 1, "Oak", 7, 5, 2, 87.505, 95.01),
        (A, 2, None, 8, 0, 0, None, None),
        (B, 1, "Elm", 7, 1, 1, None, None),
        (B, 5, " OAK ", 7, 3, 1, 100.5, 100.5),
        (B, 6, "Fir", None, 0, 0, None, None),
    ],
    "level_completion": [
        (1, A, 7, 1, 1, 90_000, 100, 1),
        (1, A, 8, 1, 1, 0, 0, 1),
        (1, B, 7, 2, 1, 161_000, 40, 0.5),
        (2, A, 7, 1, 1, 90_000, 100, 1),
        (2, A, 8, 1, 0, 0, 0, 0),
        (2, B, 7, 2, 1, 161_000, 50, 0.5),
        (4, A, 7, 1, 1, 90_000, 30, 1),
        (4, A, 8, 1, 0, 0, 0, 0),
        (5, B, 7, 2, 0, 161_000, 0, 0),
    ],
    "season_retention": [(A, A, 2, 2, 1, 2), (A, B, 2, 1, 0.5, 3), (B, B, 1, 1, 1, 1)],
    "catalog_conflicts": [(B, 1, 3, 3, 10, 20)],
    "export_schema_profile field_name json_type entries documents": [
        ("Id", "array", 1, 1),
        ("id", "number", 6, 3),
        ("id", "string", 1, 1),
        ("isNoCmod", "boolean", 1, 1),
        ("points", "number", 5, 2),
        ("title", "null", 1, 1),
    ],
    # Oak's 100 points from 2023 rescale to 100 * 160,000 / 90,000 = 177.7 in 2024.
    "song_points_change_breakdown": [
        (1, 100, 40, -137, 77, 0),
        (2, 100, 50, -127, 77, 0),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        seasons=[
            {"tournament_year": season, "end_date": end_date}
            for season, end_date in SEASON_ENDS.items()
        ],
        chart_catalog=CATALOG,
        submissions=FEED,
        top_scores=TOP_SCORES,
        stated_figures=[
            dict(zip(["player_id", "tournament_year", "metric", "expected"], row))
            for row in STATED_FIGURES
        ],
        exports=UPLOADS,
    )


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(spark, tables, case):
    query_name, *columns = case.split()
    assert_same_rows(
        sorted_rows(all_queries()[query_name](spark, tables), *columns), EXPECTED[case]
    )
