"""End-to-end CLI tests on two export files, checked against hand-calculated values."""

import json
import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest

from stepledger.cli import main
from stepledger.operators import (
    best_plays,
    metrics,
    progression,
    quality,
    snapshots,
    summary,
)
from stepledger.sources.store import open_table
from tests.support import assert_same_rows, sorted_rows
from tests.two_seasons import ENTRIES_2023, ENTRIES_2024

YEAR = "tournament_year"


@pytest.fixture(scope="module")
def comparison(spark, tmp_path_factory):
    """Run the ``compare`` command and return its output folder and captured stdout."""
    folder = tmp_path_factory.mktemp("two-seasons")
    (folder / "last year.json").write_text(
        json.dumps({"charts": ENTRIES_2023}, indent=2)
    )
    (folder / "this year.json").write_text(
        json.dumps({"charts": ENTRIES_2024}, indent=2)
    )
    file_args = [f"2023={folder}/last year.json", f"2024={folder}/this year.json"]
    option_args = [
        "--end-date",
        "2023=2023-06-19",
        "--as-of",
        "2024-03-23",
        "--levels",
        "2024=7,15",
    ]
    stated_args = ["--stated", "2023=song_points:7280", "--stated", "2024=max_ex:99.5"]
    with redirect_stdout(StringIO()) as stdout:
        main(
            [
                "compare",
                *file_args,
                *option_args,
                *stated_args,
                "--output",
                f"{folder}/out",
            ]
        )
    return f"{folder}/out", stdout.getvalue()


@pytest.fixture(scope="module")
def stored(spark, comparison):
    return lambda name: open_table(spark, f"{comparison[0]}/{name}").read()


def test_report_applies_as_of_levels_and_stated_options(stored):
    assert sorted_rows(
        stored("sections").filter(f"{YEAR} = '2024'"),
        "section",
        "place",
        "title",
        "max_points",
    ) == [
        ("level_15", 1, "Juniper", 3001),
        ("level_15", 2, "Kapok", 5000),
        ("level_7", 1, "Hazel", 1100),
        ("top_75", 1, "Juniper", 3000),
        ("top_75", 2, "Hazel", 1100),
    ]
    assert sorted_rows(stored("stated_figures"), "metric", "actual", "ok") == [
        ("max_ex", 100, False),
        ("song_points", 7280, True),
    ]


def test_printed_tables_are_sorted(comparison):
    top_plays_text, progression_text = re.search(
        "top_plays(.*)progression(.*)level_comparison", comparison[1], re.DOTALL
    ).groups()

    assert (
        re.findall("[A-Z][a-z]+", top_plays_text)
        == "Ginkgo Alder Birch Cedar Dogwood Kapok Juniper Hazel".split()
    )
    assert re.findall(r"-(\d\d-\d\d)", progression_text) == [
        "03-18",
        "03-19",
        "06-19",
        "03-23",
        "04-18",
    ]


def test_cutoff_includes_end_date_and_drops_late_record(stored):
    counts = sorted_rows(
        stored("ingest_report"),
        YEAR,
        "chart_entries",
        "score_rows",
        "cut_score_rows",
        "best_rows",
    )
    assert counts == [("2023", 7, 8, 1, 5), ("2024", 4, 4, 0, 3)]


def test_headline_metrics(stored):
    assert_same_rows(
        sorted_rows(stored("metric_comparison").drop("player_id")),
        [
            ("fa_plus_steps", 1250, 1510, 260, 260 / 1250),
            ("max_ex", 99.5, 100, 0.5, 0.5 / 99.5),
            ("session_count", 3, 2, -1, -1 / 3),
            ("song_points", 7280, 9101, 1821, 1821 / 7280),
            ("submission_count", 8, 4, -4, -0.5),
            ("total_points", 7280, 9101, 1821, 1821 / 7280),
        ],
    )


def test_song_points_counts_tie_at_top_n_boundary_once(stored):
    assert sorted_rows(
        metrics.song_points(stored("best_scores"), 2), "song_points"
    ) == [(4490,), (8001,)]


def test_highest_ex_plays_includes_all_ties(stored):
    rows = sorted_rows(stored("highest_ex_plays"), YEAR, "title", "max_points")
    assert rows == [
        ("2023", "Alder", 1000),
        ("2023", "Birch", 1000),
        ("2024", "Hazel", 1100),
    ]


def test_top_ex_per_level_exceeds_limit_on_ties(stored):
    level_df = stored("top_ex_per_level").filter(
        "tournament_year = '2023' AND level = 7"
    )
    assert sorted_rows(level_df, "rank") == [(1,), (1,), (3,), (3,)]


def test_top_plays_break_ties_by_chart_id(stored):
    top_plays_df = best_plays.top_plays(stored("best_scores"), stored("charts"), 2)
    assert sorted_rows(top_plays_df, "title") == [
        ("Alder",),
        ("Ginkgo",),
        ("Juniper",),
        ("Kapok",),
    ]
    assert stored("top_plays").count() == 8


def test_progression_aligns_seasons_on_common_axis(stored):
    assert_same_rows(
        sorted_rows(
            stored("progression"), YEAR, "day_offset", "season_fraction", "running_sp"
        ),
        [
            ("2023", 0, 0, 5190),
            ("2023", 1, 1 / 93, 10380),
            ("2023", 93, 1, 11280),
            ("2024", 0, 0, 4100),
            ("2024", 26, 1, 9101),
        ],
    )


def test_progression_updates_top_n_and_keeps_unchanged_days(stored):
    series = sorted_rows(
        progression.compute_song_points_progression(stored("scores"), 2),
        "date_played",
        "running_sp",
    )
    assert [points for _, points in series] == [4490, 7500, 7500, 4100, 8001]


def test_snapshot_includes_as_of_date(stored):
    as_of_date = date(2023, 3, 19)
    top_charts_df = snapshots.get_top_charts_as_of(
        stored("scores"), stored("charts"), as_of_date, 3
    )

    assert sorted_rows(top_charts_df, "title", "points") == [
        ("Alder", 990),
        ("Elm", 4000),
        ("Ginkgo", 3500),
    ]
    assert sorted_rows(
        snapshots.compute_song_points_as_of(stored("scores"), as_of_date, 3),
        "running_sp",
    ) == [(8490,)]


def test_level_comparison_includes_only_base_season_levels(stored):
    deltas = sorted_rows(
        stored("level_comparison"), "level", "min_ex_diff", "avg_ex_diff", "max_ex_diff"
    )

    assert deltas == [(7, 5.0, 2.75, 0.5), (13, None, None, None)]
    assert ("2024", 15) in sorted_rows(stored("level_statistics"), YEAR, "level")


def test_summary_avoids_id_collisions_and_rounds_half_up(stored):
    summary_2024 = stored("summary").filter("tournament_year = '2024'")
    assert sorted_rows(
        summary_2024, "id", "num_submissions", "avg_ex", "avg_points"
    ) == [
        ("2024001", 1, 100.0, 1100.0),
        ("2024123", 2, 60.02, 3000.5),
        ("20241234", 1, 70.0, 5000.0),
    ]


def test_level_distribution_lists_lowest_score_first(stored):
    distribution_df = summary.compute_level_distribution(
        stored("scores"), stored("charts"), {"2024": [15]}
    )
    assert sorted_rows(distribution_df, "list_order", "title") == [
        (1, "Juniper"),
        (2, "Kapok"),
    ]


def test_row_count_check_detects_late_record(stored):
    assert sorted_rows(
        stored("row_count_check"), "best_rows", "summary_rows", "ok"
    ) == [(8, 9, False)]
    mismatches_df = quality.find_top_score_mismatches(
        stored("scores"), stored("best_scores")
    )
    assert sorted_rows(mismatches_df, "chart_id", "derived_points", "problem") == [
        (5, 4000, "no_best_score")
    ]


def test_duplicate_chart_fails_reconciliation_and_uniqueness_checks(stored):
    def run_checks(charts):
        reconciliation_df = quality.reconcile_song_points(
            stored("scores"), charts, date(2023, 12, 31), 3
        )
        duplicates_df = quality.find_duplicate_keys(charts, [YEAR, "chart_id"])
        return sorted_rows(
            reconciliation_df, "running_sp", "listed_points", "ok"
        ), sorted_rows(duplicates_df)

    charts = stored("charts")
    assert run_checks(charts) == ([(8490, 8490, True)], [])
    assert run_checks(charts.union(charts.filter("title = 'Ginkgo'"))) == (
        [(8490, 11000, False)],
        [("2023", 7, 2)],
    )
