"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from stepledger.cli import main
from stepledger.queries.index import all_queries
from stepledger.queries.metrics import song_points
from stepledger.sources.export_files import write_export_files
from stepledger.sources.store import open_table
from stepledger.streaming.activity import LiveLevelActivity
from tests.support import (
    make_arrow_table,
    make_attempt,
    make_chart,
    sorted_rows,
    table,
    make_upload,
    write_tables,
)
from tests.two_seasons import ENTRIES_2023


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])

    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())
    assert all(description.endswith(".") for _, description in lines)


def test_query_writes_result_table(spark, folders, output):
    main(["query", "song_points", "--data", folders["tiny"], "--output", output])

    stored_df = open_table(spark, f"{output}/song_points").read()
    assert sorted_rows(stored_df) == sorted_rows(song_points(spark, folders["tiny"]))


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        ("ingest", "scores"),
        ("audit", "failed_figures"),
        ("season_report", "top_plays"),
        ("progression_report", "progression"),
        ("level_report", "level_statistics"),
        ("summary", "row_count_check"),
        ("salvage", "salvage_report"),
        ("validate", "validated"),
        ("season_tables", "summary"),
        ("dashboard", "dashboard"),
    ],
)
def test_job_writes_tables_to_output_directory(spark, folders, output, job, stored):
    main(["job", job, "--data", folders["tiny"], "--output", output])
    assert not open_table(spark, f"{output}/{stored}").read().isEmpty()


@pytest.mark.parametrize(
    ("name", "column", "value"),
    [
        ("export_scores", "export_id", 9),
        ("best_scores", "outcome", "inserted"),
        ("running_summary", "ex_count", 1),
    ],
)
def test_merge_is_idempotent(spark, tmp_path, output, name, column, value):
    data_dir = write_tables(
        tmp_path, submissions=[make_attempt()], exports=[make_upload(9, ENTRIES_2023)]
    )

    for batch_path in (data_dir, f"file://{data_dir}/"):
        main(["merge", name, batch_path, "--data", data_dir, "--output", output])

    assert sorted_rows(open_table(spark, f"{output}/{name}").read(), column) == [
        (value,)
    ]


def test_analyse_applies_end_dates(spark, tmp_path, output):
    export_dir = str(tmp_path / "exports")
    write_export_files(
        table(spark, "exports", [make_upload(1, ENTRIES_2023, season="2023")]),
        export_dir,
    )

    main(["analyse", export_dir, "--output", output, "--end-date", "2023=2023-03-18"])

    assert sorted_rows(
        open_table(spark, f"{output}/metrics").read(), "submission_count"
    ) == [(3,)]


def test_report_applies_as_of_date_and_levels(spark, tmp_path, output):
    export_dir = str(tmp_path / "exports")
    options = ["--as-of", "2023-03-17", "--levels", "2023=13"]
    write_export_files(
        table(spark, "exports", [make_upload(1, ENTRIES_2023, season="2023")]),
        export_dir,
    )

    main(
        [
            "report",
            export_dir,
            "--data",
            write_tables(tmp_path),
            "--output",
            output,
            *options,
        ]
    )

    assert sorted_rows(
        open_table(spark, f"{output}/sections").read(), "section", "title"
    ) == [("level_13", "Ginkgo")]


def test_leaderboard_is_printed_in_rank_order(spark, folders, capsys):
    main(["query", "season_leaderboard", "--data", folders["tiny"], "--show", "3"])

    table_rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [row[5].strip() for row in table_rows] == ["rank", "1", "2", "3"]


def test_follow_processes_available_files_and_exits(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, chart_catalog=[make_chart(1, level=12)])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("submissions", [make_attempt(), make_attempt()]),
        landing_dir / "first.parquet",
    )

    main(
        [
            "follow",
            "level_activity",
            str(landing_dir),
            "--data",
            data_dir,
            "--output",
            output,
        ]
    )

    activity = LiveLevelActivity(spark, f"{output}/level_activity")
    assert sorted_rows(activity.read(), "level", "num_submissions") == [(12, 2)]


@pytest.mark.parametrize("end_date", ["2023-06-19", "2023=June"])
def test_rejects_malformed_end_date(end_date):
    with pytest.raises(SystemExit):
        main(["analyse", "exports", "--output", "out", "--end-date", end_date])
