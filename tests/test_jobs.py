"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stepledger.operators.catalog import with_chart_attributes
from stepledger.plans import export_jobs, feed_jobs
from stepledger.plans.player_reports import _build_report_sections, report_folder
from stepledger.plans.season_analysis import (
    OUTPUT_TABLES,
    AUDIT_TABLES,
    run_season_analysis,
)
from stepledger.queries.inputs import CompetitionData
from stepledger.sources.export_files import read_export_files, write_export_files
from stepledger.sources.store import SeasonTable, open_table
from stepledger.sources.tables import build_seasons_table
from stepledger.sources.workspace import materialize
from tests.support import (
    SEASON_ENDS,
    make_attempt,
    make_chart,
    write_invalid_export_files,
    make_entry,
    make_exports_df,
    make_play,
    sorted_rows,
    make_scores_df,
    capture_stages,
    table,
    make_upload,
)
from tests.two_seasons import ENTRIES_2023, ENTRIES_2024

# The last upload's JSON is deliberately truncated.
UPLOADS = [
    make_upload(1, ENTRIES_2023[:2], season="2023"),
    make_upload(2, ENTRIES_2023, season="2023"),
    make_upload(3, ENTRIES_2024),
    make_upload(4, '{"charts": [{"id": 1'),
]


@pytest.fixture
def data(spark, folders):
    return CompetitionData(spark, folders["awkward"])


@pytest.fixture
def stored(spark, output):
    return lambda name, folder=output: open_table(spark, f"{folder}/{name}")


@pytest.fixture
def export_folder(spark, tmp_path):
    write_export_files(table(spark, "exports", UPLOADS), str(tmp_path / "exports"))
    return str(tmp_path / "exports")


def test_ingest_is_idempotent_and_report_matches_row_counts(data, output, stored):
    runs = []
    for _ in range(2):
        report = export_jobs.ingest_exports(data.exports, data.seasons, output)
        runs.append(
            [
                sorted_rows(stored(name).read())
                for name in ("charts", "scores", "best_scores", "quarantine")
            ]
        )

    agg_exprs = [
        "sum(chart_entries)",
        "sum(score_rows)",
        "sum(best_rows)",
        "count_if(status = 'unreadable')",
    ]
    assert list(report.selectExpr(agg_exprs).first()) == [len(rows) for rows in runs[1]]
    assert runs[0] == runs[1]


def test_audit_stores_each_mismatched_metric(spark, output, stored):
    stated_metrics = [
        ("max_ex", 99.5),
        ("song_points", 7000.0),
        ("session_count", None),
        ("MAX_EX", 1.0),
    ]
    keys = {"player_id": 1, "tournament_year": "2023"}
    stated_df = table(
        spark,
        "stated_figures",
        [{**keys, "metric": m, "expected": e} for m, e in stated_metrics],
    )

    audit = export_jobs.audit_exports(
        make_exports_df(spark, UPLOADS),
        build_seasons_table(spark, SEASON_ENDS),
        stated_df,
        output,
    )

    assert sorted_rows(audit, "figures_checked", "figures_failed") == [(0, 0), (3, 2)]
    failed_rows = sorted_rows(
        stored("failed_figures").read(), "metric", "expected", "actual"
    )
    assert failed_rows == [("session_count", None, 3), ("song_points", 7000, 7280)]


def test_build_summary_table_is_idempotent(data, output):
    first_run = sorted_rows(
        export_jobs.build_summary_table(data.exports, data.seasons, output)
    )
    assert (
        sorted_rows(export_jobs.build_summary_table(data.exports, data.seasons, output))
        == first_run
    )


def test_union_of_clean_and_quarantined_rows_equals_input(data, output, stored):
    submissions = data.table("submissions")

    rejected_df = feed_jobs.validate_submissions(submissions, data.charts, output)

    clean_df = stored("validated").read().filter("verdict = 'clean'").drop("verdict")
    assert sorted_rows(clean_df.unionByName(rejected_df).drop("reason")) == sorted_rows(
        submissions
    )
    assert len(set(sorted_rows(rejected_df, "reason"))) == 4


def test_full_and_single_season_overwrites_are_idempotent(spark, data, output, stored):
    def write_seasons(scores, seasons=None):
        return sorted_rows(
            feed_jobs.store_season_tables(scores, data.charts, output, seasons)
        )

    totals = write_seasons(data.scores)
    scores_2024 = data.scores.filter("tournament_year = '2024'")

    assert write_seasons(data.scores) == totals
    assert write_seasons(scores_2024, ["2024"]) == totals
    partition_df = spark.read.parquet(
        f"{stored('scores').folders()[-1]}/tournament_year=2024"
    )
    assert partition_df.count() == scores_2024.count()


def test_publish_dashboard_overwrites_previous_version(data, output, stored):
    feed_jobs.publish_dashboard(data.scores, data.charts, output)
    feed_jobs.publish_dashboard(
        data.scores.filter("player_id = 99"), data.charts, output
    )

    assert sorted_rows(stored("dashboard").read(), "rolled_up", "num_submissions") == [
        (n, 1) for n in range(8)
    ]


@pytest.mark.parametrize("unfinished", [("scores", "quarantine"), ("progression",)])
def test_resumed_analysis_writes_only_missing_tables(
    spark, export_folder, output, stored, stopping, unfinished
):
    with stopping(*unfinished):
        run_season_analysis(spark, export_folder, output, SEASON_ENDS)
    committed_folders = {
        name: stored(name).folders() for name in OUTPUT_TABLES if stored(name).exists()
    }
    assert committed_folders and not set(unfinished) & set(committed_folders)

    run_season_analysis(spark, export_folder, output, SEASON_ENDS)
    run_season_analysis(spark, export_folder, f"{output}-unbroken", SEASON_ENDS)

    assert {
        name: stored(name).folders() for name in committed_folders
    } == committed_folders
    for name in OUTPUT_TABLES + AUDIT_TABLES:
        assert sorted_rows(stored(name).read()) == sorted_rows(
            stored(name, f"{output}-unbroken").read()
        )


def test_analysis_recomputes_outputs_when_inputs_change(spark, export_folder, output):
    def run_and_count_scores(end_dates):
        return dict(
            sorted_rows(run_season_analysis(spark, export_folder, output, end_dates))
        )["scores"]

    assert run_and_count_scores({"2023": date(2023, 3, 18)}) == 7
    assert run_and_count_scores({}) == 13
    write_export_files(
        table(spark, "exports", [make_upload(5, ENTRIES_2024, player=2)]), export_folder
    )
    assert run_and_count_scores({}) == 17


@pytest.mark.parametrize("job", ["ingest", "analysis"])
def test_empty_and_mislabelled_files_are_reported_and_quarantined(
    spark, export_folder, output, stored, job
):
    invalid_rows = write_invalid_export_files(export_folder)

    if job == "ingest":
        export_jobs.ingest_exports(
            read_export_files(spark, export_folder),
            build_seasons_table(spark, SEASON_ENDS),
            output,
        )
    else:
        run_season_analysis(spark, export_folder, output, SEASON_ENDS)

    assert set(sorted_rows(stored("quarantine").read().drop("file"))) == {
        *invalid_rows,
        (4, 1, "2024", UPLOADS[-1]["body"]),
    }
    status_counts = sorted_rows(
        stored("ingest_report").read().groupBy("status").count()
    )
    assert status_counts == [("loaded", 2), ("superseded", 1), ("unreadable", 4)]


def test_best_plays_use_level_from_their_own_chart_entry(spark, output, stored):
    entries = [
        make_entry(None, make_play(), meter=12),
        make_entry(1, make_play(), meter=7, title="A"),
        make_entry(1, make_play(), meter=9, title="B"),
    ]

    export_jobs.report_seasons(
        make_exports_df(spark, [make_upload(1, entries)]),
        build_seasons_table(spark, SEASON_ENDS),
        output,
    )

    for name in ("top_ex_per_level", "top_plays", "highest_ex_plays"):
        assert sorted_rows(stored(name).read(), "chart_id", "level", "title") == [
            (None, 12, None),
            (1, 7, "A"),
            (1, 9, "B"),
        ]


def test_player_report_is_written_in_display_order(
    spark, export_folder, output, stored
):
    def read_in_file_order(name, *columns):
        table_2023 = pq.read_table(
            stored(name).folders()[0], filters=[("tournament_year", "=", "2023")]
        )
        return [tuple(row.values()) for row in table_2023.select(columns).to_pylist()]

    write_invalid_export_files(export_folder)
    stated_metric = {
        "player_id": 1,
        "tournament_year": "2023",
        "metric": "song_points",
        "expected": 7000.0,
    }
    inputs = build_seasons_table(spark, SEASON_ENDS), table(
        spark, "stated_figures", [stated_metric]
    )

    report_folder(
        spark,
        export_folder,
        output,
        *inputs,
        day=date(2023, 3, 18),
        levels={"2023": [7]},
    )

    assert read_in_file_order("sections", "section", "place", "title") == [
        *[
            ("level_7", rank, title)
            for rank, title in enumerate(
                ["Cedar", "Dogwood", "Alder", "Birch"], start=1
            )
        ],
        *[
            ("top_75", rank, title)
            for rank, title in enumerate(["Ginkgo", "Birch", "Alder"], start=1)
        ],
    ]
    assert read_in_file_order("top_plays", "chart_id", "points") == [
        (7, 3500),
        (1, 990),
        (2, 990),
        (3, 900),
        (4, 900),
    ]
    assert read_in_file_order("progression", "running_sp") == [
        (5190,),
        (10380,),
        (11280,),
    ]
    assert read_in_file_order("level_statistics", "level", "avg_ex") == [
        (7, 97.25),
        (13, 80),
    ]
    assert read_in_file_order("stated_figures", "expected", "actual") == [(7000, 7280)]
    assert stored("set_aside").read().count() == 4


def test_report_sections_scan_scores_once(spark):
    scores = materialize(
        make_scores_df(spark, [make_attempt(points=points) for points in range(1000)]),
        "attempts",
    )
    charts = table(spark, "chart_catalog", [make_chart(1, level=15)])
    section_rows = []

    def collect_sections():
        section_rows.extend(
            sorted_rows(
                _build_report_sections(
                    scores, charts, date(2024, 4, 18), {"2024": [15]}
                ),
                "section",
                "max_points",
            )
        )

    # One scan of the attempts, plus one read of the single chart row per section type.
    assert (
        sum(stage.inputRecords() for stage in capture_stages(spark, collect_sections))
        == 1000 + 2
    )
    assert section_rows == [("level_15", 999), ("top_75", 999)]


def test_per_player_charts_are_not_broadcast_even_when_small(spark):
    exports_df = make_exports_df(
        spark, [make_upload(1, [make_entry(1, make_play(), title="Alder")])]
    )
    flat_tables = export_jobs.build_flat_tables(
        exports_df, build_seasons_table(spark, SEASON_ENDS)
    )

    joined_df = with_chart_attributes(
        flat_tables["scores"], flat_tables["charts"], "title"
    )

    assert (
        "SortMergeJoin [player_id"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_rows(joined_df, "chart_id", "title") == [(1, "Alder")]


@pytest.mark.parametrize("after_commit", [False, True])
def test_compaction_leaves_plain_parquet_after_interruption(
    spark, output, stopping, after_commit
):
    attempts = [
        make_attempt(season=season, received_at=datetime(2024, month, 1))
        for month in (3, 4, 4)
        for season in "AB"
    ]
    submissions = table(spark, "submissions", attempts).coalesce(1)
    scores = SeasonTable(spark, output)
    feed_jobs.append_by_month(submissions, scores)

    with stopping("output", after=after_commit):
        feed_jobs.compact_scores(scores)
    assert sorted_rows(scores.read()) == sorted_rows(submissions)
    report = feed_jobs.compact_scores(scores)
    feed_jobs.append_by_month(submissions, scores)

    assert sorted_rows(report) == [
        (season, 3, 3, 300, 1 if after_commit else 2, 1) for season in "AB"
    ]
    assert len(list(Path(output).rglob("*.parquet"))) == 2
    assert sorted_rows(
        spark.read.parquet(f"{output}/data/*").select(submissions.columns)
    ) == sorted_rows(submissions)


def test_compaction_retains_folders_from_previous_run(spark, output):
    feed_jobs.append_by_month(
        table(spark, "submissions", [make_attempt()]), SeasonTable(spark, output)
    )
    reopened_table = SeasonTable(spark, output)
    previous_folders = reopened_table.folders()

    assert sorted_rows(feed_jobs.compact_scores(reopened_table)) == [
        ("2024", 1, 1, 100, 1, 1)
    ]
    assert reopened_table.unused_folders() == previous_folders
