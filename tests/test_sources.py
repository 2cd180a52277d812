"""Tests for export parsing, export files, season partitions and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from stepledger.operators import exports as flatten
from stepledger.operators.cleaning import union_seasons
from stepledger.operators.export_drift import profile_schema
from stepledger.queries import live, reports
from stepledger.rules import EXPORT_ID_COLUMNS
from stepledger.sources.export_files import (
    ExportFolder,
    read_export_files,
    write_export_files,
)
from stepledger.sources.season_folders import (
    read_season_partitions,
    write_season_partitions,
)
from stepledger.sources.workspace import (
    keeping_last_table,
    materialize,
    new_scratch_path,
)
from tests.awkward_tables import UNREADABLE_BODIES
from tests.support import (
    make_entry,
    make_exports_df,
    make_play,
    sorted_rows,
    table,
    make_upload,
)

EDGE_CASE_SEASON_LABELS = [
    "2024",
    "02024",
    "",
    "cup 7/8%+é",
    "a_player-1=b.json",
    "[x]{y}*",
]


def test_corrupt_exports_are_quarantined_with_raw_body(spark):
    exports_df = make_exports_df(
        spark, [make_upload(n, body) for n, body in enumerate(UNREADABLE_BODIES)]
    )

    assert flatten.filter_parsed_exports(exports_df).isEmpty()
    assert sorted_rows(
        flatten.filter_corrupt_exports(exports_df), "export_id", "body"
    ) == list(enumerate(UNREADABLE_BODIES))


def test_parsing_is_unaffected_by_whitespace_escaping_and_unknown_fields(spark):
    title = 'Élan "ロ"\t\n🎵'
    document = {
        "charts": [make_entry(1, make_play(), title=title, extra={"title": 5})],
        "title": 7,
    }
    bodies = [
        json.dumps(document),
        json.dumps(document, indent=4, ensure_ascii=False),
        "\r\n " + json.dumps(document, indent=1).replace("\n", "\r\n") + "\r\n",
    ]
    exports_df = make_exports_df(
        spark, [make_upload(n, body) for n, body in enumerate(bodies)]
    )

    assert (
        sorted_rows(flatten.extract_chart_rows(exports_df), "chart_id", "title")
        == [(1, title)] * 3
    )
    assert flatten.build_chart_dimension(exports_df).count() == 1


def test_unplayed_entries_produce_charts_but_no_scores(spark):
    unplayed_entries = [
        {"id": 1},
        {"id": 2, "topScore": {}, "scores": None},
        make_entry(3),
    ]
    exports_df = make_exports_df(
        spark, [make_upload(1, unplayed_entries), make_upload(2, [])]
    )

    assert flatten.filter_parsed_exports(exports_df).count() == 2
    assert flatten.extract_chart_rows(exports_df).count() == 3
    assert (
        flatten.scores(exports_df).isEmpty()
        and flatten.best_scores(exports_df).isEmpty()
    )


def test_export_files_round_trip(spark, tmp_path):
    folder = str(tmp_path / "export files é")
    uploads = [
        make_upload(-n, [make_entry(n, make_play())], -n, label)
        for n, label in enumerate(EDGE_CASE_SEASON_LABELS)
    ]
    uploads += [
        make_upload(10**5 * n, body)
        for n, body in enumerate(UNREADABLE_BODIES, start=1)
    ]

    for _ in range(2):
        assert write_export_files(table(spark, "exports", uploads), folder) == len(
            uploads
        )

    assert sum(path.is_file() for path in Path(folder).rglob("*")) == len(uploads)
    loaded_rows = sorted_rows(
        read_export_files(spark, folder), *EXPORT_ID_COLUMNS, "charts"
    )
    assert loaded_rows == sorted_rows(
        make_exports_df(spark, uploads), *EXPORT_ID_COLUMNS, "charts"
    )


def test_binary_file_is_quarantined_as_valid_utf8(spark, tmp_path):
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "export-1_player-2_season-2024.json").write_bytes(b"PK\xff!")

    quarantined_df = flatten.filter_corrupt_exports(
        read_export_files(spark, str(tmp_path))
    )

    assert sorted_rows(quarantined_df) == [
        (
            1,
            2,
            "2024",
            "PK\ufffd!",
            f"file:{tmp_path}/export-1_player-2_season-2024.json",
        )
    ]


def test_bodies_are_written_verbatim(spark, tmp_path):
    write_export_files(
        table(
            spark,
            "exports",
            [make_upload(1, None), make_upload(2, ""), make_upload(3, " \r\n")],
        ),
        str(tmp_path),
    )
    assert [path.read_bytes() for path in sorted(tmp_path.rglob("*.json"))] == [
        b"",
        b"",
        b" \r\n",
    ]


def test_reads_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "export-1_player-2_season-2024.json").write_text(
        '{"charts": [{"title": "É"}]}', "utf-8-sig"
    )
    assert sorted_rows(
        flatten.extract_chart_rows(read_export_files(spark, str(tmp_path))), "title"
    ) == [("É",)]


def test_profile_schema_handles_duplicate_keys(spark):
    bodies = [
        '{"charts":[{"id":1,"x":{"a":1,"a":2}}]}',
        '{"charts":[{"id":1,"id":2,"x":"{","y":"7","\\u007a":null}, "{}"]}',
    ]

    profile_df = profile_schema(
        table(
            spark,
            "exports",
            [make_upload(export_id, body) for export_id, body in enumerate(bodies)],
        )
    )

    assert sorted_rows(profile_df.drop("tournament_year")) == [
        ("id", "number", 2, 2),
        ("x", "object", 1, 1),
        ("x", "string", 1, 1),
        ("y", "string", 1, 1),
        ("z", "null", 1, 1),
    ]


def test_fingerprint_depends_only_on_export_files(spark, tmp_path):
    folder = str(tmp_path)
    write_export_files(table(spark, "exports", [make_upload(1, [])]), folder)
    first_fingerprint = ExportFolder(spark, folder).fingerprint()

    (tmp_path / "notes.txt").write_text("not an export")
    assert ExportFolder(spark, folder).fingerprint() == first_fingerprint
    assert read_export_files(spark, folder).count() == 1

    write_export_files(table(spark, "exports", [make_upload(2, [])]), folder)
    assert (
        second_fingerprint := ExportFolder(spark, folder).fingerprint()
    ) != first_fingerprint

    write_export_files(table(spark, "exports", [make_upload(3, "")]), folder)
    assert ExportFolder(spark, folder).fingerprint() != second_fingerprint


def test_season_partition_values_round_trip_as_strings(spark, output):
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_SEASON_LABELS)), "n LONG, tournament_year STRING"
    )

    partition_paths = write_season_partitions(df, output)

    assert spark.read.parquet(partition_paths["02024"]).columns == ["n"]
    assert sorted_rows(
        read_season_partitions(spark, partition_paths, "n LONG")
    ) == sorted_rows(df)


def test_union_seasons_matches_columns_by_name_and_keeps_duplicates(spark):
    earlier_df = spark.createDataFrame([(1, 10), (1, 10)], "chart_id LONG, points LONG")
    later_df = spark.createDataFrame([(20, 2)], "points LONG, chart_id LONG")

    union_df = union_seasons({2023: earlier_df, "2024": later_df})

    assert sorted_rows(union_df) == [(1, 10, "2023"), (1, 10, "2023"), (2, 20, "2024")]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")

    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_loop_cleanup_retains_only_last_and_preexisting_tables(spark):
    initial_df = current_df = materialize(spark.range(1), "looped")

    with keeping_last_table():
        for _ in range(2):
            with keeping_last_table():
                current_df = materialize(
                    materialize(current_df, "looped").selectExpr("id + 1 AS id"),
                    "looped",
                )

    assert (sorted_rows(initial_df), sorted_rows(current_df)) == ([(0,)], [(2,)])
    assert len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("looped-*"))) == 2


@pytest.mark.parametrize(
    "query", [reports.export_ingest, live.stream_export_ingest, live.stream_song_points]
)
def test_staging_dirs_are_deleted_after_use(spark, folders, query):
    def list_staging_dirs():
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {*checkpoint_dir.glob("export-files-*"), *checkpoint_dir.glob("feed-*")}

    dirs_before = list_staging_dirs()
    result_df = query(spark, folders["tiny"])

    assert list_staging_dirs() == dirs_before and not result_df.isEmpty()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
