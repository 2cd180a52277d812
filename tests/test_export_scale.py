"""Test task memory usage and task counts when writing and reading many export files."""

import tracemalloc

import pyarrow as pa
import pytest

from stepledger.queries.exports import read_export
from stepledger.session import session_setting
from stepledger.sources.export_files import read_export_files, write_export_files
from tests.support import (
    make_entry,
    make_exports_df,
    make_play,
    sorted_rows,
    capture_stages,
    table,
    make_upload,
    write_tables,
)

# Synthetic 100 KB title. A single non-BMP character makes Python store every character in four bytes.
LONG_TITLE = "🎵" + "a" * 100_000


@pytest.fixture
def large_uploads():
    body = make_upload(0, [make_entry(1, make_play(), title="?")])["body"].replace(
        "?", LONG_TITLE
    )
    return [make_upload(export_id, body, player=export_id) for export_id in range(200)]


@pytest.fixture
def python_peaks(spark, monkeypatch, tmp_path_factory):
    """Return a function that lists the peak Python memory usage, in bytes, of each ``mapInArrow`` task."""
    peaks_dir = tmp_path_factory.mktemp("peaks")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracing(batches):
            # Arrow imports pandas when it builds its first array; keep that import out of the measurement.
            pa.array([0])
            tracemalloc.start()
            yield from func(batches)
            (peaks_dir / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()

        return original_map_in_arrow(df, run_with_tracing, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return lambda: [int(path.name) for path in peaks_dir.iterdir()]


def test_writing_large_uploads_uses_bounded_python_memory(
    spark, tmp_path, large_uploads, python_peaks
):
    original_conf = spark.conf.getAll

    assert (
        write_export_files(
            table(spark, "exports", large_uploads).coalesce(1), str(tmp_path)
        )
        == 200
    )

    assert max(python_peaks()) < 8 * 2**20
    assert [path.read_bytes() for path in tmp_path.rglob("*.json")] == [
        upload["body"].encode() for upload in large_uploads
    ]
    assert spark.conf.getAll == original_conf


def test_body_larger_than_batch_is_written_without_copying(
    spark, tmp_path, python_peaks
):
    oversized_upload = make_upload(
        1, [make_entry(1, make_play(), title=LONG_TITLE * 100)]
    )

    assert (
        write_export_files(table(spark, "exports", [oversized_upload]), str(tmp_path))
        == 1
    )

    assert max(python_peaks()) < 1.1 * len(oversized_upload["body"])
    assert [path.read_bytes() for path in tmp_path.rglob("*.json")] == [
        oversized_upload["body"].encode()
    ]


@pytest.mark.parametrize("wide_offsets", ["false", "true"])
@pytest.mark.parametrize("bodies", [[], [None, None], ["é", None, "", "🎵 {}", None]])
def test_each_file_contains_its_own_slice_of_the_batch(
    spark, tmp_path, wide_offsets, bodies
):
    exports_df = table(
        spark,
        "exports",
        [make_upload(export_id, body) for export_id, body in enumerate(bodies)],
    ).coalesce(1)

    with session_setting(
        spark, "spark.sql.execution.arrow.useLargeVarTypes", wide_offsets
    ):
        assert write_export_files(exports_df, str(tmp_path)) == len(bodies)

    assert [path.read_bytes() for path in sorted(tmp_path.rglob("*.json"))] == [
        (body or "").encode() for body in bodies
    ]


def test_reading_large_uploads_uses_bounded_python_memory(
    spark, tmp_path, large_uploads, python_peaks
):
    entries_df = read_export(spark, write_tables(tmp_path, exports=large_uploads))

    assert sorted_rows(entries_df, "export_id", "title", "score_count") == [
        (export_id, LONG_TITLE, 1) for export_id in range(200)
    ]
    assert max(python_peaks()) < 8 * 2**20


def test_task_does_not_cache_every_subdirectory_for_sparse_ids(
    spark, tmp_path, python_peaks
):
    ids = [i * 10**9 for i in range(6000)]
    data_dir = write_tables(
        tmp_path, exports=[make_upload(export_id, [make_entry(1)]) for export_id in ids]
    )

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        entries_df = read_export(spark, data_dir)

    assert max(python_peaks()) < 2**19
    assert sorted_rows(entries_df, "export_id", "chart_id") == [
        (export_id, 1) for export_id in ids
    ]


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    for export_id in range(1000):
        (tmp_path / f"export-{export_id}_player-1_season-2024.json").write_text(
            '{"charts": []}' if export_id else ""
        )
    untuned_session = spark.newSession()
    untuned_session.conf.set("spark.sql.files.openCostInBytes", "4m")

    exports_df = read_export_files(untuned_session, str(tmp_path))

    assert (
        max(stage.numTasks() for stage in capture_stages(spark, exports_df.collect))
        < 16
    )
    assert sorted_rows(exports_df, "export_id", "charts") == [
        (export_id, [] if export_id else None) for export_id in range(1000)
    ]
    assert (
        exports_df.sparkSession is untuned_session
        and untuned_session.conf.get("spark.sql.files.openCostInBytes") == "4m"
    )


def test_rejects_non_string_text_fields_regardless_of_json_formatting(spark):
    # Synthetic entries, each with a non-string value in a string field.
    field_names = [
        "title",
        "subtitle",
        "artist",
        "pack",
        "stepartist",
        "techDescription",
        "difficulty",
    ]
    field_names += [r"\u0074itle", r"tech\u0044escription"]
    invalid_entries = [
        f'{{"{name}"\r\n :\t{value}}}'
        for name in field_names
        for value in ("1", "-0.5", "true", "[]", "{}")
    ]
    invalid_entries += [
        '{"topScore": {"dateAdded": 1}}',
        '{"scores": [null, {"dateAdded":false}]}',
    ]
    valid_entries = [
        '{"title": "1", "pack": null}',
        r'{"\u0074itle": "1"}',
        '{"title": "1", "extra": {"title": 2}}',
    ]
    uploads = [
        make_upload(export_id, f'{{"charts": [{entry}]}}')
        for export_id, entry in enumerate(valid_entries + invalid_entries)
    ]

    parsed_df = make_exports_df(spark, uploads).where("charts IS NOT NULL")

    assert sorted_rows(parsed_df.select("export_id", "charts.title")) == [
        (0, ["1"]),
        (1, ["1"]),
        (2, ["1"]),
    ]
