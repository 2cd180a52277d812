"""Tests for stored tables: overwrites, season partitions, upserts and failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stepledger.sources.filesystem import Folder
from stepledger.sources.store import (
    KeyedTable,
    LoadId,
    SeasonTable,
    StoredTable,
    open_table,
)
from tests.support import sorted_rows, capture_stages


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "tournament_year STRING, n LONG"
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, output, pairs):
    table = StoredTable(spark, output)
    before_df = table.replace(pairs(("a", 1)))

    after_df = table.replace(before_df.withColumn("n", F.col("n") + 1))

    assert (sorted_rows(before_df), sorted_rows(after_df)) == ([("a", 1)], [("a", 2)])
    assert sorted_rows(spark.read.parquet(*table.folders())) == [("a", 2)]
    assert sorted_rows(spark.read.parquet(*table.unused_folders())) == [("a", 1)]


def test_failed_write_is_not_visible(spark, output):
    table = StoredTable(spark, output)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('stopped'), id) AS id"
    )

    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert sorted_rows(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_per_load_id(spark, output, pairs):
    table = StoredTable(spark, output)
    for load_id in [
        LoadId("feed", 0),
        LoadId("feed", 1),
        LoadId("feed", 0),
        LoadId("fix"),
        LoadId("fix"),
    ]:
        table.append(pairs((load_id.source, load_id.number)), load_id)

    assert sorted_rows(table.read()) == [("feed", 0), ("feed", 1), ("fix", 0)]
    assert table.last_load() == LoadId("fix")


def test_appends_are_compacted_without_rewriting_initial_load(spark, output, pairs):
    table = StoredTable(spark, output, max_parts=2)
    table.replace(pairs(("start", -1)))
    initial_folders = table.folders()

    part_counts = []
    for batch_id in range(5):
        table.append(pairs(("feed", batch_id)), LoadId("feed", batch_id))
        part_counts.append(len(table.folders()))

    assert part_counts == [2, 2, 3, 2, 3]
    assert table.folders()[:1] == initial_folders and table.has(LoadId("feed", 4))
    assert sorted_rows(table.read(), "n") == [(n,) for n in range(-1, 5)]


def test_replace_seasons_leaves_other_partitions_untouched(spark, output, pairs):
    def list_season_files(season):
        season_df = table.read().filter(F.col("tournament_year") == season)
        return sorted_rows(season_df.select(F.input_file_name()))

    table = SeasonTable(spark, output)
    table.replace(pairs(("2022", 0), ("2023", 1), ("2024", 2)))
    files_before = list_season_files("2023")

    table.replace_seasons(pairs(("2023", -1), ("2024", 3)), ["2024"])
    table.replace_seasons(pairs(("2024", 4)), ["2022", "2024"])

    assert sorted_rows(table.read()) == [("2023", 1), ("2024", 4)]
    assert list_season_files("2023") == files_before
    assert len(table.folders()) == 2


def test_compaction_keeps_files_near_target_size(spark, output):
    table = SeasonTable(spark, output)
    before_df = table.replace(
        spark.range(1900).selectExpr("IF(id < 1150, 'a', '') AS tournament_year", "id")
    )

    table.compact(rows_per_file=100)

    file_sizes_df = table.read().groupBy("tournament_year", F.input_file_name()).count()
    assert sorted_rows(file_sizes_df.groupBy("tournament_year").count()) == [
        ("", 8),
        ("a", 12),
    ]
    assert max(sorted_rows(file_sizes_df, "count")) < (150,)
    assert sorted_rows(table.read()) == sorted_rows(before_df)


def test_append_and_compact_do_not_buffer_rows_in_memory(spark, output):
    table = SeasonTable(spark, output)
    feed_df = spark.range(3000).selectExpr("string(id % 3) AS tournament_year", "id")
    original_conf = spark.conf.getAll

    for operation in (lambda: table.append(feed_df, LoadId("feed")), table.compact):
        write_stages = [
            stage for stage in capture_stages(spark, operation) if stage.outputRecords()
        ]
        assert [
            (stage.outputRecords(), stage.peakExecutionMemory())
            for stage in write_stages
        ] == [(3000, 0)]

    assert sorted_rows(table.read()) == sorted_rows(feed_df)
    assert spark.conf.getAll == original_conf


def test_season_labels_round_trip(spark, output, pairs):
    df = pairs(("007", 1), ("", 2), ("a/b=c", 3))
    assert sorted_rows(SeasonTable(spark, output).replace(df)) == sorted_rows(df)


def test_upserts_match_dict_semantics_across_compactions(spark, output):
    def make_keyed_df(values_by_name):
        rows = [("2024", name, value) for name, value in values_by_name.items()]
        return spark.createDataFrame(
            rows, "tournament_year STRING, name STRING, n LONG"
        )

    table = KeyedTable(spark, output, ["tournament_year", "name"], max_parts=3)
    expected = {}
    for batch_id, keys in enumerate(["ab", ["b", None], "", [None, "c"], "a", "cd"]):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(make_keyed_df(changes), LoadId("feed", batch_id))
        table.upsert(make_keyed_df({"a": -1}), LoadId("feed", batch_id))
        expected.update(changes)

        assert sorted_rows(table.read()) == sorted_rows(make_keyed_df(expected))
        assert len(table.folders()) <= 3

    keys_df = make_keyed_df({None: 0, "c": 0, "z": 0}).drop("n")
    assert sorted_rows(table.lookup(keys_df.union(keys_df)), "name", "n") == [
        (None, 3),
        ("c", 5),
    ]


def test_lookup_prunes_other_season_partitions(spark, output, pairs):
    table = KeyedTable(spark, output, ["tournament_year", "n"])
    table.upsert(pairs(("2023", 1), ("2024", 1)))
    # Deliberately corrupt the earlier season's files so that reading any of them would fail.
    for file in Path(output).rglob("tournament_year=2023/*.parquet"):
        file.write_text("not Parquet")

    assert sorted_rows(table.lookup(pairs(("2024", 1), ("2024", 2)))) == [("2024", 1)]


def test_table_opens_only_with_matching_layout(spark, output, pairs):
    table = KeyedTable(spark, output, ["tournament_year"])
    table.upsert(pairs(("a", 1)))
    table.upsert(pairs(("a", 2)))

    assert sorted_rows(open_table(spark, output).read()) == [("a", 2)]
    with pytest.raises(ValueError, match="layout"):
        StoredTable(spark, output).read()


def test_commit_does_not_overwrite_existing_commit(spark, output):
    folder = Folder(spark, output)
    folder.create_text("1.json", "first")

    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert Path(output, "1.json").read_text() == "first"
