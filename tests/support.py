"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stepledger.operators.cleaning import clean_scores
from stepledger.sources.export_json import parse_exports
from stepledger.sources.tables import SCHEMAS

SEASON_ENDS = {"2023": date(2023, 6, 19), "2024": None}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(name, records):
    """Build an Arrow table from dicts using the named source table's schema. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_tables(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def iso_timestamp(day, time_of_day="12:00:00.000"):
    return f"{day}T{time_of_day}Z"


def make_attempt(
    player=1, chart=1, day="2024-04-01", points=100, ex=9000, season="2024", **overrides
):
    return {
        "player_id": player,
        "tournament_year": season,
        "chart_id": chart,
        "date_added": iso_timestamp(day),
        "clear_type": 1,
        "fantastic_plus": 10,
        "ex": ex,
        "points": points,
        "received_at": datetime(2024, 4, 1, 12),
        **overrides,
    }


def make_chart(chart_id, level=10, points=1000, season="2024", **overrides):
    base_fields = {
        "chart_id": chart_id,
        "tournament_year": season,
        "level": level,
        "points": points,
    }
    return {**base_fields, "title": f"Song {chart_id}", **overrides}


def make_scores_df(spark, attempts):
    return clean_scores(table(spark, "submissions", attempts))


def make_play(
    day="2024-04-01", points=100, ex=9000, steps=10, time_of_day="12:00:00.000"
):
    return {
        "dateAdded": iso_timestamp(day, time_of_day),
        "fantasticPlus": steps,
        "ex": ex,
        "points": points,
    }


def make_entry(chart_id, *plays, **fields):
    """Build an export entry whose ``topScore`` is the play with the most points."""
    top_score = max(plays, key=lambda one: one["points"], default=None)
    return {"id": chart_id, "topScore": top_score, "scores": list(plays), **fields}


def make_upload(
    export_id, body, player=1, season="2024", exported_at=datetime(2024, 7, 1)
):
    """Build an uploaded export record. A list ``body`` is serialized as a valid JSON export with those entries."""
    if isinstance(body, list):
        body = json.dumps({"charts": body}, indent=2)
    metadata = {"export_id": export_id, "player_id": player, "tournament_year": season}
    return {**metadata, "exported_at": exported_at, "body": body}


def make_exports_df(spark, uploads):
    return parse_exports(table(spark, "exports", uploads))


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    ]

    def sort_key(row):
        return [
            (False, 0) if v is None else (True, round(v, 7) if type(v) is float else v)
            for v in row
        ]

    return sorted(zip(*values), key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def write_invalid_export_files(folder):
    """Write one empty export and two with unparseable file names to ``folder``; return their metadata and contents."""
    files = {
        "export-90_player-1_season-2024.json": (90, 1, "2024", ""),
        "export-latest.json": (None, None, "", '{"charts": []}'),
        f"export-91_player-{'9' * 30}_season-2024.json": (
            91,
            None,
            "2024",
            '{"charts": []}',
        ),
    }
    for name, row in files.items():
        Path(folder, name).write_text(row[-1])
    return set(files.values())


def count_scanned_rows(df, folder):
    """Execute ``df`` and return the number of rows scanned from Parquet files under ``folder``."""

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if (
            node.nodeName().startswith("Scan parquet")
            and folder in node.relation().location().rootPaths().toString()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def capture_stages(spark, action):
    """Call ``action`` and return the status store data for each Spark stage that it ran."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    stages = [
        sc.statusTracker().getStageInfo(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return [
        jvm_sc.statusStore().lastStageAttempt(stage.stageId)
        for stage in stages
        if stage and stage.numCompletedTasks
    ]
