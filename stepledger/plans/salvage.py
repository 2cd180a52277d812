"""Diagnose corrupt exports and recover their valid entries."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators import exports as flatten
from stepledger.rules import EXPORT_ID_COLUMNS, PLAYER_SEASON_KEY
from stepledger.sources import json_damage
from stepledger.sources.export_json import parse_exports
from stepledger.sources.store import store_tables
from stepledger.sources.workspace import materialize

# Pickle the helper module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(json_damage)


def salvage_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``salvage_report`` table, with one row per corrupt export.

    Also writes ``unreadable`` (raw bodies with their failure reason), plus ``recovered_charts`` and
    ``recovered_scores`` for every complete entry that matches the schema. ``needs_upload`` is false if a later
    valid export exists for the same player and season.
    """
    uploads = materialize(
        exports.selectExpr(
            *EXPORT_ID_COLUMNS, "body", "charts IS NOT NULL AS is_readable"
        ),
        "uploads",
    )
    diagnosed = materialize(
        _diagnose_uploads(uploads.filter("NOT is_readable")), "examined-uploads"
    )
    # Parse each entry as a separate export so that a malformed entry doesn't invalidate the others.
    entries = diagnosed.select(*EXPORT_ID_COLUMNS, F.explode("entries").alias("entry"))
    single_entry_exports = entries.select(
        *EXPORT_ID_COLUMNS, F.format_string('{"charts": [%s]}', "entry").alias("body")
    )
    recovered = materialize(
        flatten.filter_parsed_exports(parse_exports(single_entry_exports)),
        "recovered-entries",
    )

    recovered_counts = recovered.groupBy("export_id").agg(
        F.count("*").alias("entries_recovered"),
        F.expr("sum(array_size(charts[0].scores)) AS attempts_recovered"),
    )
    latest_valid_ids = (
        uploads.filter("is_readable")
        .groupBy(PLAYER_SEASON_KEY)
        .agg(F.max("export_id").alias("latest"))
    )
    report = (
        diagnosed.join(recovered_counts, "export_id", "left")
        .join(
            materialize(latest_valid_ids, "latest-readable"), PLAYER_SEASON_KEY, "left"
        )
        .fillna(0, ["entries_recovered", "attempts_recovered"])
        .withColumn("needs_upload", F.expr("coalesce(latest <= export_id, true)"))
        .select(
            *EXPORT_ID_COLUMNS,
            "reason",
            "entries_recovered",
            "attempts_recovered",
            "needs_upload"
        )
    )
    tables = {
        "unreadable": diagnosed.select(*EXPORT_ID_COLUMNS, "reason", "body"),
        "recovered_charts": flatten.extract_chart_rows(recovered).drop(
            "entry_index", "is_first_listing"
        ),
        "recovered_scores": flatten.scores(recovered),
        "salvage_report": report,
    }
    return store_tables(tables, output_dir)["salvage_report"]


def _diagnose_uploads(uploads: DataFrame) -> DataFrame:
    result_type = pa.struct({"reason": pa.string(), "entries": pa.list_(pa.string())})

    @F.arrow_udf("reason STRING, entries ARRAY<STRING>")
    def diagnose_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [json_damage.diagnose_json(body) for body in bodies.to_pylist()],
            result_type,
        )

    return uploads.withColumn("damage", diagnose_udf("body")).select(
        *EXPORT_ID_COLUMNS, "body", "damage.*"
    )
