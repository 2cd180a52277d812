"""Detect catalog conflicts, changes between uploads and schema drift in exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.operators.exports import (
    CHART_FIELDS,
    extract_chart_rows,
    filter_parsed_exports,
)
from stepledger.operators.ordering import with_previous_value
from stepledger.rules import EXPORT_ID_COLUMNS, PLAYER_SEASON_KEY, SEASON_CHART_KEY
from stepledger.sources.export_json import with_json_entries
from stepledger.sources.workspace import materialize

# Maps a value's first character to its JSON type. Strings are prefixed with "s"; anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
    "n": "null",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def catalog_conflicts(exports: DataFrame) -> DataFrame:
    """Find charts with conflicting attributes in the exports, which would cause join fan-out.

    ``documents`` counts the exports that list the chart. Only the first entry for an id in each
    export is counted, so entries are partially aggregated to a few versions before the shuffle.
    """
    return (
        extract_chart_rows(exports)
        .filter("chart_id IS NOT NULL")
        .groupBy("tournament_year", *CHART_FIELDS)
        .agg(F.count_if("is_first_listing").alias("documents"))
        .groupBy(SEASON_CHART_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("documents").alias("documents"),
            F.min("points").alias("min_points"),
            F.max("points").alias("max_points"),
        )
        .filter("versions > 1")
    )


def find_export_changes(exports: DataFrame) -> DataFrame:
    """Find charts whose best-score points differ from the player's previous successfully parsed export."""
    scored_charts_sql = (
        "filter(charts, c -> c.id IS NOT NULL AND c.topScore.points IS NOT NULL)"
    )
    export_points = materialize(
        filter_parsed_exports(exports).selectExpr(
            *EXPORT_ID_COLUMNS,
            f"transform({scored_charts_sql}, c -> struct(c.id AS chart_id, c.topScore.points AS points)) AS new",
        ),
        "export-records",
    )
    previous_points = export_points.selectExpr(
        "export_id AS previous_export_id", "new AS old"
    )
    export_pairs = with_previous_value(
        export_points, PLAYER_SEASON_KEY, "export_id", "previous_export_id"
    ).join(previous_points, "previous_export_id")
    group_keys = ["export_id", "previous_export_id", *PLAYER_SEASON_KEY]
    return (
        export_pairs.selectExpr(
            *group_keys,
            "size(old) AS old_size",
            "posexplode(concat(old, new)) AS (i, record)",
        )
        .groupBy(*group_keys, F.col("record.chart_id").alias("chart_id"))
        .agg(
            F.expr("max(IF(i < old_size, record.points, NULL)) AS old_points"),
            F.expr("max(IF(i >= old_size, record.points, NULL)) AS new_points"),
        )
        .filter("NOT (old_points <=> new_points)")
    )


def profile_schema(uploads: DataFrame) -> DataFrame:
    """Profile the field names and JSON types observed in chart entries, per season.

    Reads raw uploads without assuming a schema, so it also reports unknown fields and values that
    make an export fail to parse. Values are read as strings because VARIANT rejects duplicate keys.
    To distinguish ``"7"`` from ``7``, every string, including keys, is first prefixed with "s".
    """
    type_by_prefix = F.create_map(
        *[F.lit(item) for pair in _JSON_TYPES.items() for item in pair]
    )

    def infer_field_type(field: Column) -> Column:
        first_char = F.substring(F.coalesce(field["value"], F.lit("null")), 1, 1)
        json_type = F.coalesce(
            F.try_element_at(type_by_prefix, first_char), F.lit("number")
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    field_types = F.array_distinct(
        F.transform(
            F.map_entries(F.from_json("entry", "MAP<STRING, STRING>")), infer_field_type
        )
    )
    prefixed_uploads = uploads.withColumn(
        "body", F.regexp_replace("body", _JSON_STRING_PATTERN, '"s$1')
    )
    return (
        with_json_entries(prefixed_uploads, "STRING", member="scharts")
        .select("tournament_year", "export_id", F.explode("entries").alias("entry"))
        .filter(F.col("entry").startswith("{"))
        .select("tournament_year", "export_id", F.inline(field_types))
        .groupBy("tournament_year", "field_name", "json_type")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("export_id").alias("documents"),
        )
    )
