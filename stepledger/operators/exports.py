"""Flatten parsed exports into charts, scores and best scores, and compute per-export totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once, top_n_elements, total
from stepledger.functions.dates import is_within_season, play_date
from stepledger.operators.cleaning import clean_best_scores, clean_scores, with_end_date
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import MAX_COUNTING_CHARTS, EXPORT_ID_COLUMNS, PLAYER_SEASON_KEY

# Maps each output column to its source field in the export.
CHART_FIELDS = {
    "chart_id": "id",
    "points": "points",
    "playstyle": "playstyle",
    "title": "title",
    "subtitle": "subtitle",
    "artist": "artist",
    "pack": "pack",
    "step_artist": "stepartist",
    "tech_description": "techDescription",
    "difficulty": "difficulty",
    "level": "meter",
    "min_bpm": "minBpm",
    "max_bpm": "maxBpm",
    "is_no_cmod": "isNoCmod",
}
SCORE_FIELDS = {
    "date_added": "dateAdded",
    "clear_type": "clearType",
    "fantastic_plus": "fantasticPlus",
    "ex": "ex",
    "points": "points",
}


def filter_parsed_exports(exports: DataFrame) -> DataFrame:
    """Return the exports that parsed successfully."""
    return exports.filter("charts IS NOT NULL").select(*EXPORT_ID_COLUMNS, "charts")


def filter_corrupt_exports(exports: DataFrame) -> DataFrame:
    """Return the exports that failed to parse, with their raw ``body`` and source ``file`` if present."""
    return exports.filter("charts IS NULL").select(
        *EXPORT_ID_COLUMNS, "body", *{"file"}.intersection(exports.columns)
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``export_id`` per player and season. Expects one row per export."""
    return top_n_per_group(df, PLAYER_SEASON_KEY, [F.desc("export_id")], 1).drop("rank")


def filter_newer_records(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep rows whose player and season are absent from ``existing_df`` or have a lower ``export_id`` there."""
    return (
        df.join(
            existing_df.selectExpr(*PLAYER_SEASON_KEY, "export_id AS held_id"),
            PLAYER_SEASON_KEY,
            "left",
        )
        .filter("held_id IS NULL OR export_id > held_id")
        .select(df.columns)
    )


def get_current_exports(exports: DataFrame, *fields: str) -> DataFrame:
    """Return the latest successfully parsed export for each player and season.

    Chart entries are pruned to their id and the given ``fields`` to reduce shuffle size.
    """
    pruned_charts = F.transform(
        "charts",
        lambda entry: F.struct(*[entry[name].alias(name) for name in ("id", *fields)]),
    )
    return get_latest_records(
        filter_parsed_exports(exports).withColumn("charts", pruned_charts)
    )


def explode_entries(exports: DataFrame) -> DataFrame:
    """Explode ``charts`` into one row per element, with the ``entry`` struct and its ``entry_index``."""
    return exports.select(
        *EXPORT_ID_COLUMNS, F.posexplode("charts").alias("entry_index", "entry")
    )


def extract_chart_rows(exports: DataFrame) -> DataFrame:
    """Extract the chart attributes of every entry, including unplayed charts.

    ``is_first_listing`` flags the first entry for each id in its export, and is null if the id is null.
    """
    entries = exports.withColumn("ids", evaluate_once(F.col("charts.id"))).selectExpr(
        *EXPORT_ID_COLUMNS, "ids", "posexplode(charts) AS (entry_index, entry)"
    )
    return entries.selectExpr(
        *EXPORT_ID_COLUMNS,
        "entry_index",
        "array_position(ids, entry.id) = entry_index + 1 AS is_first_listing",
        *_alias_nested_fields("entry", CHART_FIELDS),
    )


def build_chart_dimension(exports: DataFrame) -> DataFrame:
    """Return every distinct version of each chart per season, across all exports."""
    return (
        extract_chart_rows(exports).select("tournament_year", *CHART_FIELDS).distinct()
    )


def scores(exports: DataFrame, **attributes: str) -> DataFrame:
    """Return one cleaned row per attempt, including duplicates.

    Keyword arguments add attributes from the attempt's parent chart entry, aliased as ``new="old"``.
    """
    chart_fields = _build_chart_field_map(attributes)
    attempts = explode_entries(exports).selectExpr(
        *EXPORT_ID_COLUMNS,
        *_alias_nested_fields("entry", chart_fields),
        "explode(entry.scores) AS attempt",
    )
    return clean_scores(
        attempts.selectExpr(
            *EXPORT_ID_COLUMNS,
            *chart_fields,
            *_alias_nested_fields("attempt", SCORE_FIELDS),
        )
    )


def best_scores(exports: DataFrame, **attributes: str) -> DataFrame:
    """Return the reported best score for each played entry, with ``attributes`` as in ``scores``.

    The reported score is used as is, even if it is inconsistent with the entry's attempts.
    """
    top_scores = explode_entries(exports).selectExpr(
        *EXPORT_ID_COLUMNS,
        *_alias_nested_fields("entry", _build_chart_field_map(attributes)),
        *_alias_nested_fields("entry.topScore", SCORE_FIELDS),
    )
    return clean_best_scores(top_scores)


def extract_nested_scores(exports: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return one row per parsed export, with a ``scores`` array of its cleaned, in-season attempts."""
    exports_with_end_date = with_end_date(filter_parsed_exports(exports), seasons)
    return exports_with_end_date.select(
        *EXPORT_ID_COLUMNS, _filter_in_season_plays(_flatten_attempts()).alias("scores")
    )


def compute_export_totals(
    exports: DataFrame,
    seasons: DataFrame,
    *passthrough_columns: str,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Compute each parsed export's metrics and row counts after applying the season cutoff.

    ``passthrough_columns`` are included unchanged. An export holds one player's entire season, so
    everything is computed within its row. Calling ``get_latest_records`` on the result shuffles a
    few numbers per export rather than the full documents.
    """
    played_entries = F.filter(
        "charts", lambda entry: entry["topScore"]["ex"].isNotNull()
    )
    top_scores = F.transform(
        played_entries, lambda entry: _clean_play_struct(entry, entry["topScore"])
    )
    total_attempt_count = _count(F.flatten(F.array_compact("charts.scores")))
    return (
        with_end_date(exports.filter("charts IS NOT NULL"), seasons)
        .withColumn(
            "scores", evaluate_once(_filter_in_season_plays(_flatten_attempts()))
        )
        .withColumn(
            "best_points", evaluate_once(_filter_in_season_plays(top_scores)["points"])
        )
        .select(
            *EXPORT_ID_COLUMNS,
            *passthrough_columns,
            F.array_max("scores.ex").alias("max_ex"),
            total(F.col("best_points")).alias("total_points"),
            total(top_n_elements(F.col("best_points"), limit)).alias("song_points"),
            _count(F.array_distinct("scores.score_date")).alias("session_count"),
            total(F.col("scores.fantastic_plus")).alias("fa_plus_steps"),
            _count("scores").alias("submission_count"),
            _count("charts").alias("chart_entries"),
            _count("scores").alias("score_rows"),
            (total_attempt_count - _count("scores")).alias("cut_score_rows"),
            _count("best_points").alias("best_rows"),
        )
    )


def _build_chart_field_map(attributes: dict[str, str]) -> dict[str, str]:
    return {
        "chart_id": "id",
        **{alias: CHART_FIELDS[source] for alias, source in attributes.items()},
    }


def _alias_nested_fields(parent: str, fields: dict[str, str]) -> list[str]:
    return [f"{parent}.{field} AS {name}" for name, field in fields.items()]


def _clean_play_struct(entry: Column, play: Column) -> Column:
    """Build a struct for one play of an entry, applying the same transformations as ``clean_scores``."""
    fields = {
        "chart_id": entry["id"],
        **{name: play[field] for name, field in SCORE_FIELDS.items()},
    }
    fields.update(ex=fields["ex"] / 100, score_date=play_date(fields["date_added"]))
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _flatten_attempts() -> Column:
    def clean_entry_attempts(entry: Column) -> Column:
        return F.transform(
            entry["scores"], lambda play: _clean_play_struct(entry, play)
        )

    return F.flatten(F.array_compact(F.transform("charts", clean_entry_attempts)))


def _filter_in_season_plays(plays: Column) -> Column:
    return F.filter(
        plays, lambda play: is_within_season(play["score_date"], F.col("end_date"))
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")
