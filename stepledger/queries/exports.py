"""Queries that flatten the uploaded exports and run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.operators import export_drift, quality
from stepledger.operators import exports as flatten
from stepledger.operators.cleaning import filter_within_season
from stepledger.queries.feed import SCORE_COLUMNS_SQL
from stepledger.queries.inputs import EXPORT_INPUTS_SQL, CompetitionData
from stepledger.rules import AS_OF_DATE, EXPORT_ID_COLUMNS
from stepledger.sources.export_files import read_export_files
from stepledger.sources.workspace import materialize


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to files and read them back as one row per chart entry."""
    export_dir = CompetitionData(spark, data_dir).unpack_exports()
    return flatten.explode_entries(read_export_files(spark, export_dir)).selectExpr(
        *EXPORT_ID_COLUMNS,
        "entry_index",
        "entry.id AS chart_id",
        "entry.title",
        "entry.meter AS level",
        "entry.topScore.points AS top_points",
        "coalesce(array_size(entry.scores), 0) AS score_count",
    )


READ_EXPORT_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT export_id, player_id, tournament_year, entry_index, chart_id, title, level, top_points,
    score_count
FROM entries
"""

_CHART_ATTRIBUTES_SQL = """points, playstyle, title, subtitle, artist, pack, step_artist,
    tech_description, difficulty, level, min_bpm, max_bpm, is_no_cmod"""


def charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart dimension for all seasons from the exports."""
    return flatten.build_chart_dimension(CompetitionData(spark, data_dir).exports)


CHARTS_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT DISTINCT tournament_year, chart_id, {_CHART_ATTRIBUTES_SQL} FROM entries
"""


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt in every valid export, with its play date and accuracy as a percentage."""
    return flatten.scores(CompetitionData(spark, data_dir).exports)


SCORES_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT export_id, {SCORE_COLUMNS_SQL} FROM plays WHERE NOT is_best
"""


def best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best score recorded for each played chart in each valid export."""
    return flatten.best_scores(CompetitionData(spark, data_dir).exports)


BEST_SCORES_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT export_id, {SCORE_COLUMNS_SQL} FROM plays WHERE is_best
"""


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best scores that changed between a player's consecutive exports."""
    return export_drift.find_export_changes(CompetitionData(spark, data_dir).exports)


EXPORT_CHANGES_SQL = f"""{EXPORT_INPUTS_SQL},
steps AS (
    SELECT export_id,
        lag(export_id) OVER (PARTITION BY player_id, tournament_year ORDER BY export_id)
            AS previous_export_id,
        player_id, tournament_year
    FROM readable QUALIFY previous_export_id IS NOT NULL
)
SELECT s.*, chart_id,
    max(top_points) FILTER (e.export_id = s.previous_export_id) AS old_points,
    max(top_points) FILTER (e.export_id = s.export_id) AS new_points
FROM steps s JOIN entries e USING (player_id, tournament_year)
WHERE chart_id IS NOT NULL GROUP BY ALL HAVING old_points IS DISTINCT FROM new_points
"""


def export_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in chart entries to detect schema drift."""
    return export_drift.profile_schema(
        CompetitionData(spark, data_dir).table("exports")
    )


EXPORT_SCHEMA_PROFILE_SQL = f"""{EXPORT_INPUTS_SQL},
members AS (SELECT *, unnest(json_keys(entry)) AS field_name FROM raw_entries)
SELECT tournament_year, field_name,
    CASE json_type(entry, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS entries, count(DISTINCT export_id) AS documents
FROM members GROUP BY ALL
"""


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the charts that have conflicting attributes in the exports."""
    return export_drift.catalog_conflicts(CompetitionData(spark, data_dir).exports)


CATALOG_CONFLICTS_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT tournament_year, chart_id, count(DISTINCT ({_CHART_ATTRIBUTES_SQL})) AS versions,
    count(DISTINCT export_id) AS documents, min(points) AS min_points, max(points) AS max_points
FROM entries WHERE chart_id IS NOT NULL GROUP BY ALL HAVING versions > 1
"""


def song_points_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each current export's song points with its mid-season top 75 after joining chart titles."""
    data = CompetitionData(spark, data_dir)
    current_exports = materialize(
        flatten.get_current_exports(data.exports, "scores"), "used-exports"
    )
    attempts = filter_within_season(flatten.scores(current_exports), data.seasons)
    chart_entries = flatten.explode_entries(current_exports).withColumn(
        "chart_id", F.col("entry.id")
    )
    return quality.reconcile_song_points(attempts, chart_entries, AS_OF_DATE)


SONG_POINTS_CROSSCHECK_SQL = f"""{EXPORT_INPUTS_SQL},
snapshot AS (
    SELECT export_id, chart_id, max(points) AS points
    FROM scores WHERE score_date <= DATE '{AS_OF_DATE}' GROUP BY ALL
),
plain AS (SELECT export_id, list_sum(max(points, 75))::BIGINT AS running_sp FROM snapshot GROUP BY ALL),
titled AS (
    SELECT export_id, list_sum(max(s.points, 75))::BIGINT AS listed_points
    FROM snapshot s LEFT JOIN entries USING (export_id, chart_id) GROUP BY ALL
)
SELECT player_id, tournament_year, running_sp, listed_points,
    running_sp IS NOT DISTINCT FROM listed_points AS ok
FROM used JOIN plain USING (export_id) JOIN titled USING (export_id)
"""
