"""ETL jobs that transform raw exports into tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from stepledger.plans import export_jobs
from stepledger.plans.player_reports import report_folder
from stepledger.plans.salvage import salvage_exports
from stepledger.plans.season_analysis import run_season_analysis
from stepledger.queries.accuracy import LEVEL_STATISTICS_SQL
from stepledger.queries.inputs import EXPORT_INPUTS_SQL, CompetitionData
from stepledger.queries.metrics import FIGURES_SQL
from stepledger.queries.progression import DAILY_SNAPSHOTS_SQL
from stepledger.queries.quality import CHECKED_FIGURES_SQL
from stepledger.queries.summary import SUMMARY_ROWS_SQL
from stepledger.sources.export_files import read_export_files
from stepledger.sources.workspace import new_scratch_path

# CTEs with the key metrics of each loaded export. Counts default to 0 for exports with no attempts.
EXPORT_FIGURES_SQL = f"""{EXPORT_INPUTS_SQL}, {FIGURES_SQL},
actual_figures AS (
    SELECT * REPLACE (
        coalesce(session_count, 0) AS session_count,
        coalesce(submission_count, 0) AS submission_count
    )
    FROM used LEFT JOIN figures USING (player_id, tournament_year)
)"""


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports into chart, score and best-score tables, and return each one's status and row counts."""
    data = CompetitionData(spark, data_dir)
    with data.export_files() as export_dir:
        exports = read_export_files(spark, export_dir)
        return export_jobs.ingest_exports(
            exports, data.seasons, new_scratch_path(spark, "ingest")
        )


EXPORT_INGEST_SQL = f"""{EXPORT_INPUTS_SQL},
loaded AS (
    SELECT export_id,
        (SELECT count(*) FROM entries WHERE export_id = u.export_id) AS chart_entries,
        (SELECT count(*) FROM scores WHERE export_id = u.export_id) AS score_rows,
        (SELECT count(*) FROM plays WHERE export_id = u.export_id AND NOT is_best) AS attempts,
        (SELECT count(*) FROM best WHERE export_id = u.export_id) AS best_rows
    FROM used u
)
SELECT export_id, player_id, tournament_year,
    CASE
        WHEN export_id IN (SELECT export_id FROM used) THEN 'loaded'
        WHEN export_id IN (SELECT export_id FROM readable) THEN 'superseded'
        ELSE 'unreadable'
    END AS status,
    chart_entries, score_rows, attempts - score_rows AS cut_score_rows, best_rows
FROM exports LEFT JOIN loaded USING (export_id)
"""


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's key metrics and the number of mismatches with player-reported values."""
    data = CompetitionData(spark, data_dir)
    expected = data.table("stated_figures")
    return export_jobs.audit_exports(
        data.exports, data.seasons, expected, new_scratch_path(spark, "audit")
    )


EXPORT_AUDIT_SQL = f"""{EXPORT_FIGURES_SQL}, {CHECKED_FIGURES_SQL}
SELECT player_id, tournament_year, max_ex, total_points, song_points, session_count,
    count(ok) AS figures_checked, count(*) FILTER (NOT ok) AS figures_failed
FROM actual_figures LEFT JOIN (
    FROM checked WHERE metric IN ('max_ex', 'total_points', 'song_points', 'session_count')
) USING (player_id, tournament_year)
GROUP BY ALL
"""


def season_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's key metrics between 2023 and 2024, and write their top plays."""
    data = CompetitionData(spark, data_dir)
    output_path = new_scratch_path(spark, "season-report")
    return export_jobs.report_seasons(data.exports, data.seasons, output_path)


SEASON_COMPARISON_REPORT_SQL = f"""{EXPORT_FIGURES_SQL}
SELECT player_id, metric,
    max(figure) FILTER (tournament_year = '2023') AS base_value,
    max(figure) FILTER (tournament_year = '2024') AS other_value,
    other_value - base_value AS diff, diff / nullif(base_value, 0) AS growth
FROM actual_figures UNPIVOT INCLUDE NULLS (
    figure FOR metric IN
        (max_ex, total_points, song_points, session_count, fa_plus_steps, submission_count)
)
WHERE tournament_year IN ('2023', '2024')
GROUP BY player_id, metric
"""


def progression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time series for the progression plot from the exports."""
    data = CompetitionData(spark, data_dir)
    output_path = new_scratch_path(spark, "progression-report")
    return export_jobs.report_progression(data.exports, data.seasons, output_path)


PROGRESSION_REPORT_SQL = f"""{EXPORT_INPUTS_SQL}, played AS (FROM scores), {DAILY_SNAPSHOTS_SQL}
SELECT * FROM overlaid
"""


def level_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's accuracy per level between 2023 and 2024, using the exports."""
    data = CompetitionData(spark, data_dir)
    output_path = new_scratch_path(spark, "level-report")
    return export_jobs.report_levels(data.exports, data.seasons, output_path)


LEVEL_COMPARISON_REPORT_SQL = f"""{EXPORT_INPUTS_SQL},
levelled AS (SELECT *, own_level AS level FROM best), {LEVEL_STATISTICS_SQL}
SELECT * FROM compared
"""


def summary_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table from export files, validate its row counts and return the persisted table."""
    data = CompetitionData(spark, data_dir)
    with data.export_files() as export_dir:
        exports = read_export_files(spark, export_dir)
        return export_jobs.build_summary_table(
            exports, data.seasons, new_scratch_path(spark, "summary")
        )


SUMMARY_TABLE_BUILD_SQL = f"""{EXPORT_INPUTS_SQL},
chart_details AS (
    FROM entries SEMI JOIN used USING (export_id)
    QUALIFY entry_index = min(entry_index) OVER (PARTITION BY export_id, chart_id)
),
{SUMMARY_ROWS_SQL}
SELECT * EXCLUDE (chart_id) FROM summary
"""


def season_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis pipeline on export files and return the row count of each output table."""
    data = CompetitionData(spark, data_dir)
    end_dates = dict(data.seasons.collect())
    with data.export_files() as export_dir:
        return run_season_analysis(
            spark, export_dir, new_scratch_path(spark, "analysis"), end_dates
        )


SEASON_ANALYSIS_RUN_SQL = f"""{EXPORT_INPUTS_SQL}
SELECT 'charts' AS output_name, count(*) AS row_count FROM entries SEMI JOIN used USING (export_id)
UNION ALL SELECT 'scores', count(*) FROM scores
UNION ALL SELECT 'best_scores', count(*) FROM best
UNION ALL SELECT 'metrics', count(*) FROM used
UNION ALL SELECT 'top_plays', count(*)
    FROM (FROM best QUALIFY row_number() OVER (PARTITION BY export_id) <= 10)
UNION ALL SELECT 'progression', count(DISTINCT (export_id, score_date))
    FROM scores WHERE score_date IS NOT NULL
UNION ALL SELECT 'summary', count(DISTINCT (export_id, chart_id)) FROM scores
"""


def player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered player reports from export files and return the mid-season top 75 and level sections."""
    data = CompetitionData(spark, data_dir)
    with data.export_files() as export_dir:
        output_path = new_scratch_path(spark, "player-reports")
        return report_folder(
            spark, export_dir, output_path, data.seasons, data.table("stated_figures")
        )


PLAYER_REPORT_SQL = f"""{EXPORT_INPUTS_SQL},
described AS (
    SELECT s.*, title, level
    FROM scores s LEFT JOIN (
        FROM entries QUALIFY entry_index = min(entry_index) OVER (PARTITION BY export_id, chart_id)
    ) USING (export_id, chart_id)
),
peaks AS (
    SELECT player_id, tournament_year, section, chart_id, title, level,
        max(points) AS max_points, max(ex) / 100 AS max_ex
    FROM (
        SELECT *, 'top_75' AS section FROM described WHERE score_date <= DATE '2024-04-18'
        UNION ALL SELECT *, 'level_' || level FROM described
        WHERE tournament_year = '2023' AND level IN (13, 14, 15) OR tournament_year = '2024' AND level = 15
    )
    GROUP BY ALL
)
SELECT player_id, tournament_year, section,
    row_number() OVER (
        PARTITION BY player_id, tournament_year, section
        ORDER BY if(section = 'top_75', max_points, 0) DESC NULLS LAST,
            if(section = 'top_75', 0, max_ex) NULLS FIRST, chart_id NULLS FIRST
    )::INT AS place,
    chart_id, title, level, max_points, max_ex
FROM peaks QUALIFY section <> 'top_75' OR place <= 75
"""


def export_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unreadable export's failure reason, what was recovered and whether it needs re-uploading."""
    return salvage_exports(
        CompetitionData(spark, data_dir).exports, new_scratch_path(spark, "salvage")
    )
