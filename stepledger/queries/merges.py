"""Queries that run an initial load into a table and then merge in an incremental load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.plans.merges import BestScores, ExportScores, RunningSummary
from stepledger.queries.feed import SCORE_COLUMNS_SQL
from stepledger.queries.inputs import (
    EXPORT_INPUTS_SQL,
    FEED_INPUTS_SQL,
    CompetitionData,
)
from stepledger.queries.summary import SUMMARY_FIGURES_SQL
from stepledger.sources.store import LoadId
from stepledger.sources.workspace import new_scratch_path

# Inclusive start dates of the incremental loads of exports and submissions.
SECOND_EXPORT_LOAD = "2024-06-01"
SECOND_FEED_LOAD = "2024-04-19"


def export_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exports into the scores table, replacing each player's earlier exports with newer ones."""
    data = CompetitionData(spark, data_dir)
    target_table = ExportScores(spark, new_scratch_path(spark, "export-scores"))
    is_initial_load = F.col("exported_at") < F.lit(SECOND_EXPORT_LOAD).cast(
        "timestamp_ntz"
    )
    target_table.merge(data.exports.filter(is_initial_load), data.seasons)
    target_table.merge(data.exports.filter(~is_initial_load), data.seasons)
    return target_table.read()


EXPORT_RELOAD_MERGE_SQL = (
    f"{EXPORT_INPUTS_SQL} SELECT export_id, {SCORE_COLUMNS_SQL} FROM scores"
)


def best_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the best-scores table, inserting missing charts and updating improved scores."""
    data = CompetitionData(spark, data_dir)
    target_table = BestScores(spark, new_scratch_path(spark, "best-scores"))
    target_table.start_from(data.best_scores)
    target_table.merge(data.scores)
    return target_table.read()


BEST_SCORES_UPSERT_SQL = f"""{FEED_INPUTS_SQL},
candidates AS (
    FROM scores WHERE chart_id IS NOT NULL AND ex IS NOT NULL AND points IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, tournament_year, chart_id
        ORDER BY points DESC, ex DESC, date_added NULLS LAST
    ) = 1
),
decided AS (
    SELECT player_id, tournament_year, chart_id, b, c,
        CASE
            WHEN b.player_id IS NULL THEN 'inserted'
            WHEN c.points > b.points OR (c.points IS NOT NULL AND b.points IS NULL) THEN 'updated'
            ELSE 'kept'
        END AS outcome
    FROM best b FULL JOIN candidates c USING (player_id, tournament_year, chart_id)
)
SELECT player_id, tournament_year, chart_id,
    if(outcome = 'kept', b.points, c.points) AS points,
    if(outcome = 'kept', b.ex, c.ex) / 100 AS ex,
    if(outcome = 'kept', b.date_added, c.date_added) AS date_added, outcome
FROM decided
"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the summary table with newly received submissions."""
    scores = CompetitionData(spark, data_dir).scores
    target_table = RunningSummary(spark, new_scratch_path(spark, "running-summary"))
    is_initial_load = F.col("received_at") < F.lit(SECOND_FEED_LOAD).cast(
        "timestamp_ntz"
    )
    target_table.merge(
        scores.filter(is_initial_load), LoadId(f"received before {SECOND_FEED_LOAD}")
    )
    target_table.merge(
        scores.filter(~is_initial_load), LoadId(f"received since {SECOND_FEED_LOAD}")
    )
    return target_table.read()


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""{FEED_INPUTS_SQL}
SELECT player_id, tournament_year, chart_id, {SUMMARY_FIGURES_SQL},
    CASE
        WHEN max(received_at) < TIMESTAMP '{SECOND_FEED_LOAD}' THEN 'kept'
        WHEN min(received_at) >= TIMESTAMP '{SECOND_FEED_LOAD}' THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM scores GROUP BY ALL
"""
