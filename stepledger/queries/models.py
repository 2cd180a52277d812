"""Queries that fit models. Predictions are made on holdout rows so they can be evaluated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.models import accounts, forecasts, form, ratings, rivals, segments
from stepledger.models.points_curve import fit_points_curve
from stepledger.operators.cleaning import clean_scores
from stepledger.operators.metrics import filter_seasons
from stepledger.plans import backtests
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.rules import AS_OF_DATE, BASE_SEASON, COMPARISON_SEASON
from stepledger.sources.workspace import new_scratch_path

# Hold out one in N rows, selected by ID so that the train/test split is deterministic.
HOLD_OUT_ONE_IN = 5


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five most similar players by overlap in played charts."""
    return rivals.similar_players(CompetitionData(spark, data_dir).best_scores)


def skill_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player accuracy adjusted for chart difficulty, and chart accuracy adjusted for player skill."""
    return ratings.fit_skill_and_difficulty(
        CompetitionData(spark, data_dir).best_scores
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by identical submissions."""
    return accounts.find_linked_accounts(
        CompetitionData(spark, data_dir).table("submissions")
    )


LINKED_ACCOUNTS_SQL = f"""{FEED_INPUTS_SQL},
links AS (
    SELECT DISTINCT a.player_id, b.player_id AS other_id
    FROM dated_submissions a
    JOIN dated_submissions b USING (tournament_year, chart_id, date_added, ex, points)
    WHERE a.score_date IS NOT NULL AND a.player_id <> b.player_id
),
chains AS (
    FROM links
    UNION SELECT c.player_id, l.other_id FROM chains c JOIN links l ON c.other_id = l.player_id
)
SELECT player_id, min(other_id) AS group_id, count(*) AS group_size FROM chains GROUP BY ALL
"""


def ex_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict accuracy for holdout best scores and write the model and baseline errors."""
    data = CompetitionData(spark, data_dir)
    remainder_sum = (
        F.col("player_id") % HOLD_OUT_ONE_IN + F.col("chart_id") % HOLD_OUT_ONE_IN
    )
    is_holdout = remainder_sum % HOLD_OUT_ONE_IN == 0
    output_path = new_scratch_path(spark, "ex-backtest")
    return backtests.backtest_ex(data.best_scores, data.charts, is_holdout, output_path)


def song_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's final 2024 song points as of mid-season."""
    return forecasts.forecast_song_points(
        CompetitionData(spark, data_dir).scores, COMPARISON_SEASON, AS_OF_DATE
    )


def chart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unplayed charts per player as of mid-season 2024 and write the model and baseline hits."""
    data = CompetitionData(spark, data_dir)
    scores = clean_scores(filter_seasons(data.table("submissions"), COMPARISON_SEASON))
    output_path = new_scratch_path(spark, "recommendations")
    return backtests.backtest_recommendations(
        scores, data.charts, AS_OF_DATE, output_path
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player-seasons into five segments by level, accuracy and breadth of play."""
    data = CompetitionData(spark, data_dir)
    return segments.cluster_players(data.best_scores, data.charts)


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each 2023 holdout player returns in 2024, alongside the actual outcome."""
    is_holdout = F.col("player_id") % HOLD_OUT_ONE_IN == 0
    scores = CompetitionData(spark, data_dir).scores
    return backtests.backtest_returns(
        scores, BASE_SEASON, COMPARISON_SEASON, is_holdout
    )


def points_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonically increasing curve per season from accuracy to the fraction of chart points earned."""
    data = CompetitionData(spark, data_dir)
    return fit_points_curve(data.table("submissions"), data.charts)


def unusual_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier submissions far above the player's typical performance for manual review."""
    data = CompetitionData(spark, data_dir)
    return form.find_outlier_plays(data.scores, data.charts)
