"""Jobs that evaluate models on held-out data."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.models.forecasts import build_player_histories, predict_returns
from stepledger.models.form import predict_ex, compute_prediction_errors
from stepledger.models.recommendations import (
    ChartRecommender,
    count_recommendation_hits,
)
from stepledger.rules import PLAYER_CHART_KEY
from stepledger.sources.store import store_table
from stepledger.sources.workspace import materialize

_log = logging.getLogger(__name__)


def backtest_ex(
    best_scores: DataFrame, charts: DataFrame, is_holdout: Column, output_dir: str
) -> DataFrame:
    """Write ``predictions`` for the best scores matching ``is_holdout``, and their ``errors``."""
    holdout_df = best_scores.filter(is_holdout).selectExpr(
        *PLAYER_CHART_KEY, "ex AS actual_ex"
    )
    predictions = store_table(
        predict_ex(best_scores.filter(~is_holdout), holdout_df, charts),
        output_dir,
        "predictions",
    )
    _store_and_log_report(compute_prediction_errors(predictions), output_dir, "errors")
    return predictions.drop("baseline_ex")


def backtest_recommendations(
    scores: DataFrame, charts: DataFrame, cutoff_date: date, output_dir: str
) -> DataFrame:
    """Write one season's ``recommendations`` as of ``cutoff_date``, and their ``hits`` among later plays."""
    is_train = F.col("score_date") <= F.lit(cutoff_date)
    recommender = ChartRecommender(scores.filter(is_train), charts)
    recommendations = store_table(
        recommender.recommend(), output_dir, "recommendations"
    )
    hits = count_recommendation_hits(
        recommendations, recommender.most_popular(), scores.filter(~is_train)
    )
    _store_and_log_report(hits, output_dir, "hits")
    return recommendations.select("player_id", "place", "chart_id")


def backtest_returns(
    scores: DataFrame, season: str, next_season: str, is_holdout: Column
) -> DataFrame:
    """Return each held-out player's predicted probability of playing ``next_season``, with the actual outcome."""
    histories = materialize(
        build_player_histories(scores, season, next_season), "player-histories"
    )
    predictions = predict_returns(
        histories.filter(~is_holdout), histories.filter(is_holdout)
    )
    return predictions.select("player_id", "returned", "return_probability")


def _store_and_log_report(report: DataFrame, output_dir: str, table_name: str) -> None:
    """Write a report of one or two rows, and log it."""
    stored_report = store_table(report, output_dir, table_name)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s/%s: %s",
            output_dir,
            table_name,
            [row.asDict() for row in stored_report.take(2)],
        )
