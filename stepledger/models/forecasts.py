"""Forecast each player's final song points and their probability of returning next season."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.rules import MAX_COUNTING_CHARTS, PLAYER_CHART_KEY, PLAYER_SEASON_KEY
from stepledger.sources.workspace import materialize

# Song points grow by filling unused chart slots and improving existing scores, faster for active players.
_GROWTH_FEATURES = {
    "room": "(places - early_charts) * early_sp / early_charts",
    "room_by_days": "room * ln(early_days)",
    "room_by_plays": "room * ln(early_plays)",
    "headroom": "early_peak * early_charts - early_sp",
    "standing": "early_sp",
}
_RETURN_FEATURES = {
    "log_plays": "ln(plays)",
    "log_sessions": "ln(sessions)",
    "days_spanned": "coalesce(datediff(last_day, first_day), 0)",
    "log_earlier_plays": "ln(1 + earlier_plays)",
}


def forecast_song_points(
    scores: DataFrame, season: str, cutoff_date: date, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Forecast the final song points of every player who has played ``season`` by ``cutoff_date``.

    Earlier seasons are cut off at the same date in their own year, and a linear regression is trained on
    the points gained afterwards. The forecast season's ``final_sp`` is returned for evaluation only and
    is not a model input. Without earlier seasons, the forecast is the player's current song points.
    """
    progress = materialize(
        _compute_early_progress(scores, season, cutoff_date, limit), "early-progress"
    )
    features_df = _assemble_features(
        progress.withColumn("places", F.lit(limit)), _GROWTH_FEATURES
    )
    train_df = features_df.filter(F.col("tournament_year") < season).withColumn(
        "label", F.expr("double(final_sp - early_sp)")
    )
    current_df = features_df.filter(F.col("tournament_year") == season)
    if train_df.isEmpty():
        forecast = current_df.withColumn("prediction", F.lit(0.0))
    else:
        forecast = (
            LinearRegression(regParam=1.0, solver="normal")
            .fit(train_df)
            .transform(current_df)
        )
    return forecast.selectExpr(
        "player_id",
        "early_sp",
        "final_sp",
        "early_sp + greatest(prediction, 0) AS predicted_sp",
    )


def build_player_histories(
    scores: DataFrame, season: str, next_season: str
) -> DataFrame:
    """Aggregate activity up to and including ``season`` for each of its players, with a ``returned`` label."""
    year = F.col("tournament_year")
    day = F.when(year == season, F.col("score_date"))
    return (
        scores.filter((year <= season) | (year == next_season))
        .groupBy(*PLAYER_SEASON_KEY, day.alias("day"))
        .count()
        .groupBy("player_id")
        .agg(
            F.sum(F.when(year == season, F.col("count"))).alias("plays"),
            F.count_if(year == season).alias("sessions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(F.when(year < season, F.col("count")).otherwise(0)).alias(
                "earlier_plays"
            ),
            F.bool_or(year == next_season).alias("returned"),
        )
        .filter("sessions > 0")
    )


def predict_returns(labelled_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``return_probability`` to the histories in ``target_df``, by logistic regression on ``labelled_df``.

    If the training data has fewer than two classes, every player gets the Laplace-smoothed return rate instead.
    """
    n_players, n_returned = labelled_df.selectExpr(
        "count(*)", "count_if(returned)"
    ).first()
    if n_returned in (0, n_players):
        return target_df.withColumn(
            "return_probability", F.lit((n_returned + 1) / (n_players + 2))
        )
    train_df = _assemble_features(labelled_df, _RETURN_FEATURES).withColumn(
        "label", F.expr("double(returned)")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    return model.transform(_assemble_features(target_df, _RETURN_FEATURES)).select(
        *target_df.columns,
        vector_to_array("probability")[1].alias("return_probability"),
    )


def _assemble_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
    features_df = df.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in features.items()]
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )


def _compute_early_progress(
    scores: DataFrame, season: str, cutoff_date: date, limit: int
) -> DataFrame:
    """Return each player's points and activity as of the season's equivalent of ``cutoff_date``, and final points."""
    year = F.col("tournament_year")
    score_date = F.col("score_date")
    shifted_cutoff = F.add_months(
        F.lit(cutoff_date), 12 * (F.year(score_date) - cutoff_date.year)
    )
    is_early = score_date <= F.when(year == season, F.lit(cutoff_date)).otherwise(
        shifted_cutoff
    )

    def keep_top_points(points_col: str) -> Column:
        rank = F.row_number().over(
            Window.partitionBy(PLAYER_SEASON_KEY).orderBy(F.desc(points_col))
        )
        return F.when(rank <= limit, F.col(points_col))

    return (
        scores.filter(
            (year <= season) & score_date.isNotNull() & F.col("points").isNotNull()
        )
        .groupBy(PLAYER_CHART_KEY)
        .agg(
            F.max("points").alias("final"),
            F.max(F.when(is_early, F.col("points"))).alias("early"),
            F.count_if(is_early).alias("plays"),
            F.collect_set(F.when(is_early, score_date)).alias("days"),
        )
        .withColumns(
            {"final": keep_top_points("final"), "early": keep_top_points("early")}
        )
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.sum("final").alias("final_sp"),
            F.sum("early").alias("early_sp"),
            F.count("early").alias("early_charts"),
            F.max("early").alias("early_peak"),
            F.sum("plays").alias("early_plays"),
            F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                "early_days"
            ),
        )
        .filter("early_charts > 0")
    )
