"""Estimate each player's form (expected accuracy) and detect outlier plays far above it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.numbers import mean_ex
from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.joins import broadcast_if_small
from stepledger.rules import PLAYER_CHART_KEY, PLAYER_SEASON_KEY, SEASON_CHART_KEY
from stepledger.sources.workspace import materialize

# Prior weights: the amount of data that moves an estimate halfway from the season baseline. Measured
# in scores for a player's mean and a chart's offset, and in squared levels for a player's slope.
_MEAN_PRIOR = 1
_CHART_PRIOR = 5
_SLOPE_PRIOR = 10
# Fallback prediction for a season with no training data.
_DEFAULT_EX = 50.0

# A normal distribution's upper quartile, in standard deviations.
_NORMAL_QUARTILE_Z = 0.6745
# Minimum standard deviation on the ``_to_log_scale`` scale: about 30% of a player's misses.
_MIN_SPREAD = 0.3
# On the same scale: the prior for the accuracy drop per level, and that prior's weight in squared
# levels; the variance added per level of distance; and the minimum between-player variance.
_DEFAULT_LEVEL_COST = 0.25
_LEVEL_COST_PRIOR = 100
_LEVEL_VARIANCE = 0.12
_MIN_PLAYER_VARIANCE = 0.5
# The weight, in plays, of the season's variance against a player's own, and the distance assumed for an unknown level.
_SPREAD_PRIOR = 8
_UNKNOWN_LEVEL_DISTANCE = 4


def predict_ex(
    train_df: DataFrame, target_df: DataFrame, charts: DataFrame
) -> DataFrame:
    """Add ``predicted_ex`` and ``baseline_ex`` to the player-chart pairs in ``target_df``.

    The best scores in ``train_df`` are used to fit a linear regression of accuracy on level per player,
    and a residual offset per chart. All estimates are shrunk towards the season average, which is also
    the fallback for unseen players and charts. The baseline is the season mean.
    """
    scores_with_level = with_chart_attributes(train_df, charts, "level").select(
        *PLAYER_CHART_KEY, "level", "ex"
    )
    player_stats = materialize(
        scores_with_level.groupBy(PLAYER_SEASON_KEY).agg(
            F.count("*").alias("scores"),
            mean_ex(F.col("ex")).alias("mean_ex"),
            F.avg("level").alias("mean_level"),
            F.regr_sxx("ex", "level").alias("sxx"),
            F.regr_sxy("ex", "level").alias("sxy"),
        ),
        "player-lines",
    )
    season_stats = materialize(
        player_stats.groupBy("tournament_year").agg(
            F.expr("sum(scores * mean_ex) / sum(scores) AS baseline_ex"),
            F.expr("try_divide(sum(sxy), sum(sxx)) AS season_slope"),
        ),
        "season-norms",
    )
    intercept = (
        f"(scores * mean_ex + {_MEAN_PRIOR} * baseline_ex) / (scores + {_MEAN_PRIOR})"
    )
    slope = f"(sxy + {_SLOPE_PRIOR} * season_slope) / (sxx + {_SLOPE_PRIOR})"
    linear_fit = F.expr(
        f"coalesce({intercept}, baseline_ex, {_DEFAULT_EX}) + coalesce({slope} * (level - mean_level), 0)"
    )

    def with_linear_fit(df: DataFrame) -> DataFrame:
        joined = df.join(player_stats, PLAYER_SEASON_KEY, "left").join(
            broadcast_if_small(season_stats), "tournament_year", "left"
        )
        return joined.withColumn("line", linear_fit)

    chart_offsets = materialize(
        with_linear_fit(scores_with_level)
        .groupBy(SEASON_CHART_KEY)
        .agg(F.expr(f"sum(ex - line) / (count(*) + {_CHART_PRIOR}) AS chart_offset")),
        "chart-offsets",
    )
    predicted = F.expr(
        "least(greatest(line + coalesce(chart_offset, 0), 0), 100) AS predicted_ex"
    )
    return (
        with_linear_fit(with_chart_attributes(target_df, charts, "level"))
        .join(broadcast_if_small(chart_offsets), SEASON_CHART_KEY, "left")
        .select(*target_df.columns, predicted, "baseline_ex")
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predict_ex`` and of the baseline against ``actual_ex``."""
    return predictions.selectExpr(
        "count(*) AS held_out_scores",
        "avg(abs(predicted_ex - actual_ex)) AS model_error",
        "avg(abs(baseline_ex - actual_ex)) AS baseline_error",
    )


def find_outlier_plays(
    scores: DataFrame, charts: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the ``compute_play_deviations`` rows at least ``threshold`` standard deviations above form."""
    return compute_play_deviations(scores, charts).filter(
        F.col("deviations") >= threshold
    )


def compute_play_deviations(scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute a z-score against the player's form for each attempt with non-negative accuracy.

    Form at a level, ``usual_ex``, is the inverse-variance weighted mean of the player's median at that level,
    their medians at other levels and the other players' medians at that level. ``form_level`` is the player's
    level with the largest weight, and ``form_plays`` is its play count. Less data gives a wider spread, so a
    new account is still scored but needs a larger difference to be flagged. Medians and upper quartiles keep
    both form and spread robust to failed plays and a few faked ones. Charts of unknown level are treated as
    one extra level. Resubmitted attempts are deduplicated into one row, with the row count in ``copies``.
    """
    attempt_key = [*PLAYER_CHART_KEY, "level", "date_added", "ex", "points"]
    plays = materialize(
        with_chart_attributes(scores, charts, "level")
        .filter("ex >= 0")
        .groupBy(attempt_key)
        .agg(F.count("*").alias("copies")),
        "distinct-plays",
    )
    quantiles = F.percentile_approx(_to_log_scale("ex"), [0.5, 0.75])
    level_stats = materialize(
        plays.groupBy(*PLAYER_SEASON_KEY, "level").agg(
            F.count("*").alias("plays"),
            quantiles[0].alias("median"),
            (((quantiles[1] - quantiles[0]) / _NORMAL_QUARTILE_Z) ** 2).alias(
                "variance"
            ),
            F.collect_set(F.array("chart_id")).alias("charts"),
        ),
        "player-levels",
    )
    # Join on chart rather than level to avoid skew: a shared account's plays spread over many more join keys.
    form_by_chart = (
        _estimate_form(_with_season_baselines(level_stats))
        .withColumn("chart", F.explode("charts"))
        .drop("level", "charts")
    )
    return (
        plays.withColumn("chart", F.array("chart_id"))
        .join(form_by_chart, [*PLAYER_SEASON_KEY, "chart"])
        .select(
            *attempt_key,
            "copies",
            F.greatest(100 - F.expm1(-F.col("form")), F.lit(0.0)).alias("usual_ex"),
            "form_level",
            "form_plays",
            ((_to_log_scale("ex") - F.col("form")) / F.col("spread")).alias(
                "deviations"
            ),
        )
    )


def _with_season_baselines(level_stats: DataFrame) -> DataFrame:
    """Add the per-level ``cost`` and a leave-one-out peer baseline, and shrink ``variance`` towards the season's."""
    # With three plays or fewer, the upper quartile is just the maximum, so the variance gets no weight.
    weight = F.greatest(F.col("plays") - 3, F.lit(0))
    season_stats = (
        level_stats.groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.regr_sxx("median", "level").alias("sxx"),
            F.regr_sxy("median", "level").alias("sxy"),
            F.try_divide(F.sum(weight * F.col("variance")), F.sum(weight)).alias(
                "variance"
            ),
        )
        .fillna(0, ["sxx", "sxy"])
        .groupBy("tournament_year")
        .agg(
            (
                (_LEVEL_COST_PRIOR * _DEFAULT_LEVEL_COST - F.sum("sxy"))
                / (_LEVEL_COST_PRIOR + F.sum("sxx"))
            ).alias("cost"),
            F.coalesce(F.avg("variance"), F.lit(0.0)).alias("season_variance"),
        )
    )
    keyed_stats = level_stats.withColumn("tier", F.array("level"))
    level_totals = keyed_stats.groupBy("tournament_year", "tier").agg(
        F.count("*").alias("players"),
        F.sum("median").alias("crowd_total"),
        F.sum(F.col("median") ** 2).alias("squares"),
    )
    baselines = materialize(
        level_totals.join(season_stats, "tournament_year"), "level-norms"
    )
    n_peers = F.col("players") - 1
    peer_mean = F.coalesce(
        F.try_divide(F.col("crowd_total") - F.col("median"), n_peers), "median"
    )
    peer_variance = (
        F.try_divide(F.col("squares") - F.col("median") ** 2, n_peers) - peer_mean**2
    )
    shrunk_variance = (
        weight * F.col("variance") + _SPREAD_PRIOR * F.col("season_variance")
    ) / (weight + _SPREAD_PRIOR)
    return keyed_stats.join(
        broadcast_if_small(baselines), ["tournament_year", "tier"]
    ).withColumns(
        {
            "variance": F.greatest(shrunk_variance, F.lit(_MIN_SPREAD**2)),
            "crowd": peer_mean,
            # The epsilon keeps the weight positive, so form falls back to the play itself when there is no other data.
            "crowd_weight": (n_peers + 1e-6)
            / F.col("players")
            / F.greatest(peer_variance, F.lit(_MIN_PLAYER_VARIANCE)),
        }
    )


def _estimate_form(level_stats: DataFrame) -> DataFrame:
    """Estimate ``form`` and ``spread`` for each player and level using inverse-variance weighting."""
    observations = F.collect_list(
        F.struct("level", "plays", "median", "variance")
    ).over(Window.partitionBy(PLAYER_SEASON_KEY))

    def weight_observation(obs: Column) -> Column:
        level_diff = obs["level"] - F.col("level")
        # The last term down-weights levels with few plays, so that one outlier cannot mask another.
        extra_variance = (
            _LEVEL_VARIANCE
            * F.coalesce(F.abs(level_diff), F.lit(_UNKNOWN_LEVEL_DISTANCE))
            + obs["plays"] ** -2
        )
        other_level_weight = 1 / (obs["variance"] / obs["plays"] + extra_variance)
        same_level_weight = (obs["plays"] - 1) / obs["variance"]
        weight = F.when(
            obs["level"].eqNullSafe(F.col("level")), same_level_weight
        ).otherwise(other_level_weight)
        estimate = obs["median"] + F.coalesce(F.col("cost") * level_diff, F.lit(0.0))
        return F.struct(
            weight.alias("weight"),
            obs.alias("witness"),
            (weight * estimate).alias("weighted"),
        )

    precision = F.aggregate(
        "evidence.weight", F.col("crowd_weight"), lambda acc, x: acc + x
    )
    weighted_sum = F.aggregate(
        "evidence.weighted", F.expr("crowd_weight * crowd"), lambda acc, x: acc + x
    )
    return (
        level_stats.withColumn("evidence", observations)
        .withColumn(
            "evidence",
            F.sort_array(F.transform("evidence", weight_observation), asc=False),
        )
        .select(
            *PLAYER_SEASON_KEY,
            "level",
            "charts",
            F.least(weighted_sum / precision, F.lit(0.0)).alias("form"),
            F.sqrt(F.col("variance") + 1 / precision).alias("spread"),
            F.expr("evidence[0].witness.level AS form_level"),
            F.expr("evidence[0].witness.plays AS form_plays"),
        )
    )


def _to_log_scale(ex_col: str) -> Column:
    """Convert accuracy to a log scale on which halving the misses is about the same step for every player."""
    return -F.log1p(F.when(F.col(ex_col) > 100, 0).otherwise(100 - F.col(ex_col)))
