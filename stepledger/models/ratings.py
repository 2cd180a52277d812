"""Estimate player skill and chart difficulty with a ridge regression per season.

A best score is modelled as the season's mean plus a player effect plus a chart effect. The effects
minimise the squared errors plus ``penalty`` times the squared effects.

Given the chart effects, each player's optimal effect has a closed form. Substituting it leaves one linear
equation per chart, solved with the matrix-free conjugate gradient method. Each player's scores are
grouped once, and every iteration scans those rows and collects one value per chart to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.functions.numbers import to_hundredths
from stepledger.operators.joins import broadcast_if_small
from stepledger.rules import PLAYER_SEASON_KEY, SEASON_CHART_KEY
from stepledger.sources.workspace import materialize

# The chart effects are the model's coefficients and are sent to every task, so cap them at 40 MB.
MAX_CHARTS = 5_000_000
_TOLERANCE = 1e-9


def fit_skill_and_difficulty(
    best_scores: DataFrame, penalty: float = 5.0, max_steps: int = 500
) -> DataFrame:
    """Return each player's and chart's ``adjusted_ex``: the season's mean accuracy plus their effect.

    Raises if the solver has not converged after ``max_steps`` iterations; about twenty is typical.
    """
    spark = best_scores.sparkSession
    charts = _index_charts(best_scores)
    indexed_charts = spark.createDataFrame(charts)
    player_scores = materialize(
        best_scores.join(broadcast_if_small(indexed_charts), SEASON_CHART_KEY)
        .repartition(*PLAYER_SEASON_KEY)
        .groupBy(*PLAYER_SEASON_KEY, "mean")
        .agg(
            F.collect_list(F.struct("number", F.expr("ex - mean AS above"))).alias(
                "plays"
            )
        )
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "mean",
            "plays.number AS numbers",
            "plays.above AS above",
        ),
        "rated-players",
    )
    effects = _solve_conjugate_gradient(
        lambda direction: _sum_residuals_by_chart(
            player_scores, penalty, len(charts), direction
        )
        + penalty * direction,
        _sum_residuals_by_chart(player_scores, penalty, len(charts)),
        charts["num_scores"].to_numpy() + penalty,
        charts["tournament_year"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy(),
        max_steps,
    )

    chart_effects = spark.createDataFrame(
        charts.append_column("effect", pa.array(effects, pa.float64()))
    )
    player_effects = (
        player_scores.selectExpr(
            *PLAYER_SEASON_KEY,
            "mean",
            "inline(arrays_zip(numbers, above)) AS (number, above)",
        )
        .join(broadcast_if_small(chart_effects.select("number", "effect")), "number")
        .groupBy(*PLAYER_SEASON_KEY, "mean")
        .agg(
            F.count("*").alias("num_scores"),
            F.expr(f"sum(above - effect) / (count(*) + {penalty}) AS effect"),
        )
    )
    rating_exprs = "num_scores", "mean + effect AS adjusted_ex"
    return player_effects.selectExpr(
        "tournament_year", "'player' AS kind", "player_id AS entity_id", *rating_exprs
    ).union(
        chart_effects.selectExpr(
            "tournament_year", "'chart'", "chart_id", *rating_exprs
        )
    )


def _index_charts(best_scores: DataFrame) -> pa.Table:
    """Collect the played charts, each with its index (``number``), ``num_scores`` and season ``mean``."""
    totals = best_scores.groupBy(SEASON_CHART_KEY).agg(
        F.count("*").alias("num_scores"),
        F.sum(to_hundredths(F.col("ex"))).alias("ex_total"),
    )
    charts = (
        totals.limit(MAX_CHARTS + 1)
        .toArrow()
        .sort_by([(name, "ascending") for name in SEASON_CHART_KEY])
    )
    if len(charts) > MAX_CHARTS:
        raise ValueError(
            f"more than {MAX_CHARTS:,} charts have scores; check their ids against the catalogue"
        )
    season_totals = (
        charts.to_pandas()
        .groupby("tournament_year")[["ex_total", "num_scores"]]
        .transform("sum")
    )
    mean = pa.array(
        season_totals["ex_total"] / (100 * season_totals["num_scores"]), pa.float64()
    )
    return charts.append_column("mean", mean).append_column(
        "number", pa.array(np.arange(len(charts), dtype=np.int32))
    )


def _sum_residuals_by_chart(
    player_scores: DataFrame,
    penalty: float,
    n_charts: int,
    chart_values: np.ndarray | None = None,
) -> np.ndarray:
    """Subtract each player's optimal effect from their values and sum the residuals per chart.

    The values come from ``chart_values`` if given, and otherwise are the players' mean-centred scores.
    """

    def sum_partition(batches):
        sums = np.zeros(n_charts)
        for batch in batches:
            chart_idx = batch["numbers"].flatten().to_numpy()
            counts = batch["numbers"].value_lengths().to_numpy()
            values = (
                batch["above"].flatten().to_numpy()
                if chart_values is None
                else chart_values[chart_idx]
            )
            player_idx = np.repeat(np.arange(len(counts)), counts)
            sums += np.bincount(
                chart_idx,
                values
                - (np.bincount(player_idx, values) / (counts + penalty))[player_idx],
                n_charts,
            )
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"number": nonzero_idx, "total": sums[nonzero_idx]})

    input_df = (
        player_scores.select("numbers", "above")
        if chart_values is None
        else player_scores.select("numbers")
    )
    totals = (
        input_df.mapInArrow(sum_partition, "number BIGINT, total DOUBLE")
        .groupBy("number")
        .sum("total")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_charts).astype(
        float
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    season_idx: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, preconditioned by ``diagonal``. Seasons are independent, so each has its own step size."""

    def dot_by_season(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bincount(season_idx, left * right)[season_idx]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )

    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    rho, steps = dot_by_season(residual, direction), 0
    while np.abs(residual / diagonal).max(initial=0) > _TOLERANCE:
        if (steps := steps + 1) > max_steps:
            raise RuntimeError(f"the ratings have not settled after {max_steps} steps")
        product = matvec(direction)
        step_size = safe_divide(rho, dot_by_season(direction, product))
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, prev_rho = dot_by_season(residual, residual / diagonal), rho
        direction = residual / diagonal + safe_divide(rho, prev_rho) * direction
    return solution
