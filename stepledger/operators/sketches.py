"""Single-pass estimates that shuffle sketches and partial aggregates instead of raw attempts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.ordering import top_n_per_group


def estimate_active_players(scores: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct players per day, over the trailing seven days, and for the season to date.

    Builds one Theta sketch per day and unions them for the longer periods. A sketch keeps the
    ``2 ** precision_bits`` lowest hashes: by default it is exact up to 8,192 players, and has a
    standard error of 1.1% above that. Unlike Spark's HyperLogLog sketch, it gives the same estimate
    regardless of row order and partitioning.
    """
    date_window = Window.partitionBy("tournament_year").orderBy(
        F.unix_date("score_date")
    )
    sketch_union = F.theta_union_agg("sketch", precision_bits)
    return (
        scores.filter("score_date IS NOT NULL")
        .groupBy("tournament_year", "score_date")
        .agg(
            F.count("*").alias("num_submissions"),
            F.theta_sketch_agg("player_id", precision_bits).alias("sketch"),
        )
        .withColumns(
            {
                "day_players": F.theta_sketch_estimate("sketch"),
                "week_players": F.theta_sketch_estimate(
                    sketch_union.over(date_window.rangeBetween(-6, 0))
                ),
                "season_players": F.theta_sketch_estimate(
                    sketch_union.over(date_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_ex_quantiles(
    scores: DataFrame,
    charts: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate accuracy percentiles per season and level, with a relative rank error of at most ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("ex", fractions, math.ceil(1 / rank_error))
    return (
        with_chart_attributes(scores.filter("ex IS NOT NULL"), charts, "level")
        .groupBy("tournament_year", "level")
        .agg(
            F.count("*").alias("num_submissions"),
            *[
                estimates[i].alias(f"p{percentile}_ex")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_submitters(
    submissions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the players who account for at least ``min_share`` of a season's submissions.

    Map-side aggregation makes exact counts cheaper than a sketch here. At most ``1 / min_share`` players
    can qualify, so the per-season window only processes that many rows plus the season total.
    """
    player_keys = ["tournament_year", "player_id"]
    season_keys = ["tournament_year"]
    counts = submissions.groupingSets([player_keys, season_keys], *player_keys).agg(
        F.count("*").alias("estimated_rows")
    )
    season_rows = F.max("estimated_rows").over(Window.partitionBy(season_keys))
    return (
        top_n_per_group(
            counts,
            season_keys,
            [F.desc("estimated_rows")],
            math.ceil(1 / min_share) + 1,
        )
        .select(*player_keys, season_rows.alias("season_rows"), "estimated_rows")
        .filter(
            F.col("player_id").isNotNull()
            & (F.col("estimated_rows") / F.col("season_rows") >= min_share)
        )
    )
