"""Player rankings that avoid sorting an entire season or chart in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepledger.operators.joins import broadcast_if_small, salt_column
from stepledger.operators.metrics import compute_point_totals
from stepledger.operators.ordering import top_n_per_group, with_rank
from stepledger.operators.progression import compute_song_points_progression
from stepledger.rules import (
    LEADERBOARD_SIZE,
    MAX_COUNTING_CHARTS,
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
    SEASON_CHART_KEY,
)
from stepledger.sources.workspace import materialize


def season_leaderboard(
    best_scores: DataFrame, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Rank players by song points and compute the rank change since the previous season.

    Ties share a rank. ``previous_rank`` is null for players who did not play the previous season.
    """
    totals = materialize(
        compute_point_totals(best_scores.filter("points IS NOT NULL"), limit),
        "season-totals",
    )
    season_numbers = totals.agg(
        F.sort_array(F.collect_set("tournament_year")).alias("labels")
    ).select(F.posexplode("labels").alias("season_number", "tournament_year"))
    previous_season_window = (
        Window.partitionBy("player_id").orderBy("season_number").rangeBetween(-1, -1)
    )
    return (
        with_rank(totals, ["tournament_year"], "song_points")
        .join(broadcast_if_small(season_numbers), "tournament_year")
        .select(
            *PLAYER_SEASON_KEY,
            "song_points",
            "total_points",
            "rank",
            F.max("rank").over(previous_season_window).alias("previous_rank"),
        )
        .withColumn("places_gained", F.expr("previous_rank - rank"))
    )


def build_leaderboard_history(
    scores: DataFrame, top_n: int = LEADERBOARD_SIZE, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Return the top players at the end of each day with at least one play. Ties are kept.

    A player's song points are forward-filled until their next play date. Filling every player for
    every day would multiply the row count, so totals are kept only while they meet the daily cutoff
    from ``_compute_leaderboard_cutoffs``.
    """
    date_desc_window = Window.partitionBy(PLAYER_SEASON_KEY).orderBy(
        F.desc("date_played")
    )
    standings = materialize(
        compute_song_points_progression(
            scores.filter("points IS NOT NULL"), limit
        ).withColumns(
            {
                "next_played": F.lag("date_played").over(date_desc_window),
                "lowest_ahead": F.min("running_sp").over(date_desc_window),
            }
        ),
        "standings",
    )
    daily_cutoffs = materialize(
        _compute_leaderboard_cutoffs(standings, top_n), "board-days"
    )
    interval_starts = daily_cutoffs.selectExpr(
        "tournament_year",
        "board_date AS date_played",
        "day_number AS first_day",
        "last_day",
        "bar",
    )
    interval_ends = daily_cutoffs.selectExpr(
        "tournament_year", "board_date AS next_played", "day_number AS next_day"
    )
    meets_cutoff = "bar IS NULL OR running_sp >= bar"
    candidates = (
        standings.join(
            broadcast_if_small(interval_starts), ["tournament_year", "date_played"]
        )
        .filter(meets_cutoff)
        .join(
            broadcast_if_small(interval_ends),
            ["tournament_year", "next_played"],
            "left",
        )
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "running_sp",
            "explode(sequence(first_day, coalesce(next_day - 1, last_day))) AS day_number",
        )
        .join(broadcast_if_small(daily_cutoffs), ["tournament_year", "day_number"])
        .filter(meets_cutoff)
        .select("tournament_year", "board_date", "player_id", "running_sp")
    )
    group_keys = ["tournament_year", "board_date"]
    return top_n_per_group(
        candidates, group_keys, [F.desc("running_sp")], top_n, keep_ties=True
    )


def chart_standings(best_scores: DataFrame) -> DataFrame:
    """Compute each best score's chart rank, fraction of players beaten and gap to the leader.

    The window runs over a chart's distinct accuracy values (at most about ten thousand) and their
    salts, so its size is bounded regardless of the player count.
    """
    ex_desc_window = Window.partitionBy(SEASON_CHART_KEY).orderBy(F.desc("ex"))
    chart_window = ex_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    player_count = F.sum("tied").over(chart_window)
    at_or_above_count = F.sum("tied").over(ex_desc_window)
    tied_count = F.sum("tied").over(ex_desc_window.rangeBetween(0, 0))
    salted_scores = best_scores.select(
        *PLAYER_CHART_KEY, "ex", salt_column("player_id")
    )
    ex_ranks = (
        salted_scores.groupBy(*SEASON_CHART_KEY, "ex", "_salt")
        .agg(F.count("*").alias("tied"))
        .select(
            *SEASON_CHART_KEY,
            "ex",
            "_salt",
            player_count.alias("players"),
            (at_or_above_count - tied_count + 1).alias("rank"),
            ((player_count - at_or_above_count) / player_count).alias("share_beaten"),
            (F.max("ex").over(ex_desc_window) - F.col("ex")).alias("ex_behind_leader"),
        )
    )
    return salted_scores.join(ex_ranks, [*SEASON_CHART_KEY, "ex", "_salt"]).select(
        *PLAYER_CHART_KEY, "ex", "players", "rank", "share_beaten", "ex_behind_leader"
    )


def get_chart_leaders(scores: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the most accurate players on each chart, breaking ties by earliest submission."""
    valid_scores = scores.filter("chart_id IS NOT NULL AND ex IS NOT NULL")
    order_by = [F.desc("ex"), "date_added", "player_id"]
    personal_bests = top_n_per_group(valid_scores, PLAYER_CHART_KEY, order_by, 1)
    return top_n_per_group(
        personal_bests, SEASON_CHART_KEY, order_by, top_n
    ).selectExpr(*SEASON_CHART_KEY, "rank AS place", "player_id", "ex", "date_added")


def _compute_leaderboard_cutoffs(standings: DataFrame, top_n: int) -> DataFrame:
    """Number each season's play dates and compute ``bar``, a lower bound on each day's leading totals.

    If ``top_n`` players active on one day never drop below a given total again, no lower total can
    make the leaderboard on that day or later. ``bar`` is null until the first such day.
    """
    group_keys = ["tournament_year", "date_played"]
    cumulative_window = Window.partitionBy("tournament_year").orderBy("date_played")
    season_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_n_per_group(standings, group_keys, [F.desc("lowest_ahead")], top_n)
        .groupBy(group_keys)
        .agg(F.when(F.count("*") == top_n, F.min("lowest_ahead")).alias("held"))
        .select(
            "tournament_year",
            F.col("date_played").alias("board_date"),
            F.row_number().over(cumulative_window).alias("day_number"),
            F.count("*").over(season_window).cast("int").alias("last_day"),
            F.max("held").over(cumulative_window).alias("bar"),
        )
    )
