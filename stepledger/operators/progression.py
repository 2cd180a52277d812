"""Daily progression of song points over a season.

A running sum is not enough: an improvement replaces a chart's previous value and may evict another
chart from the top N. However, a chart's best never decreases, so an evicted chart can only re-enter
through a new improvement. The top-N list is therefore the only state needed, and a single fold over
a player's days produces the list for every day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.arrays import top_n_elements, remove_one, total
from stepledger.operators.metrics import max_in_season, filter_seasons
from stepledger.operators.ordering import top_n_per_group
from stepledger.rules import (
    BASE_SEASON,
    MAX_COUNTING_CHARTS,
    MILESTONES,
    COMPARISON_SEASON,
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
)


def compute_daily_best(scores: DataFrame) -> DataFrame:
    """Return each player's highest points per chart and day, excluding attempts without a date."""
    dated_scores = scores.filter("score_date IS NOT NULL")
    return dated_scores.groupBy(*PLAYER_CHART_KEY, "score_date").agg(
        F.max("points").alias("points")
    )


def compute_running_top_n(
    daily_df: DataFrame, value_expr: Column, limit: int, **daily_aggs: Column
) -> DataFrame:
    """Return ``top`` for each ``date_played``: the ``limit`` highest per-chart bests of ``value_expr`` to date.

    ``daily_df`` has one row per chart and day, so the rows shuffled per player are bounded by the
    number of charts times the number of days. The folded array holds at most ``limit`` changes per day.
    ``daily_aggs`` adds columns aggregated over those changes, in which ``gained`` is a new best or null.
    """
    prior_days_window = (
        Window.partitionBy(PLAYER_CHART_KEY)
        .orderBy("score_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = (
        daily_df.repartition(*PLAYER_SEASON_KEY)
        .withColumns(
            {"mark": value_expr, "old": F.max(value_expr).over(prior_days_window)}
        )
        .selectExpr(
            "*",
            "IF(old IS NULL OR mark > old, mark, NULL) AS gained",
            "IF(mark > old, old, NULL) AS beaten",
        )
    )
    agg_exprs = {
        "gained": F.collect_list("gained"),
        "beaten": F.collect_list("beaten"),
        **daily_aggs,
    }
    season_changes = (
        top_n_per_group(
            changes, [*PLAYER_SEASON_KEY, "score_date"], [F.desc("gained")], limit
        )
        .groupBy(*PLAYER_SEASON_KEY, "score_date")
        .agg(*[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()])
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("score_date", *agg_exprs))).alias(
                "days"
            )
        )
    )

    def append_daily_top_n(acc: Column, day: Column) -> Column:
        previous_top = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.array())
        retained = F.aggregate(day["beaten"], previous_top, remove_one)
        return F.concat(
            acc, F.array(top_n_elements(F.concat(retained, day["gained"]), limit))
        )

    initial_acc = F.array().cast(
        f"array<array<{changes.schema['mark'].dataType.simpleString()}>>"
    )
    top_lists = F.aggregate("days", initial_acc, append_daily_top_n).alias("top")
    return season_changes.select(
        *PLAYER_SEASON_KEY, F.inline(F.arrays_zip("days", top_lists))
    ).selectExpr(
        *PLAYER_SEASON_KEY,
        "days.score_date AS date_played",
        "top",
        *[f"days.{name}" for name in daily_aggs],
    )


def compute_song_points_progression(
    scores: DataFrame, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Return ``running_sp`` at the end of each day played, including days without an improvement."""
    daily_top_n = compute_running_top_n(
        compute_daily_best(scores), F.col("points"), limit
    )
    return daily_top_n.select(
        *PLAYER_SEASON_KEY, "date_played", total(F.col("top")).alias("running_sp")
    )


def with_normalised_timeline(progression: DataFrame) -> DataFrame:
    """Add the day offset from the player's first day of the season, and its fraction of their active span.

    This lets seasons be plotted on a common axis. ``season_fraction`` is null for a single-day season.
    """
    season_window = Window.partitionBy(PLAYER_SEASON_KEY)
    first_day = F.min("date_played").over(season_window)
    day_offset = F.datediff("date_played", first_day)
    span_days = F.datediff(F.max("date_played").over(season_window), first_day)
    return progression.withColumns(
        {
            "day_offset": day_offset,
            "season_fraction": F.try_divide(day_offset, span_days),
        }
    )


def compute_pace_gap(
    scores: DataFrame,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Return each player's song points lead over their base season at the same day offset.

    There is one row per offset played in either season. Song points are forward-filled over inactive
    days, and players who appear in only one of the seasons are excluded.
    """
    scores_with_points = filter_seasons(scores, base_season, comparison_season).filter(
        "points IS NOT NULL"
    )
    running_window = Window.partitionBy("player_id").orderBy("day_offset")
    base_sp = F.last("base_sp", ignorenulls=True).over(running_window)
    comparison_sp = F.last("other_sp", ignorenulls=True).over(running_window)
    return (
        with_normalised_timeline(
            compute_song_points_progression(scores_with_points, limit)
        )
        .repartition("player_id")
        .groupBy("player_id", "day_offset")
        .agg(
            max_in_season("running_sp", base_season).alias("base_sp"),
            max_in_season("running_sp", comparison_season).alias("other_sp"),
        )
        .select(
            "player_id",
            "day_offset",
            base_sp.alias(f"sp_{base_season}"),
            comparison_sp.alias(f"sp_{comparison_season}"),
            (comparison_sp - base_sp).alias("gap"),
        )
        .filter("gap IS NOT NULL")
    )


def find_milestones(
    progression: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return the date each player first reached each milestone, and the number of play days it took."""
    session_number = F.count("*").over(
        Window.partitionBy(PLAYER_SEASON_KEY).orderBy("date_played")
    )
    return (
        progression.withColumn("session", session_number)
        .withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter("running_sp >= milestone")
        .groupBy(*PLAYER_SEASON_KEY, "milestone")
        .agg(
            F.min("date_played").alias("reached_on"),
            F.min("session").alias("sessions_needed"),
        )
    )


def compute_top_chart_intervals(
    scores: DataFrame, limit: int = MAX_COUNTING_CHARTS
) -> DataFrame:
    """Return each continuous interval a chart spent in a player's top N. ``left_on`` is null for open intervals."""
    daily_best = compute_daily_best(
        scores.filter("chart_id IS NOT NULL AND points IS NOT NULL")
    )
    # Invert the id's bits so that the lower id wins a tie in a descending sort.
    sort_key = F.struct("points", F.bitwise_not("chart_id").alias("inverted_id"))
    previous_ids = F.lag("listed").over(
        Window.partitionBy(PLAYER_SEASON_KEY).orderBy("date_played")
    )
    changed_ids = F.concat(
        F.array_except("listed", "before"), F.array_except("before", "listed")
    )
    transitions = (
        compute_running_top_n(daily_best, sort_key, limit)
        .select(
            *PLAYER_SEASON_KEY, "date_played", F.col("top.inverted_id").alias("listed")
        )
        .withColumn("before", F.coalesce(previous_ids, F.array()))
        .select(
            *PLAYER_SEASON_KEY,
            "date_played",
            F.explode(changed_ids).alias("inverted_id"),
        )
        .withColumn("chart_id", F.bitwise_not("inverted_id"))
    )
    # A chart's transitions alternate between entry and exit, so odd-numbered rows are entries.
    chart_window = Window.partitionBy(PLAYER_CHART_KEY).orderBy("date_played")
    return (
        transitions.select(
            *PLAYER_CHART_KEY,
            F.col("date_played").alias("entered_on"),
            F.lead("date_played").over(chart_window).alias("left_on"),
            (F.row_number().over(chart_window) % 2 == 1).alias("enters"),
        )
        .filter("enters")
        .drop("enters")
    )


def personal_best_history(scores: DataFrame) -> DataFrame:
    """Return each attempt that set or improved a player's best on a chart, with its attempt number and gain.

    Attempts with the same timestamp count as one. A shared account can have an unbounded number of attempts
    on a chart, so attempts are ranked per day first, and only intraday bests reach the per-chart window.
    """
    attempts = (
        scores.filter(
            "score_date IS NOT NULL AND chart_id IS NOT NULL AND points IS NOT NULL"
        )
        .groupBy(*PLAYER_CHART_KEY, "score_date", "date_added")
        .agg(F.max("points").alias("points"))
    )
    day_window = Window.partitionBy(*PLAYER_CHART_KEY, "score_date").orderBy(
        "date_added"
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    intraday_bests = attempts.withColumns(
        {
            "try_of_day": F.row_number().over(day_window),
            "tries_that_day": F.count("*").over(full_day_window),
            "best_that_day": F.max("points").over(day_preceding_window),
        }
    ).filter("best_that_day IS NULL OR points > best_that_day")

    chart_window = Window.partitionBy(PLAYER_CHART_KEY).orderBy("date_added")
    chart_preceding_window = chart_window.rowsBetween(Window.unboundedPreceding, -1)
    attempts_by_end_of_day = F.sum(
        F.expr("IF(try_of_day = 1, tries_that_day, 0)")
    ).over(chart_window)
    attempt_number = (
        attempts_by_end_of_day - F.col("tries_that_day") + F.col("try_of_day")
    )
    return (
        intraday_bests.select(
            *PLAYER_CHART_KEY,
            "date_added",
            attempt_number.cast("int").alias("try_number"),
            "points",
            F.max("points").over(chart_preceding_window).alias("previous_best"),
        )
        .filter("previous_best IS NULL OR points > previous_best")
        .withColumn("gain", F.expr("points - previous_best"))
    )
