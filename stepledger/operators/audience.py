"""Exact aggregate statistics across all players, for tournament organisers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.numbers import to_hundredths
from stepledger.operators.catalog import select_chart_attributes, with_chart_attributes
from stepledger.operators.metrics import session_count
from stepledger.rules import PLAYER_CHART_KEY, SEASON_CHART_KEY


def chart_statistics(scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute submission and player counts, and median and max best accuracy, per catalog chart.

    The exact median is computed from a histogram of accuracies, which stays small even for the
    most popular chart.
    """
    histogram = (
        scores.groupBy(PLAYER_CHART_KEY)
        .agg(F.count("*").alias("attempts"), F.max("ex").alias("ex"))
        .groupBy(*SEASON_CHART_KEY, "ex")
        .agg(F.sum("attempts").alias("attempts"), F.count("*").alias("players"))
        .withColumn("rated", F.expr("IF(ex IS NULL, 0, players)"))
    )
    ex_asc_window = Window.partitionBy(SEASON_CHART_KEY).orderBy("ex")
    chart_window = ex_asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("rated").over(ex_asc_window)
    is_median_bucket = (F.sum("rated").over(chart_window) / 2).between(
        cumulative_count - F.col("rated"), cumulative_count
    )
    chart_stats = (
        histogram.withColumn("middle_ex", F.when(is_median_bucket, F.col("ex")))
        .groupBy(SEASON_CHART_KEY)
        .agg(
            F.sum("attempts").alias("num_submissions"),
            F.sum("players").alias("players"),
            F.avg("middle_ex").alias("median_best_ex"),
            F.max("ex").alias("max_ex"),
        )
    )
    catalog = select_chart_attributes(charts, "title", "level")
    return catalog.join(chart_stats, SEASON_CHART_KEY, "left").fillna(
        0, ["num_submissions", "players"]
    )


def build_activity_cube(scores: DataFrame, charts: DataFrame) -> DataFrame:
    """Build a cube of activity and accuracy by season, level and difficulty, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (season = 4, level = 2, difficulty = 1), which
    distinguishes a subtotal from a null value. Attempts are pre-aggregated per player, so the
    cube's eightfold row expansion applies to the aggregates rather than the raw attempts.
    """
    dimensions = ["tournament_year", "level", "difficulty"]
    return (
        with_chart_attributes(scores, charts, "level", "difficulty")
        .groupBy("player_id", *dimensions)
        .agg(
            F.count("*").alias("attempts"),
            F.count("ex").alias("ex_count"),
            F.sum(to_hundredths(F.col("ex"))).alias("ex_total"),
            F.sum("fantastic_plus").alias("steps"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("attempts").alias("num_submissions"),
            F.count_distinct("player_id").alias("players"),
            F.try_divide(F.sum("ex_total"), F.sum("ex_count") * 100).alias("avg_ex"),
            F.sum("steps").alias("fa_plus_steps"),
        )
    )


def season_retention(scores: DataFrame) -> DataFrame:
    """Compute retention and mean session count per season, with players cohorted by first season."""
    first_season = F.min("tournament_year").over(Window.partitionBy("player_id"))
    # The whole cohort is active in its first season, so the maximum count is the cohort size.
    cohort_players = F.max("active_players").over(Window.partitionBy("first_season"))
    return (
        session_count(scores)
        .withColumn("first_season", first_season)
        .groupBy("first_season", "tournament_year")
        .agg(
            F.count("*").alias("active_players"),
            F.avg("session_count").alias("avg_sessions"),
        )
        .select(
            "first_season",
            "tournament_year",
            cohort_players.alias("cohort_players"),
            "active_players",
            (F.col("active_players") / cohort_players).alias("retention"),
            "avg_sessions",
        )
    )
