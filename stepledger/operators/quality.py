"""Data quality checks that reconcile the score feed, the site's best scores and player-reported metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once
from stepledger.functions.dates import play_date
from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.metrics import compute_point_totals
from stepledger.operators.snapshots import compute_best_points_as_of, get_top_charts
from stepledger.rules import (
    MAX_COUNTING_CHARTS,
    PERFECT_EX,
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
)

VALIDATED_METRICS = ["max_ex", "total_points", "song_points", "session_count"]


def with_rejection_reason(submissions: DataFrame, charts: DataFrame) -> DataFrame:
    """Add ``reason`` to raw submissions: the first check a row fails, or null if it passes."""
    ex, points = F.col("ex"), F.col("points")
    reason = (
        F.when(play_date(F.col("date_added")).isNull(), "bad_date")
        .when(F.col("listed_id").isNull(), "unknown_chart")
        .when(ex.isNull() | ~ex.between(0, PERFECT_EX), "bad_ex")
        .when(
            points.isNull() | (points < 0) | (points > F.col("max_points")),
            "bad_points",
        )
    )
    return with_chart_attributes(
        submissions, charts, listed_id="chart_id", max_points="points"
    ).select(*submissions.columns, evaluate_once(reason).alias("reason"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``. Keys containing a null are ignored."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1")


def count_reconciliation(scores: DataFrame, best_scores: DataFrame) -> DataFrame:
    """Check that each player has as many best scores as summary rows, across all seasons.

    The counts differ when a best score is missing, or when a chart was improved after its season ended.
    """
    played_charts = scores.select(PLAYER_CHART_KEY).distinct()
    return reconcile_summary_counts(played_charts, best_scores)


def reconcile_summary_counts(summary: DataFrame, best_scores: DataFrame) -> DataFrame:
    """Run the ``count_reconciliation`` check against an existing summary table."""
    combined_df = summary.selectExpr("player_id", "false AS is_best").unionByName(
        best_scores.selectExpr("player_id", "true AS is_best")
    )
    return (
        combined_df.groupBy("player_id")
        .agg(
            F.count_if("is_best").alias("best_rows"),
            F.count_if(~F.col("is_best")).alias("summary_rows"),
        )
        .withColumn("ok", F.expr("best_rows = summary_rows"))
    )


def find_top_score_mismatches(scores: DataFrame, best_scores: DataFrame) -> DataFrame:
    """Return the charts where the site's best score differs from the player's best attempt, with the mismatch type."""
    attempts = scores.filter("chart_id IS NOT NULL").selectExpr(
        *PLAYER_CHART_KEY, "points AS derived_points", "false AS is_best"
    )
    supplied_bests = best_scores.selectExpr(
        *PLAYER_CHART_KEY, "points AS supplied_points", "true AS is_best"
    )
    supplied_points = F.max("supplied_points")
    derived_points = F.max("derived_points")
    mismatch_type = (
        F.when(~F.bool_or("is_best"), "no_best_score")
        .when(F.bool_and("is_best"), "no_submission")
        .when(~supplied_points.eqNullSafe(derived_points), "points_differ")
    )
    return (
        attempts.unionByName(supplied_bests, allowMissingColumns=True)
        .groupBy(PLAYER_CHART_KEY)
        .agg(
            supplied_points.alias("supplied_points"),
            derived_points.alias("derived_points"),
            mismatch_type.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def validate_metrics(
    expected_metrics: DataFrame, actual_metrics: DataFrame
) -> DataFrame:
    """Add ``actual`` and ``ok`` to each expected metric, using null-safe equality.

    ``actual_metrics`` has a column for each of ``VALIDATED_METRICS``, with at most one value per player
    and season. An expected value for any other metric or season gets a null ``actual``.
    """
    unpivoted_df = actual_metrics.unpivot(
        PLAYER_SEASON_KEY, VALIDATED_METRICS, "metric", "actual"
    ).filter("actual IS NOT NULL")
    return expected_metrics.join(
        unpivoted_df, [*PLAYER_SEASON_KEY, "metric"], "left"
    ).withColumn("ok", F.expr("expected <=> actual"))


def expected_totals(
    expected_metrics: DataFrame, scores: DataFrame, best_scores: DataFrame
) -> DataFrame:
    """Run ``validate_metrics`` against the score feed. A season without attempts has a null session count."""
    activity = (
        scores.groupBy(*PLAYER_SEASON_KEY, "score_date")
        .agg(F.max("ex").alias("ex"))
        .groupBy(PLAYER_SEASON_KEY)
        .agg(F.max("ex").alias("max_ex"), F.count("*").alias("session_count"))
    )
    return validate_metrics(
        expected_metrics,
        activity.unionByName(
            compute_point_totals(best_scores), allowMissingColumns=True
        ),
    )


def reconcile_song_points(
    scores: DataFrame,
    listings: DataFrame,
    as_of_date: date,
    limit: int = MAX_COUNTING_CHARTS,
) -> DataFrame:
    """Check that the top charts on ``as_of_date`` still sum to the song points after the title lookup.

    ``listings`` has one row per entry in each player's export. A chart listed twice fans out in the
    title join, taking two slots and pushing the last chart out of the top N.
    """
    listing_counts = listings.groupBy(PLAYER_CHART_KEY).agg(
        F.count("*").alias("copies")
    )
    rank_window = Window.partitionBy(PLAYER_SEASON_KEY).orderBy(
        F.desc("points"), "chart_id"
    )
    remaining_slots = limit - (F.sum("copies").over(rank_window) - F.col("copies"))
    return (
        get_top_charts(compute_best_points_as_of(scores, as_of_date), limit)
        .join(listing_counts, PLAYER_CHART_KEY, "left")
        .fillna(1, ["copies"])
        .withColumn("places", F.greatest(F.least("copies", remaining_slots), F.lit(0)))
        .groupBy(PLAYER_SEASON_KEY)
        .agg(
            F.sum("points").alias("running_sp"),
            F.sum(F.expr("points * places")).alias("listed_points"),
        )
        .withColumn("ok", F.expr("running_sp <=> listed_points"))
    )
