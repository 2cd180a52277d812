"""Jobs that build per-player reports and write them sorted in display order."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepledger.operators import accuracy, best_plays, progression, quality
from stepledger.operators.catalog import with_chart_attributes
from stepledger.operators.ordering import get_display_order, top_n_per_group
from stepledger.operators.summary import is_selected_level
from stepledger.plans.export_jobs import build_flat_tables
from stepledger.rules import (
    AS_OF_DATE,
    MAX_COUNTING_CHARTS,
    HARDEST_LEVELS,
    PLAYER_CHART_KEY,
    PLAYER_SEASON_KEY,
)
from stepledger.sources.export_files import read_export_files
from stepledger.sources.store import store_tables
from stepledger.sources.workspace import materialize


def report_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: DataFrame,
    reported_metrics: DataFrame,
    day: date = AS_OF_DATE,
    levels: Mapping[str, Sequence[int]] = HARDEST_LEVELS,
) -> DataFrame:
    """Run ``report_players`` on a directory of export files."""
    return report_players(
        read_export_files(spark, input_dir),
        output_dir,
        seasons,
        reported_metrics,
        day,
        levels,
    )


def report_players(
    exports: DataFrame,
    output_dir: str,
    seasons: DataFrame,
    reported_metrics: DataFrame,
    day: date = AS_OF_DATE,
    levels: Mapping[str, Sequence[int]] = HARDEST_LEVELS,
) -> DataFrame:
    """Write the report tables for the latest valid exports, and return the ``sections`` table.

    The sections list the counting charts as of ``day`` and the charts at each season's ``levels``. Also writes
    ``top_plays``, ``progression``, ``level_statistics``, ``stated_figures`` (reported vs. computed metrics) and
    ``set_aside`` (corrupt exports). In each report table, a player's rows are sorted and stored in a single file.
    """
    flat_tables = build_flat_tables(exports, seasons)
    metrics_to_validate = reported_metrics.join(
        flat_tables["metrics"], PLAYER_SEASON_KEY, "left_semi"
    )
    metrics_to_validate = metrics_to_validate.filter(
        F.col("metric").isin(quality.VALIDATED_METRICS)
    )
    tables = {
        "sections": _build_report_sections(
            flat_tables["scores"],
            flat_tables["charts"].filter("is_first_listing"),
            day,
            levels,
        ),
        "top_plays": best_plays.top_plays(flat_tables["best_scores"]),
        "progression": progression.with_normalised_timeline(
            progression.compute_song_points_progression(flat_tables["scores"])
        ),
        "level_statistics": accuracy.compute_ex_per_level(flat_tables["best_scores"]),
        "stated_figures": quality.validate_metrics(
            metrics_to_validate, flat_tables["metrics"]
        ),
    }
    sorted_tables = {
        name: df.repartition("player_id").sortWithinPartitions(get_display_order(df))
        for name, df in tables.items()
    }
    return store_tables(
        {**sorted_tables, "set_aside": flat_tables["quarantine"]}, output_dir
    )["sections"]


def _build_report_sections(
    scores: DataFrame, charts: DataFrame, day: date, levels: Mapping[str, Sequence[int]]
) -> DataFrame:
    within_cutoff = F.col("score_date") <= F.lit(day)

    def max_scores_where(condition):
        return F.struct(
            *[
                F.max(F.when(condition, F.col(name))).alias(f"max_{name}")
                for name in ("points", "ex")
            ]
        )

    played_charts = scores.groupBy(PLAYER_CHART_KEY).agg(
        F.when(F.bool_or(within_cutoff), max_scores_where(within_cutoff)).alias(
            "by_then"
        ),
        max_scores_where(F.lit(True)).alias("overall"),
    )
    # Materialize the shared input so that the two section types don't each flatten, aggregate and join the exports.
    played_charts = materialize(
        with_chart_attributes(played_charts, charts, "title", "level"), "played-charts"
    )
    base_columns = [*PLAYER_CHART_KEY, "title", "level"]
    snapshot = played_charts.filter("by_then IS NOT NULL").selectExpr(
        *base_columns, "by_then.*", f"'top_{MAX_COUNTING_CHARTS}' AS section"
    )
    level_sections = played_charts.filter(is_selected_level(levels)).select(
        *base_columns, "overall.*", F.expr("'level_' || level AS section")
    )
    ex_asc_window = Window.partitionBy(*PLAYER_SEASON_KEY, "level").orderBy(
        "max_ex", "chart_id"
    )
    return (
        top_n_per_group(
            snapshot,
            PLAYER_SEASON_KEY,
            [F.desc("max_points"), "chart_id"],
            MAX_COUNTING_CHARTS,
        )
        .unionByName(
            level_sections.withColumn("rank", F.row_number().over(ex_asc_window))
        )
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "section",
            "rank AS place",
            "chart_id",
            "title",
            "level",
            "max_points",
            "max_ex",
        )
    )
