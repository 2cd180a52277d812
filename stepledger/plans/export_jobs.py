"""Jobs that build tables and reports from parsed exports.

Each job uses the latest readable export per player and season, excluding scores after the season's end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepledger.operators import accuracy, best_plays, metrics, progression, quality
from stepledger.operators import exports as flatten
from stepledger.operators.cleaning import filter_within_season
from stepledger.operators.joins import broadcast_if_small
from stepledger.operators.summary import build_chart_summary
from stepledger.rules import (
    BASE_SEASON,
    EXPORT_ID_COLUMNS,
    COMPARISON_SEASON,
    PLAYER_SEASON_KEY,
)
from stepledger.sources.store import SeasonTable, store_table, store_tables
from stepledger.sources.workspace import materialize

_INGEST_COUNT_COLUMNS = ["chart_entries", "score_rows", "cut_score_rows", "best_rows"]


def build_flat_tables(exports: DataFrame, seasons: DataFrame) -> dict[str, DataFrame]:
    """Parse the exports once and return the flattened DataFrames, keyed by table name.

    ``ingest_report`` marks each upload as ``loaded``, ``superseded`` or ``unreadable``, and only loaded
    uploads have counts. ``quarantine`` holds the unreadable uploads with their raw text. Best scores keep
    the chart details of their own export entry. The latest exports are selected from their totals, which
    avoids sorting or copying whole documents.
    """
    parsed_exports = materialize(
        exports.withColumn("upload", F.monotonically_increasing_id()), "parsed-exports"
    )
    totals = materialize(
        flatten.get_latest_records(
            flatten.compute_export_totals(parsed_exports, seasons, "upload")
        ),
        "export-totals",
    )
    latest_exports = parsed_exports.join(
        broadcast_if_small(totals.select("upload")), "upload", "left_semi"
    )
    status = (
        F.when(F.col("chart_entries").isNotNull(), "loaded")
        .when(F.col("is_readable"), "superseded")
        .otherwise("unreadable")
    )
    report = (
        parsed_exports.selectExpr(
            *EXPORT_ID_COLUMNS, "upload", "charts.id IS NOT NULL AS is_readable"
        )
        .join(
            broadcast_if_small(totals.select("upload", *_INGEST_COUNT_COLUMNS)),
            "upload",
            "left",
        )
        .select(*EXPORT_ID_COLUMNS, status.alias("status"), *_INGEST_COUNT_COLUMNS)
    )
    return {
        "charts": flatten.extract_chart_rows(latest_exports),
        "scores": filter_within_season(flatten.scores(latest_exports), seasons),
        "best_scores": filter_within_season(
            flatten.best_scores(latest_exports, **best_plays.CHART_DETAIL_COLUMNS),
            seasons,
        ),
        "metrics": totals.select(*EXPORT_ID_COLUMNS, *metrics.HEADLINE_METRICS),
        "quarantine": flatten.filter_corrupt_exports(parsed_exports),
        "ingest_report": report,
    }


def ingest_exports(
    exports: DataFrame, seasons: DataFrame, output_dir: str
) -> DataFrame:
    """Write the tables from ``build_flat_tables`` partitioned by season, and return the per-upload ingest report."""
    return store_tables(build_flat_tables(exports, seasons), output_dir, SeasonTable)[
        "ingest_report"
    ]


def audit_exports(
    exports: DataFrame, seasons: DataFrame, expected_metrics: DataFrame, output_dir: str
) -> DataFrame:
    """Validate each export against its player's reported metrics, and write ``failed_figures`` and ``audit``."""
    totals = flatten.get_latest_records(flatten.compute_export_totals(exports, seasons))
    actual_metrics = materialize(
        totals.select(*PLAYER_SEASON_KEY, *quality.VALIDATED_METRICS), "export-figures"
    )
    metrics_to_check = expected_metrics.filter(
        F.col("metric").isin(quality.VALIDATED_METRICS)
    ).join(actual_metrics, PLAYER_SEASON_KEY, "left_semi")
    check_results = quality.validate_metrics(metrics_to_check, actual_metrics)
    check_counts = check_results.groupBy(PLAYER_SEASON_KEY).agg(
        F.count("*").alias("figures_checked"),
        F.count_if(~F.col("ok")).alias("figures_failed"),
    )
    audit = actual_metrics.join(check_counts, PLAYER_SEASON_KEY, "left").fillna(
        0, ["figures_checked", "figures_failed"]
    )
    tables = {
        "failed_figures": check_results.filter("NOT ok").drop("ok"),
        "audit": audit,
    }
    return store_tables(tables, output_dir)["audit"]


def report_seasons(
    exports: DataFrame,
    seasons: DataFrame,
    output_dir: str,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Write the three best-play tables for two seasons, and the ``metric_comparison`` between the seasons.

    Each play is listed and ranked using the chart details of its own export entry.
    """
    season_exports = metrics.filter_seasons(exports, base_season, comparison_season)
    latest_exports = materialize(
        flatten.get_current_exports(
            season_exports,
            "title",
            "difficulty",
            "meter",
            "points",
            "topScore",
            "scores",
        ),
        "used-exports",
    )
    scores = filter_within_season(
        flatten.scores(latest_exports, **best_plays.CHART_DETAIL_COLUMNS), seasons
    )
    best_scores = filter_within_season(
        flatten.best_scores(latest_exports, **best_plays.CHART_DETAIL_COLUMNS), seasons
    )
    totals = flatten.compute_export_totals(latest_exports, seasons)
    tables = {
        "highest_ex_plays": best_plays.highest_ex_plays(scores),
        "top_ex_per_level": best_plays.top_ex_per_level(best_scores),
        "top_plays": best_plays.top_plays(best_scores),
        "metric_comparison": metrics.compute_season_delta(
            totals, metrics.HEADLINE_METRICS, base_season, comparison_season
        ),
    }
    return store_tables(tables, output_dir)["metric_comparison"]


def report_progression(
    exports: DataFrame, seasons: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``progression``, the time series for the progress plot, with seasons on a common axis."""
    scores = filter_within_season(
        flatten.scores(flatten.get_current_exports(exports, "scores")), seasons
    )
    time_series = progression.with_normalised_timeline(
        progression.compute_song_points_progression(scores)
    )
    return store_table(time_series, output_dir, "progression")


def report_levels(
    exports: DataFrame,
    seasons: DataFrame,
    output_dir: str,
    base_season: str = BASE_SEASON,
    comparison_season: str = COMPARISON_SEASON,
) -> DataFrame:
    """Write ``level_statistics`` for every season, and the ``level_comparison`` between two seasons."""
    latest_exports = flatten.get_current_exports(exports, "meter", "topScore")
    best_scores = filter_within_season(
        flatten.best_scores(latest_exports, level="level"), seasons
    )
    level_stats = store_table(
        accuracy.compute_ex_per_level(best_scores), output_dir, "level_statistics"
    )
    return store_table(
        accuracy.compare_levels(level_stats, base_season, comparison_season),
        output_dir,
        "level_comparison",
    )


def build_summary_table(
    exports: DataFrame, seasons: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``summary`` table, and a ``row_count_check`` that reconciles it with the best scores."""
    flat_tables = build_flat_tables(exports, seasons)
    summary_df = build_chart_summary(
        flat_tables["scores"], flat_tables["charts"].filter("is_first_listing")
    )
    stored_summary = store_table(summary_df, output_dir, "summary", SeasonTable)
    store_table(
        quality.reconcile_summary_counts(stored_summary, flat_tables["best_scores"]),
        output_dir,
        "row_count_check",
    )
    return stored_summary
