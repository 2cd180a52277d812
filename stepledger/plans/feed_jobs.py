"""Batch jobs that validate the score feed, partition it by season, compact it and aggregate it for a dashboard."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.operators.audience import build_activity_cube
from stepledger.operators.cleaning import SCORE_COLUMNS
from stepledger.operators.quality import with_rejection_reason
from stepledger.operators.summary import build_chart_summary
from stepledger.sources.store import LoadId, SeasonTable, VerdictTable, store_table
from stepledger.sources.workspace import materialize


def validate_submissions(
    submissions: DataFrame, charts: DataFrame, output_dir: str
) -> DataFrame:
    """Split the raw feed into clean and quarantined rows, and return the quarantined rows.

    They are stored as the ``verdict=clean`` and ``verdict=quarantine`` partitions of the ``validated`` table,
    so both are written in a single pass and committed atomically.
    """
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    validated = with_rejection_reason(submissions, charts).withColumn(
        "verdict", verdict
    )
    return (
        store_table(validated, output_dir, "validated", VerdictTable)
        .filter("verdict = 'quarantine'")
        .drop("verdict")
    )


def store_season_tables(
    scores: DataFrame,
    charts: DataFrame,
    output_dir: str,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``scores`` and their ``summary`` partitioned by season, and return the stored tables' control totals.

    If ``seasons`` is given, only those partitions are overwritten; the files of other seasons are left untouched.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = SeasonTable(df.sparkSession, f"{output_dir}/{name}")
        return (
            table.replace(df) if seasons is None else table.replace_seasons(df, seasons)
        )

    stored_scores = write_table("scores", scores.select(SCORE_COLUMNS))
    return compute_control_totals(
        stored_scores,
        write_table("summary", build_chart_summary(stored_scores, charts)),
    )


def compute_control_totals(scores: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute per-season control totals for verifying that the stored tables are complete."""
    summary_counts = summary.groupBy("tournament_year").agg(
        F.count("*").alias("summary_rows")
    )
    return (
        scores.groupBy("tournament_year")
        .agg(
            F.count("*").alias("score_rows"),
            F.count_distinct("player_id").alias("players"),
            F.sum("points").alias("points_sum"),
            F.min("score_date").alias("first_day"),
            F.max("score_date").alias("last_day"),
        )
        .join(summary_counts, "tournament_year", "left")
        .fillna(0, ["summary_rows"])
        .select(
            "tournament_year",
            "score_rows",
            "summary_rows",
            "players",
            "points_sum",
            "first_day",
            "last_day",
        )
    )


def append_by_month(submissions: DataFrame, table: SeasonTable) -> None:
    """Append ``submissions`` as one load per calendar month of ``received_at``, skipping already committed loads."""
    month_col = F.year("received_at") * 12 + F.month("received_at")
    for month_index in sorted(submissions.agg(F.collect_set(month_col)).first()[0]) or [
        0
    ]:
        table.append(
            submissions.filter(month_col == month_index), LoadId("month", month_index)
        )


def compact_scores(table: SeasonTable) -> DataFrame:
    """Compact each season's small files, and return row and file counts before and after, with a control total.

    The compacted table is a single plain Parquet directory. After the commit, superseded directories written by
    this ``table`` instance are deleted; those from earlier runs remain in its ``unused_folders``.
    """

    def compute_table_stats(suffix: str, *extra_aggs: Column) -> DataFrame:
        folder_dfs = [
            table.spark.read.schema(schema).parquet(folder)
            for folder in table.folders()
        ]
        projected_dfs = [
            df.select("tournament_year", "points", "_metadata.file_path")
            for df in folder_dfs
        ]
        by_season = (
            reduce(DataFrame.unionByName, projected_dfs)
            .fillna("", ["tournament_year"])
            .groupBy("tournament_year")
        )
        file_count = F.count_distinct("file_path").alias(f"files_{suffix}")
        return by_season.agg(
            F.count("*").alias(f"rows_{suffix}"), file_count, *extra_aggs
        )

    schema = table.read().schema
    stats_before = materialize(compute_table_stats("before"), "untidy-census")
    table.compact()
    table.remove_own_unused()
    return stats_before.join(
        compute_table_stats("after", F.sum("points").alias("points_sum")),
        "tournament_year",
        "full",
    ).select(
        "tournament_year",
        "rows_before",
        "rows_after",
        "points_sum",
        "files_before",
        "files_after",
    )


def publish_dashboard(
    scores: DataFrame, charts: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``dashboard`` table with the activity cube."""
    return store_table(build_activity_cube(scores, charts), output_dir, "dashboard")
