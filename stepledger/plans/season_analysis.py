"""End-to-end pipeline that builds seven output tables from a directory of export files."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stepledger.operators.best_plays import top_plays
from stepledger.operators.progression import (
    with_normalised_timeline,
    compute_song_points_progression,
)
from stepledger.operators.summary import build_chart_summary
from stepledger.plans.export_jobs import build_flat_tables
from stepledger.sources.export_files import ExportFolder
from stepledger.sources.store import LoadId, SeasonTable, store_tables
from stepledger.sources.tables import build_seasons_table

_DERIVED_TABLES = ("top_plays", "progression", "summary")
OUTPUT_TABLES = ("charts", "scores", "best_scores", "metrics", *_DERIVED_TABLES)
AUDIT_TABLES = ("quarantine", "ingest_report")


def run_season_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    end_dates: Mapping[str, date | None],
) -> DataFrame:
    """Write ``OUTPUT_TABLES`` and ``AUDIT_TABLES`` under ``output_dir``, and return each output table's row count.

    ``end_dates`` maps each season to its inclusive cutoff date; other seasons have no cutoff.
    Every table records the input files and end dates it was built from. A rerun with the same inputs
    therefore writes only the missing tables, while a run with different inputs rebuilds them all.
    """
    cutoffs = sorted(
        f"{season} ends {end_date}"
        for season, end_date in end_dates.items()
        if end_date
    )
    export_folder = ExportFolder(spark, input_dir)
    load_id = LoadId("; ".join([export_folder.fingerprint(), *cutoffs]))
    tables = {
        name: SeasonTable(spark, f"{output_dir}/{name}")
        for name in OUTPUT_TABLES + AUDIT_TABLES
    }
    committed = {
        name: table.read() for name, table in tables.items() if table.has(load_id)
    }

    def write_missing_tables(results: dict[str, DataFrame]) -> None:
        missing = {name: df for name, df in results.items() if name not in committed}
        committed.update(store_tables(missing, output_dir, SeasonTable, load_id))

    flat_tables = {}
    if not set(tables) <= {*committed, *_DERIVED_TABLES}:
        flat_tables = build_flat_tables(
            export_folder.read(), build_seasons_table(spark, end_dates)
        )
        write_missing_tables(
            {name: flat_tables[name] for name in ("scores", "charts", "best_scores")}
        )
    write_missing_tables(
        {
            "progression": with_normalised_timeline(
                compute_song_points_progression(committed["scores"])
            ),
            "summary": build_chart_summary(
                committed["scores"], committed["charts"].filter("is_first_listing")
            ),
            "top_plays": top_plays(committed["best_scores"]),
            **flat_tables,
        }
    )
    row_counts = [
        committed[name].selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name in OUTPUT_TABLES
    ]
    return reduce(DataFrame.union, row_counts)
