"""The competition's Parquet source tables. Explicit schemas avoid reading file footers for schema inference."""

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ATTEMPT_SCHEMA = (
    "player_id BIGINT, tournament_year STRING, chart_id BIGINT, date_added STRING, "
    "clear_type BIGINT, fantastic_plus BIGINT, ex BIGINT, points BIGINT"
)

SCHEMAS = {
    "seasons": "tournament_year STRING, end_date DATE",
    "chart_catalog": (
        "chart_id BIGINT, tournament_year STRING, points BIGINT, playstyle BIGINT, title STRING, "
        "subtitle STRING, artist STRING, pack STRING, step_artist STRING, "
        "tech_description STRING, difficulty STRING, level BIGINT, min_bpm DOUBLE, "
        "max_bpm DOUBLE, is_no_cmod BOOLEAN"
    ),
    "submissions": f"{_ATTEMPT_SCHEMA}, received_at TIMESTAMP_NTZ",
    "top_scores": _ATTEMPT_SCHEMA,
    "exports": (
        "export_id BIGINT, player_id BIGINT, tournament_year STRING, "
        "exported_at TIMESTAMP_NTZ, body STRING"
    ),
    "stated_figures": "player_id BIGINT, tournament_year STRING, metric STRING, expected DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def build_seasons_table(
    spark: SparkSession, end_dates: Mapping[str, date | None]
) -> DataFrame:
    """Build a ``seasons`` table from each season's inclusive end date.

    A DataFrame created from Arrow has a known size, so Spark can tell that it is safe to broadcast.
    """
    columns = {
        "tournament_year": pa.array([str(season) for season in end_dates], pa.string()),
        "end_date": pa.array(list(end_dates.values()), pa.date32()),
    }
    return spark.createDataFrame(pa.table(columns))
