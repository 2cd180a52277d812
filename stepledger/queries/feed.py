"""Queries that clean, union and store the score feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.functions.dates import play_date
from stepledger.operators.cleaning import (
    ATTEMPT_COLUMNS,
    SCORE_COLUMNS,
    union_with_best_score_flag,
    filter_within_season,
)
from stepledger.plans.feed_jobs import (
    append_by_month,
    store_season_tables,
    compact_scores,
)
from stepledger.queries.inputs import FEED_INPUTS_SQL, CompetitionData
from stepledger.sources.season_folders import (
    read_season_partitions,
    write_season_partitions,
)
from stepledger.sources.store import SeasonTable
from stepledger.sources.workspace import new_scratch_path

SCORE_COLUMNS_SQL = """player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus,
    ex / 100 AS ex, points, score_date"""


def season_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed, excluding plays after their season's end date."""
    return CompetitionData(spark, data_dir).scores.select(SCORE_COLUMNS)


SEASON_CUTOFF_SQL = f"{FEED_INPUTS_SQL} SELECT {SCORE_COLUMNS_SQL} FROM scores"


def stack_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed partitioned by season, and read the partitions back as one table with a season column."""
    attempts = (
        CompetitionData(spark, data_dir).table("submissions").select(ATTEMPT_COLUMNS)
    )
    partition_paths = write_season_partitions(
        attempts, new_scratch_path(spark, "season-folders")
    )
    all_seasons = read_season_partitions(
        spark, partition_paths, attempts.drop("tournament_year").schema
    )
    return all_seasons.select(ATTEMPT_COLUMNS)


STACK_SEASONS_SQL = """
SELECT player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus, ex, points
FROM submissions
"""


def scores_with_best_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union submissions and best scores, distinguished by an ``is_best_score`` flag."""
    data = CompetitionData(spark, data_dir)
    return union_with_best_score_flag(data.scores, data.best_scores)


SCORES_WITH_BEST_FLAG_SQL = f"""{FEED_INPUTS_SQL}
SELECT {SCORE_COLUMNS_SQL}, false AS is_best_score FROM scores
UNION ALL SELECT {SCORE_COLUMNS_SQL}, true FROM best
"""


def season_tables_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores and their summary partitioned by season, and return the stored tables' control totals."""
    data = CompetitionData(spark, data_dir)
    return store_season_tables(
        data.scores, data.charts, new_scratch_path(spark, "season-tables")
    )


SEASON_TABLES_STORE_SQL = f"""{FEED_INPUTS_SQL}
SELECT tournament_year, count(*) AS score_rows,
    count(DISTINCT (player_id, chart_id)) AS summary_rows, count(DISTINCT player_id) AS players,
    sum(points)::BIGINT AS points_sum, min(score_date) AS first_day, max(score_date) AS last_day
FROM scores GROUP BY ALL
"""


def score_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed by month, compact the table, and return per-season row and file counts before and after."""
    data = CompetitionData(spark, data_dir)
    dated_submissions = data.table("submissions").withColumn(
        "score_date", play_date(F.col("date_added"))
    )
    table = SeasonTable(spark, new_scratch_path(spark, "monthly-scores"))
    append_by_month(
        filter_within_season(dated_submissions, data.seasons).drop("score_date"), table
    )
    return compact_scores(table)
