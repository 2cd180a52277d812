"""Streaming ingestion of raw data: resent submissions and uploaded exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepledger.operators import exports as flatten
from stepledger.operators.cleaning import ATTEMPT_COLUMNS
from stepledger.rules import PLAYER_SEASON_KEY
from stepledger.sources.export_files import find_empty_files
from stepledger.sources.landing import list_batch_files
from stepledger.sources.store import LoadId, StoredTable
from stepledger.streaming.live_table import STREAM_SOURCE, LiveTable, MergingTable


class LiveDistinctAttempts(LiveTable):
    """Deduplicate attempts from the raw feed, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every duplicate of an attempt to one task, whereas an aggregation
    combines them before the shuffle. An attempt is new if it has appeared in only one micro-batch.
    Duplicates can arrive arbitrarily late, so state is retained indefinitely.
    """

    key = ATTEMPT_COLUMNS

    def open(self, spark: SparkSession, path: str) -> StoredTable:
        return StoredTable(spark, path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*self.key)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def publish(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self.table.append(batch_df.filter("is_new").drop("is_new"), load_id)


class LiveExportTotals(MergingTable):
    """Maintain each player's season totals from their latest valid export in a stream of exports.

    Corrupt uploads are appended to ``quarantine``. Zero-byte files produce no rows in the stream, so
    they are detected by comparing a micro-batch's rows with its list of input files.
    """

    key = merged_by = PLAYER_SEASON_KEY

    def __init__(self, spark: SparkSession, path: str, seasons: DataFrame):
        super().__init__(spark, path)
        self.seasons = seasons
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def changes(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        totals_df = flatten.get_latest_records(
            flatten.compute_export_totals(batch_df, self.seasons)
        ).select(
            *PLAYER_SEASON_KEY,
            "export_id",
            "submission_count",
            "total_points",
            "song_points",
        )
        return (
            totals_df
            if existing_df is None
            else flatten.filter_newer_records(totals_df, existing_df)
        )

    def merge(self, batch_df: DataFrame, load_id: LoadId) -> None:
        rejected_df = flatten.filter_corrupt_exports(batch_df)
        if load_id.source == STREAM_SOURCE:
            batch_files = list_batch_files(
                batch_df.sparkSession, self.checkpoint, load_id.number
            )
            rejected_df = rejected_df.unionByName(
                find_empty_files(batch_files, batch_df)
            )
        self.quarantine.append(rejected_df, load_id)
        super().merge(batch_df, load_id)
