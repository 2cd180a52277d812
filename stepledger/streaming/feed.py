"""Read the score feed as a stream of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from stepledger.sources.landing import build_stream_reader
from stepledger.sources.tables import SCHEMAS

_FILES_PER_REPLAY_BATCH = 4


def stream_feed(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the raw submissions that land in ``folder``."""
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["submissions"])
        .parquet(folder)
    )


def replay_feed(submissions: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Write ``submissions`` to a new ``folder`` and stream them back in about ``num_batches`` micro-batches.

    Use this to backfill a live table with historical data.
    """
    spark = submissions.sparkSession
    rows_per_file = math.ceil(
        submissions.count() / (num_batches * _FILES_PER_REPLAY_BATCH)
    )
    submissions.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = (
        spark.read.schema(submissions.schema)
        .parquet(folder)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    return stream_feed(spark, folder, max(1, math.ceil(num_files / num_batches)))
