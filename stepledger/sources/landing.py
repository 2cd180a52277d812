"""Streaming helpers for landing folders. Files must arrive atomically, via a rename or an atomic upload."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stepledger.sources.filesystem import Folder

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that processes each file in a folder once, including late-arriving files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the ``path`` of each file in a micro-batch, read from the checkpoint of a single-folder stream."""
    offsets = Folder(spark, f"{checkpoint_dir}/offsets").read_text(str(batch_id))
    log_offset = json.loads(offsets.splitlines()[-1])["logOffset"]
    # The source log is compacted periodically, and a compacted file also includes earlier batches.
    source_log = spark.read.json(
        f"{checkpoint_dir}/sources/0/{{{log_offset},{log_offset}.compact}}",
        "path STRING, batchId BIGINT",
    )
    return source_log.filter(source_log["batchId"] == log_offset).select("path")
