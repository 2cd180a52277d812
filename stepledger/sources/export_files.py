"""Read and write folders of export files, each containing one multi-line JSON document.

The body does not identify its player or season, so the IDs are encoded in the file name:
``export-<export id>_player-<player id>_season-<label>.json``, at any depth under the folder, with
the season label percent-encoded. Files are read whole and then parsed with the declared schema. Unlike
the ``multiLine`` JSON reader, this produces exactly one row per ``export-*.json`` file, with its URI in
``file``. Empty files, malformed files and files with unparseable IDs are returned as unreadable rows.
"""

import uuid
from collections.abc import Mapping
from functools import lru_cache, reduce
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stepledger.rules import EXPORT_ID_COLUMNS
from stepledger.session import session_setting
from stepledger.sources.export_json import parse_exports
from stepledger.sources.filesystem import Folder
from stepledger.sources.landing import build_stream_reader

_FILE_NAME_TEMPLATE = "export-{}_player-{}_season-{}.json"
_FILE_NAME_PATTERN = r"/export-(-?\d+)_player-(-?\d+)_season-([^/]*)\.json$"
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILES_PER_SUBFOLDER = 10_000
_MAX_CACHED_SUBFOLDERS = 1_000
_NAMES_PER_TASK = 5_000
_BYTES_PER_BATCH = 2 * 2**20
_SMALL_FILES_CONF = {
    # The default open cost of 4 MB limits each task to 32 export files, regardless of their size.
    "spark.sql.files.openCostInBytes": "16k",
    # By default, up to 32 subfolders are listed on the driver, regardless of how many files they contain.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
}


class ExportFolder:
    """The export files under ``folder``, listed once at construction time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = _load_packed_files(spark, folder)
        # Parallelize Spark's existing file listing inside the JVM to avoid listing the folder again.
        paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._files._jdf.inputFiles()
        )
        encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        paths_rdd = spark._jsc.sc().parallelize(
            paths, 1 + paths.length() // _NAMES_PER_TASK, encoder.clsTag()
        )
        self._listed = DataFrame(
            spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
        ).toDF("path")

    def read(self) -> DataFrame:
        """Parse every file and extract its ID columns from the file name."""
        empty_files = find_empty_files(
            self._listed, self._files.select(_normalize_uri("_metadata.file_path"))
        )
        return _parse_files(self._files).unionByName(
            empty_files, allowMissingColumns=True
        )

    def fingerprint(self) -> str:
        """Return a digest that changes when an export file is added, removed or rewritten. Opens no files."""
        metadata_hashes = self._files.selectExpr(
            "xxhash64(path, length, modificationTime) AS mark"
        )
        all_hashes = metadata_hashes.union(
            self._listed.select(F.xxhash64(_normalize_uri("path")))
        )
        hash_count, digest = all_hashes.selectExpr("count(*)", "bit_xor(mark)").first()
        return f"{hash_count} marks, digest {digest}"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export file under ``folder`` and extract its ID columns from the file name."""
    return ExportFolder(spark, folder).read()


def stream_export_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream and parse files landing in ``folder``. A zero-byte file triggers a batch but produces no row."""
    return _parse_files(
        _load_files(build_stream_reader(spark, files_per_batch), folder)
    )


def find_empty_files(listed_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return the files in ``listed_df`` missing from ``scanned_df``, with ID columns and an empty ``body``.

    Spark includes zero-byte files in listings but skips them in scans.
    """
    unscanned_df = listed_df.select(_normalize_uri("path")).join(
        scanned_df.select("file"), "file", "left_anti"
    )
    return _extract_export_ids(unscanned_df.withColumn("body", F.lit("")))


def read_player_exports(
    spark: SparkSession, season_paths: Mapping[str, str], player_id: int = 0
) -> DataFrame:
    """Parse one player's downloaded exports, regardless of file name. ``season_paths`` maps season to path."""
    export_dfs = [
        spark.read.load(path, "binaryFile").select(
            F.lit(export_id).cast("bigint").alias("export_id"),
            F.lit(player_id).cast("bigint").alias("player_id"),
            F.lit(str(season)).alias("tournament_year"),
            F.col("content").cast("string").alias("body"),
        )
        for export_id, (season, path) in enumerate(season_paths.items(), start=1)
    ]
    return parse_exports(reduce(DataFrame.unionByName, export_dfs))


def write_export_files(exports: DataFrame, folder: str) -> int:
    """Write each export body to its own file and return the number of files written.

    Spark's writers cannot set file names and would need one folder per export, so tasks write through
    Arrow's file systems instead. Each file is written to a temporary path and renamed once complete,
    and task retries write to the same file names. A null body produces an empty file.

    Bodies are passed to Python as raw bytes in small batches and written directly from Arrow buffers,
    so a worker holds little more than one export in memory.
    """
    output_uri = (
        Folder(exports.sparkSession, folder).uri().replace("s3a://", "s3://", 1)
    )

    def iter_buffer_views(array):
        """Yield a zero-copy view of each value in a binary array with no nulls. Arrow scalars would copy."""
        _, offsets, data = array.buffers()
        bounds = memoryview(offsets).cast(
            "q" if pa.types.is_large_binary(array.type) else "i"
        )
        for start, end in pairwise(
            bounds[array.offset : array.offset + len(array) + 1]
        ):
            yield data[start:end]

    def write_partition(batches):
        fs, root = FileSystem.from_uri(output_uri)
        # Bound the cache, since sparse IDs can put every export in its own subfolder.
        ensure_subfolder = lru_cache(_MAX_CACHED_SUBFOLDERS)(fs.create_dir)
        for batch in batches:
            id_columns = batch.select(EXPORT_ID_COLUMNS).to_pydict().values()
            for export_id, player_id, season, body in zip(
                *id_columns, iter_buffer_views(batch["body"])
            ):
                subfolder = f"{root}/{export_id // _FILES_PER_SUBFOLDER}"
                ensure_subfolder(subfolder)
                temp_path = f"{subfolder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body)
                file_name = _FILE_NAME_TEMPLATE.format(
                    export_id, player_id, quote(season, safe="")
                )
                fs.move(temp_path, f"{subfolder}/{file_name}")
            # Reuse an input column: building a new array, even for one count, makes Arrow import pandas in every worker.
            yield batch.select(["export_id"])

    fs, root = FileSystem.from_uri(output_uri)
    fs.create_dir(root)
    bodies = exports.select(
        *EXPORT_ID_COLUMNS,
        F.coalesce(F.col("body").cast("binary"), F.lit(b"")).alias("body"),
    )
    written_ids = bodies.mapInArrow(write_partition, bodies.select("export_id").schema)
    with session_setting(
        exports.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BYTES_PER_BATCH),
    ):
        return written_ids.count()


def _load_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="export-*.json",
    )


def _load_packed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files on the executors and bin-pack them into partitions by size rather than file count.

    A scan is partitioned using the config of the session that listed it, so listing runs in a cloned session.
    """
    listing_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in _SMALL_FILES_CONF.items():
        listing_session.conf.set(name, value)
    relation = (
        _load_files(listing_session.read, folder)
        ._jdf.queryExecution()
        .analyzed()
        .relation()
    )
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def _normalize_uri(uri_col: str) -> Column:
    """Normalize a file URI, since Spark reports both ``file:/`` and ``file:///``."""
    return F.regexp_replace(uri_col, "^([^/]*:)///", "$1/").alias("file")


def _extract_export_ids(files: DataFrame) -> DataFrame:
    # Decode twice: the URI percent-encodes a file name that is already percent-encoded on disk.
    season = F.try_url_decode(
        F.try_url_decode(F.regexp_extract("file", _FILE_NAME_PATTERN, 3))
    )
    return files.select(
        F.regexp_extract("file", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("export_id"),
        F.regexp_extract("file", _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("player_id"),
        season.alias("tournament_year"),
        "body",
        "file",
    )


def _parse_files(files: DataFrame) -> DataFrame:
    bodies = files.select(
        _normalize_uri("_metadata.file_path"),
        F.col("content").cast("string").alias("body"),
    )
    return parse_exports(_extract_export_ids(bodies))
