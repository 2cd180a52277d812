"""SparkSession builders for the CLI and local development. These settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle for a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Export files are tiny; the default open cost of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # Per-day and per-level sketches are small; by default, sort-based aggregation takes over at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A single job can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Favor throughput over GC pause times. Huge pages are Linux-only, hence IgnoreUnrecognizedVMOptions.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC "
    "-XX:InitialRAMPercentage=6 -XX:MetaspaceSize=256m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that uses the master passed to ``spark-submit``."""
    conf = {**_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("stepledger").config(map=conf).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for ``cores`` threads."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            # Skip Hadoop's checksum files: they double the file count, and Parquet has its own checksums.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            **(settings or {}),
        }
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session-level Spark config for the jobs run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
