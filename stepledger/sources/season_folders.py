"""Read and write season partitions: one Parquet folder per season, with no season column in the files."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stepledger.operators.cleaning import union_seasons
from stepledger.sources.filesystem import Folder

_PARTITION_PREFIX = "tournament_year="
# The partition name Spark uses for an empty season label.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_season_partitions(df: DataFrame, folder: str) -> dict[str, str]:
    """Write ``df`` to a new ``folder`` in one pass, partitioned by season, and return each season's path."""
    df.write.partitionBy("tournament_year").parquet(folder)
    return {
        unquote(name.removeprefix(_PARTITION_PREFIX)).replace(
            _DEFAULT_PARTITION, ""
        ): f"{folder}/{name}"
        for name in Folder(df.sparkSession, folder).names()
        if name.startswith(_PARTITION_PREFIX)
    }


def read_season_partitions(
    spark: SparkSession, season_paths: Mapping[str, str], schema: StructType | str
) -> DataFrame:
    """Union zero or more season folders into one DataFrame, adding the season label as a column."""
    season_dfs = {
        season: spark.read.schema(schema).parquet(path)
        for season, path in season_paths.items()
    }
    return union_seasons(season_dfs or {"": spark.createDataFrame([], schema)})
