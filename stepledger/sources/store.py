"""Parquet output tables with atomic overwrites, appends and upserts.

Overwriting a Parquet folder in place loses data if the job fails midway, and a job cannot read the
folder it is overwriting. Each write therefore goes to a new folder under ``<table>/data``, followed by
a small commit file under ``<table>/commits`` that lists the table's current folders. Readers use the
latest commit and never see a partial write. Writes never delete data. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import reduce
from itertools import accumulate, takewhile
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stepledger.session import session_setting
from stepledger.sources.filesystem import Folder

# Keyed tables are sorted by hash bucket and use small row groups and pages, so lookups can skip most data.
_NUM_BUCKETS = 2**14
_PARQUET_LOOKUP_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.row.count.limit": "1000",
    "parquet.bloom.filter.enabled#_bucket": "true",
    "parquet.bloom.filter.expected.ndv#_bucket": str(_NUM_BUCKETS),
}
# Maximum number of season files a task writes concurrently. Each writer buffers one row group.
_MAX_OPEN_SEASON_FILES = 8


class LoadId(NamedTuple):
    """Idempotency key for a batch of rows, so that a table applies it only once.

    Loads from one source arrive in ascending ``number`` order, like streaming batch IDs.
    """

    source: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.source} #{self.number}"


class StoredTable:
    """A table that supports full overwrites and appends.

    Each append creates a new part. Every ``max_parts`` parts of one generation are compacted into one part
    of the next (tiered compaction), so read and write amplification grow only logarithmically.
    """

    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    _file_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 8):
        self.spark = spark
        self.path = path
        self.max_parts = max_parts
        self._commits = Folder(spark, f"{path}/commits")
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest()["version"] > 0

    def has(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has already been applied."""
        return self._latest()["loads"].get(load_id.source, -1) >= load_id.number

    def last_load(self) -> LoadId | None:
        """Return the ID of the most recently applied load, if any."""
        loads = self._latest()["loads"]
        return LoadId(*loads.popitem()) if loads else None

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. Later writes do not affect the returned DataFrame."""
        return self._combine(self._parts(self._committed()))

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> DataFrame:
        """Overwrite the table with ``df``, reset its load history, and return the new snapshot."""
        self._commit({**self._latest(), "parts": [], "loads": {}}, df, load_id)
        return self.read()

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        """Append ``df``, unless ``load_id`` has already been applied."""
        self._add(df, load_id)

    def folders(self) -> list[str]:
        """Return the Parquet folders referenced by the latest commit, oldest first."""
        return [
            f"{self.path}/data/{part['folder']}" for part in self._latest()["parts"]
        ]

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or uncommitted writes, safe to delete once no job is using the table."""
        folder_names = Folder(self.spark, f"{self.path}/data").names()
        return sorted(
            {f"{self.path}/data/{name}" for name in folder_names} - set(self.folders())
        )

    def remove_own_unused(self) -> None:
        """Delete the ``unused_folders`` written by this instance, leaving those of other writers untouched."""
        for folder in self._written.intersection(self.unused_folders()):
            Folder(self.spark, folder).remove()

    def _latest(self) -> dict:
        layout = {"partition_by": list(self.partition_by), "key": list(self.key)}
        commit = _find_latest_commit(self._commits) or {
            "version": 0,
            "layout": layout,
            "parts": [],
            "loads": {},
        }
        if commit["layout"] != layout:
            raise ValueError(
                f"the table at {self.path} has the layout {commit['layout']}, not {layout}"
            )
        return commit

    def _committed(self) -> dict:
        commit = self._latest()
        if not commit["version"]:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return commit

    def _parts(self, commit: dict, *internal_fields: StructField) -> list[DataFrame]:
        schema = StructType([*StructType.fromJson(commit["schema"]), *internal_fields])
        reader = self.spark.read.schema(schema)
        part_dfs = [
            reader.parquet(f"{self.path}/data/{part['folder']}")
            for part in commit["parts"]
        ]
        if not self.partition_by:
            return part_dfs
        # Spark moves partition columns to the end and reads empty partition values back as null.
        return [
            part_df.fillna("", list(self.partition_by)).select(schema.names)
            for part_df in part_dfs
        ]

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _combine(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, part_dfs)

    def _add(self, df: DataFrame, load_id: LoadId | None) -> None:
        if load_id and self.has(load_id):
            return
        self._commit(self._latest(), df, load_id, generation=0)
        while self._combine_newest_generation():
            pass

    def _combine_newest_generation(self) -> bool:
        commit = self._latest()
        generation = commit["parts"][-1]["generation"]
        num_parts = len(
            list(
                takewhile(
                    lambda part: part.get("generation") == generation,
                    reversed(commit["parts"]),
                )
            )
        )
        if num_parts < self.max_parts:
            return False
        older_parts = commit["parts"][:-num_parts]
        parts_to_compact = commit["parts"][-num_parts:]
        compacted_df = self._combine(self._parts({**commit, "parts": parts_to_compact}))
        self._commit(
            {**commit, "parts": older_parts},
            compacted_df,
            None,
            generation=generation + 1,
        )
        return True

    def _commit(
        self, base: dict, df: DataFrame, load_id: LoadId | None, **part_metadata
    ) -> None:
        version = base["version"] + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        writer = self._arranged(df).write.options(**self._file_options)
        self._written.add(f"{self.path}/data/{folder}")
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        loads = dict(base["loads"])
        if load_id:
            loads.pop(load_id.source, None)
            loads[load_id.source] = load_id.number
        commit = {
            "version": version,
            "layout": base["layout"],
            "schema": df.schema.jsonValue(),
            "parts": [*base["parts"], {"folder": folder, **part_metadata}],
            "loads": loads,
        }
        self._commits.create_text(_commit_file_name(version), json.dumps(commit))


class SeasonTable(StoredTable):
    """A table partitioned by season, so that each season can be read or overwritten independently."""

    partition_by = ("tournament_year",)

    def read(self) -> DataFrame:
        commit = self._committed()
        overwritten_seasons, current_dfs = set(), []
        for part, df in reversed(list(zip(commit["parts"], self._parts(commit)))):
            current_dfs.append(
                df.filter(~F.col("tournament_year").isin(sorted(overwritten_seasons)))
            )
            overwritten_seasons.update(part.get("seasons", ()))
        return self._combine(current_dfs)

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        with _unsorted_writes(df.sparkSession):
            super().append(df, load_id)

    def compact(self, rows_per_file: int = 5_000_000) -> None:
        """Compact the table into one plain Parquet folder, with one file per ``rows_per_file`` rows of each season.

        Each file is written by its own task, which streams rows without buffering them. The load history
        is preserved, and the old folders become ``unused_folders``.
        """
        commit, df = self._committed(), self.read()
        row_counts = df.groupBy("tournament_year").count().collect()
        file_counts = {
            season: 1 + row_count // rows_per_file for season, row_count in row_counts
        }
        if file_counts:
            offsets = dict(
                zip(file_counts, accumulate(file_counts.values(), initial=0))
            )
            partition_id = _lookup_by_season(offsets) + F.pmod(
                F.xxhash64(*df.columns), _lookup_by_season(file_counts)
            )
            df = df.repartitionById(sum(file_counts.values()), partition_id.cast("int"))
        with _unsorted_writes(self.spark):
            self._commit({**commit, "parts": []}, df, None)

    def replace_seasons(self, df: DataFrame, seasons: Sequence[str]) -> DataFrame:
        """Overwrite only the ``seasons`` partitions with the matching rows of ``df`` and return the full table."""
        commit = self._latest()
        retained_parts = [
            part
            for part in commit["parts"]
            if "seasons" not in part or set(part["seasons"]) - set(seasons)
        ]
        replacement_df = df.filter(F.col("tournament_year").isin(list(seasons)))
        self._commit(
            {**commit, "parts": retained_parts},
            replacement_df,
            None,
            seasons=list(seasons),
        )
        return self.read()


class VerdictTable(StoredTable):
    """A table partitioned by ``verdict``, so that each partition can be read as its own table."""

    partition_by = ("verdict",)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    The key includes the season. The remaining key columns use null-safe equality, and rows are
    clustered by the first of them, such as the player.
    """

    partition_by = ("tournament_year",)
    _file_options = _PARQUET_LOOKUP_OPTIONS

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_parts: int = 8
    ):
        super().__init__(spark, path, max_parts)
        self.key = list(key)

    def read(self) -> DataFrame:
        base_df, *delta_dfs = self._parts(self._committed())
        if not delta_dfs:
            return base_df
        changed_keys = reduce(DataFrame.unionByName, delta_dfs).select(self.key)
        return _join_on_keys(base_df, changed_keys, "left_anti").unionByName(
            self._combine(delta_dfs)
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, which holds the season, the clustering column and any other key columns.

        Only pages containing the requested seasons and buckets are read, so cost scales with the keys. Pass
        materialized or persisted keys: they are evaluated twice, and a known size lets Spark broadcast them.
        """
        seasons, buckets = keys.agg(
            F.collect_set("tournament_year"), F.collect_set(self._bucket())
        ).first()
        bucket_filter = F.expr(f"_bucket IN ({', '.join(map(str, buckets or [0]))})")
        commit = self._committed()
        parts = zip(
            commit["parts"], self._parts(commit, StructField("_bucket", IntegerType()))
        )
        pruned_dfs = [
            df.filter(bucket_filter) if part.get("clustered") else df
            for part, df in parts
        ]
        season_filter = F.col("tournament_year").isin(seasons)
        return self._combine(
            [df.filter(season_filter).drop("_bucket") for df in pruned_dfs], keys
        )

    def upsert(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Upsert ``df``, which must have one row per key, unless ``load_id`` has already been applied."""
        self._add(df, load_id)

    def _commit(
        self, base: dict, df: DataFrame, load_id: LoadId | None, **part_metadata
    ) -> None:
        super()._commit(base, df, load_id, clustered=True, **part_metadata)

    def _bucket(self) -> Column:
        clustering_col = next(
            (name for name in self.key if name not in self.partition_by), self.key[0]
        )
        return F.pmod(
            F.xxhash64(F.col(clustering_col).cast("string")), F.lit(_NUM_BUCKETS)
        ).cast("int")

    def _arranged(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        return bucketed_df.sortWithinPartitions(*self.partition_by, "_bucket")

    def _combine(
        self, part_dfs: Sequence[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``keys``."""
        df = super()._combine(
            [
                part_df.withColumn("_part", F.lit(index))
                for index, part_df in enumerate(part_dfs)
            ]
        )
        if keys is not None:
            df = _join_on_keys(df, keys, "left_semi")
        if len(part_dfs) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(self.key).orderBy(F.desc("_part"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.drop("_part", "_age")


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path``, inferring its class from the committed layout."""
    layout = _find_latest_commit(Folder(spark, f"{path}/commits")).get("layout", {})
    if layout.get("key"):
        return KeyedTable(spark, path, layout["key"])
    table_classes = {
        table_cls.partition_by: table_cls
        for table_cls in (StoredTable, SeasonTable, VerdictTable)
    }
    return table_classes[tuple(layout.get("partition_by", ()))](spark, path)


def store_table(
    df: DataFrame, folder: str, name: str, table_cls: type[StoredTable] = StoredTable
) -> DataFrame:
    """Overwrite the table ``name`` under ``folder`` with ``df`` and return the new snapshot."""
    return table_cls(df.sparkSession, f"{folder}/{name}").replace(df)


def store_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    table_cls: type[StoredTable] = StoredTable,
    load_id: LoadId | None = None,
) -> dict[str, DataFrame]:
    """Like ``store_table``, but write independent tables concurrently so stragglers do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = {}
        for name, df in tables.items():
            table = table_cls(df.sparkSession, f"{folder}/{name}")
            inherit_job_group = inheritable_thread_target(table.spark)
            futures[name] = pool.submit(inherit_job_group(table.replace), df, load_id)
        return {name: future.result() for name, future in futures.items()}


def _unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent writers. By default, a task buffers and sorts all rows by season, even for one season."""
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_SEASON_FILES)
    )


def _lookup_by_season(values: Mapping[str, int]) -> Column:
    return F.create_map(*[F.lit(item) for pair in values.items() for item in pair])[
        F.col("tournament_year")
    ]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_commit(commits: Folder) -> dict:
    """Binary search the contiguous versions for the latest commit, to avoid listing a long-running stream's log."""

    def is_missing(version: int) -> bool:
        return not commits.contains(_commit_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    return (
        json.loads(commits.read_text(_commit_file_name(latest_version)))
        if latest_version
        else {}
    )


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
        for name in keys.columns
    ]
    return df.alias("stored").join(keys.alias("wanted"), join_conditions, how)
