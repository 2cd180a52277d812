"""Base classes for streaming jobs that write each micro-batch to a stored table exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stepledger.sources.store import KeyedTable, LoadId, StoredTable

# The LoadId source for streaming micro-batches.
STREAM_SOURCE = "stream"

# State grows with the number of players and attempts, and Spark's default state store keeps it all on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A stored table that receives the updated rows of a streaming aggregation after each micro-batch.

    Writes are idempotent: the batch ID is committed together with the rows, so a batch that Spark
    replays after a restart is not applied twice. The checkpoint is stored inside the table
    directory, since neither is usable without the other.
    """

    key: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        self.table = self.open(spark, path)
        self.checkpoint = f"{path}/stream"

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with trigger interval ``every``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with _with_default_conf(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream_df``, if any, and return the table."""
        self.follow(stream_df).awaitTermination()
        if not self.table.exists():
            empty_df = stream_df.sparkSession.createDataFrame(
                [], self.prepare(stream_df).schema
            )
            self.publish(empty_df, LoadId("start"))
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table.read()

    def open(self, spark: SparkSession, path: str) -> StoredTable:
        """Return the target table for the micro-batches."""
        return KeyedTable(spark, path, self.key)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are written."""
        return stream_df

    def publish(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Commit one micro-batch."""
        self.table.upsert(batch_df, load_id)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(STREAM_SOURCE, batch_id)
        if self.table.has(load_id):
            # The rows are already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.publish(batch_df, load_id)


class MergingTable(LiveTable, ABC):
    """A live table that serves as its own state: each micro-batch is merged with the matching stored rows.

    This suits top-N rankings: they have no built-in aggregate function, and a custom stateful
    operator would process all rows of a hot key in one task.
    """

    merged_by: Sequence[str]

    @abstractmethod
    def changes(self, batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        """Return the rows to upsert, given the existing rows that match the batch on ``merged_by``."""

    def publish(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with persisted(batch_df):
            self.merge(batch_df, load_id)

    def merge(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Merge and commit one micro-batch, which stays persisted for the duration of the call."""
        if not self.table.exists():
            self.table.upsert(self.changes(batch_df, None), load_id)
            return
        with persisted(batch_df.select(*self.merged_by).distinct()) as batch_keys_df:
            self.table.upsert(
                self.changes(batch_df, self.table.lookup(batch_keys_df)), load_id
            )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
