"""Write a stream to a table, either continuously or until all available data is processed."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewscope.incremental.versions import DerivedTable
from reviewscope.result import JobResult, finished
from reviewscope.session import is_local
from reviewscope.sources.keyed_table import KeyedTable

# Arbitrarily late rows are accepted, so state cannot expire. RocksDB keeps it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 5
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its target table. The checkpoint and data are stored under ``path`` to survive restarts."""

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.path}/checkpoint")
        with _use_default_settings(self.spark, _stream_settings(self.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> JobResult:
        """Process all available data, then stop. Reported metrics are summed over this run's batches."""
        return self._await(self.start(availableNow=True))

    def follow(self, interval: str) -> JobResult:
        """Process new data at a trigger interval such as ``"5 minutes"``, until the stream is stopped."""
        return self._await(self.start(processingTime=interval))

    def _await(self, query: StreamingQuery) -> JobResult:
        report = Counter(batches=0)
        last_batch_id = -1
        terminated = False
        try:
            while not terminated:
                terminated = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    if progress.numInputRows and progress.batchId > last_batch_id:
                        last_batch_id = progress.batchId
                        report.update(batches=1)
                        for metrics in progress.observedMetrics.values():
                            report.update(metrics.asDict())
        finally:
            query.stop()
        return finished(f"stream to {self.path}", self.read(), **report)


def append_to(df: DataFrame, path: str) -> LiveTable:
    """Append a stream to a Parquet table. Spark's file sink writes each batch exactly once."""
    spark = df.sparkSession
    table_path = f"{path}/table"
    writer = df.writeStream.format("parquet").option("path", table_path)
    return LiveTable(
        spark, path, writer, lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def upsert_to(
    df: DataFrame, path: str, keys: Sequence[str], delete_when: Column | None = None
) -> LiveTable:
    """Upsert a streaming aggregate into a ``KeyedTable``. Each batch is one version, so replays are idempotent."""
    table = KeyedTable(df.sparkSession, f"{path}/table", keys)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, delete_when)
    )
    return LiveTable(df.sparkSession, path, writer, table.read)


def apply_updates_to(updates: DataFrame, path: str, table: DerivedTable) -> LiveTable:
    """Apply each batch of deliveries to ``table``. The table ignores duplicates, so the stream is stateless."""
    writer = updates.writeStream.foreachBatch(lambda batch_df, _: table.apply(batch_df))
    return LiveTable(updates.sparkSession, path, writer, table.read)


def deduplicate_deliveries(updates: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``update_id``. The state store holds only the ids seen so far.

    Streaming deduplication has no partial aggregation before its shuffle, so a first pass on a salted key limits
    the skew from a heavily duplicated delivery.
    """
    salted = updates.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
    return (
        salted.dropDuplicates(["update_id", "_lane"])
        .drop("_lane")
        .dropDuplicates(["update_id"])
    )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_SETTINGS
    # Each shuffle partition has its own state store, and Spark's default of 200 would overload a single machine.
    return _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
