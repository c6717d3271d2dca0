"""Start streaming queries and write batches idempotently, so replays after a restart are not counted twice."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources import files
from footfall.sources.keyed import KEPT_VERSIONS, KeyedTable
from footfall.sources.scratch import scratch_scope
from footfall.sources.versions import Version, VersionedTable

# Without a watermark, state grows with the number of keys, so use RocksDB unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location, trigger and state partitioning for a streaming query.

    If ``every`` is set to a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. ``partitions`` is the number of state partitions and defaults to the
    session's shuffle partitions. It is fixed on the first run for the lifetime of the checkpoint.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def append_to(
        self, rows: DataFrame, location: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
        writer = (
            rows.writeStream.format("parquet")
            .option("path", location)
            .partitionBy(list(partition_by))
        )
        return self._start(rows.sparkSession, writer)

    def for_each_batch(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch's new or updated rows and its batch ID."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(rows.sparkSession):
                process_batch(batch_df, batch_id)

        return self._start(
            rows.sparkSession,
            rows.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer_with_trigger = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: value
            for key, value in _STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config on start, so the original values can be restored immediately.
        with _override_conf(spark, settings):
            return writer_with_trigger.option(
                "checkpointLocation", self.checkpoint
            ).start()


def append_batch(location: str, rows: DataFrame, batch_id: int) -> None:
    """Append ``rows`` to a Parquet table partitioned by ``batch_id``. A replay overwrites its own partition."""
    rows.write.parquet(files.join(location, f"batch_id={batch_id}"), mode="overwrite")


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert ``rows`` without rewriting the rest of the table."""
    get_base_version(table.history, batch_id)
    table.upsert(rows, batch_id)
    table.history.expire(KEPT_VERSIONS)


def aggregate_batch(
    table: VersionedTable,
    rows: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a small table with ``aggregate`` applied to its union with ``rows``. Missing columns are null."""
    if base_version := get_base_version(table, batch_id):
        rows = rows.unionByName(table.read(base_version), allowMissingColumns=True)
    table.write(aggregate(rows), batch_id)
    table.expire(KEPT_VERSIONS)


def get_base_version(table: VersionedTable, batch_id: int) -> Version | None:
    """Return the table version preceding ``batch_id``. Raise if the table is out of sync with the checkpoint."""
    latest_version = table.latest()
    last_batch_id = -1 if latest_version is None else latest_version.number
    if last_batch_id not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"{table.location} was not written with this stream's checkpoint, which is at {batch_id}"
        )
    return table.as_of(batch_id - 1)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
