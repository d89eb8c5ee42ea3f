"""Shared streaming utilities: sources, query startup and idempotent micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.entities import SOURCE_FILE, Entity
from orderlake.sources.files import split_count
from orderlake.sources.silver import extract_schema
from orderlake.workspace import replace_table, setting

# By default the file source skips files more than a week older than the newest it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

# Store state on disk, with changelog checkpointing so each batch uploads only its changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_extract_stream(
    spark: SparkSession, folder: str, entity: Entity, **options
) -> DataFrame:
    """Stream raw rows from the Parquet extracts that land in ``folder``, which may be a glob.

    ``options`` are passed to the file source, for example ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.schema(extract_schema(entity)).options(
        **(ALL_FILES_OPTIONS | options)
    )
    return reader.parquet(folder).withColumnRenamed("file_name", SOURCE_FILE)


def estimate_state_partitions(spark: SparkSession, *extract_paths: str) -> int:
    """Estimate the shuffle partition count for a stream with input the size of ``extract_paths``.

    The count is fixed when a stream first starts, and adaptive query execution does not adjust it.
    Every partition commits a state store each batch, so a small stream gets at most one per core.
    A large stream gets one per input split, which keeps the number of keys per task constant.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    input_splits = sum(split_count(spark, path) for path in extract_paths)
    return max(
        min(shuffle_partitions, spark.sparkContext.defaultParallelism), input_splits
    )


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, e.g. "5 minutes"; None means availableNow."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class LiveTable(ABC):
    """A table maintained by a streaming query, with all its files stored under ``root``.

    Spark replays the last batch after a failure, so :meth:`apply` must be idempotent, no matter
    where the previous attempt was interrupted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows make up each batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of :meth:`changes` to the stored table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, using RocksDB unless the session configures a state store."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        with ExitStack() as stack:
            for name, value in _STATE_STORE_CONF.items():
                stack.enter_context(
                    setting(self.spark, name, self.spark.conf.get(name, value))
                )
            return start_query(writer, f"{self.root}/checkpoint", every)

    def catch_up(self, *streams: DataFrame, final: bool = False) -> None:
        """Process all available data. ``final`` means no more rows will have those timestamps."""
        self.start(*streams).awaitTermination()
        if final:
            self.settle()

    def settle(self) -> None:
        """Finalize results that were awaiting rows with the latest timestamp. No-op by default."""

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Materialize ``batch_df`` so that reading it twice does not update the state twice."""
        return replace_table(self.spark, self.root, "batch", batch_df)
