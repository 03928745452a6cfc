"""File stream sources and base classes for checkpointed streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradegrain.session import default_settings
from tradegrain.sources.scratch import materialize, scratch_scope
from tradegrain.sources.segmented import DEFAULT_SEGMENT_ROWS, SegmentedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Per-transaction state is too large for the executor heap. RocksDB keeps it on local disk, and changelog
# checkpointing writes only each micro-batch's changes to the shared checkpoint directory.
ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, processing each file once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoints in one directory.

    With a trigger `interval` such as '1 minute', the job runs until stopped. Otherwise it processes the
    available data and terminates. Restarting with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**self._trigger)
            .start()
        )

    def _for_each_batch(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch's new or updated rows and its batch ID.

        The batch is materialized and read back in the job's session, so `batch_fn` can reuse it without
        recomputation and gets adaptive query execution, which Spark disables in a stateful stream's session.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(materialize(batch, reader=self.spark), batch_id)

        with default_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            return self._start(
                stream.writeStream.outputMode("update").foreachBatch(process_batch),
                "batches",
            )


class SegmentedJob(StreamJob):
    """A streaming job that stores swaps in a segmented table. Each batch rewrites only the affected segments."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        segment_rows: int = DEFAULT_SEGMENT_ROWS,
    ):
        super().__init__(spark, folder, interval)
        self._swaps = SegmentedTable(spark, f"{folder}/swaps", segment_rows)

    def _table_like_swaps(self, name: str) -> SegmentedTable:
        """Return a table in the job's directory with the same segment size as the swap table."""
        return SegmentedTable(
            self.spark, f"{self.folder}/{name}", self._swaps.segment_rows
        )
