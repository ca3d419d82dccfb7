"""Run streaming queries against one input directory and one output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reconkit.scratch import scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs
from reconkit.sources.upsert_table import UpsertTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# State grows with the number of keys, so store it on disk instead of on the executor heap.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Input size limit per micro-batch and optional polling interval."""

    batch_bytes: int = 64 << 30
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


class StreamRunner:
    """Reads input tables as streams and stores their checkpoints alongside the output tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.outputs = Outputs(spark, output_dir)
        self.pace = pace
        self._running: list[StreamingQuery] = []

    def feed(self, name: str) -> DataFrame:
        return self.inputs.stream(name, self.pace.batch_bytes)

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        indexed_by: str | None = None,
    ) -> UpsertTable:
        return UpsertTable(self.outputs.table(name), schema, keys, indexed_by)

    def run_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last may be replayed."""

        def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_in_scope
        )
        self._start(writer, "batches").awaitTermination()

    def run_aggregate(
        self,
        aggregated_df: DataFrame,
        table: UpsertTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Upsert a streaming aggregation's updated groups into ``table`` in each micro-batch.

        ``transform`` converts those groups to table rows and must consume all of its input.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.write(transform(batch_df), batch_id)

        self.run_batches(aggregated_df, process_batch)
        return table.read()

    def append(self, stream_df: DataFrame, name: str) -> str:
        """Append a stream to a directory with Spark's exactly-once file sink and return the path.

        A polling query keeps running in the background; call ``wait`` to block on it.
        """
        path = (self.outputs.folder / name).path
        query = self._start(
            stream_df.writeStream.format("parquet").option("path", path), name
        )
        if self.pace.poll_seconds is None:
            query.awaitTermination()
        else:
            self._running.append(query)
        return path

    def wait(self) -> None:
        """Block until any query started by ``append`` ends or fails, then stop the others."""
        try:
            while self._running and not any(
                q.awaitTermination(1) for q in self._running
            ):
                continue
        finally:
            for query in self._running:
                query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, then restore the session config. The query keeps its own copy."""
        if self.pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.pace.poll_seconds} seconds")
        conf = self.spark.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_SETTINGS[key])
            return writer.start(
                checkpointLocation=(self.outputs.folder / "progress" / name).path
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
