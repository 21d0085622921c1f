"""File-source streaming jobs, with support for replaying a raw table as a stream."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martkit.sizing import is_broadcastable
from martkit.sources.folders import ManagedFolder
from martkit.sources.raw import RAW_COLUMNS
from martkit.sources.warehouse import Warehouse

Sink = Callable[[Warehouse, DataFrame], DataStreamWriter]

NUM_DELIVERIES = 2


@dataclass(frozen=True)
class FileStream:
    """A streaming job that reads incoming Parquet files with the schema of raw table ``source``."""

    name: str
    source: str
    sink: Sink

    def start(
        self,
        warehouse: Warehouse,
        landing_path: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query from its last checkpoint.

        It triggers every ``trigger_interval`` if set, or else processes available files and stops.
        """
        reader = warehouse.spark.readStream.schema(RAW_COLUMNS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint = warehouse.root / "_checkpoints" / self.name
        writer = self.sink(warehouse, reader.parquet(landing_path)).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint.path)

    def drain(
        self,
        warehouse: Warehouse,
        landing_path: str,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        query = self.start(warehouse, landing_path, files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, warehouse: Warehouse) -> None:
        """Stream the entire raw table into a new warehouse as two file deliveries.

        The job processes the first two thirds in two micro-batches and stops, then resumes from
        its checkpoint to process the rest.
        """
        for _ in self.deliveries(warehouse):
            pass

    def deliveries(self, warehouse: Warehouse) -> Iterator[None]:
        """Run the replay incrementally, yielding after each of ``NUM_DELIVERIES`` deliveries."""
        source_df = warehouse.raw.read(self.source)
        replay_dir = ManagedFolder(warehouse.root, "replay")
        pending_dir = replay_dir / "waiting"
        landing_dir = replay_dir / "landing"
        tasks_per_batch = (
            1
            if is_broadcastable(source_df)
            else warehouse.spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(source_df.count() / (3 * tasks_per_batch))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            pending_dir.path
        )
        landing_dir.make_folder()

        files = [name for name in pending_dir.names() if name.endswith(".parquet")]
        first_delivery_size = len(files) - len(files) // 3
        for delivery in (files[:first_delivery_size], files[first_delivery_size:]):
            for name in delivery:
                (pending_dir / name).move_to(landing_dir / name)
            self.drain(
                warehouse,
                landing_dir.path,
                files_per_batch=math.ceil(first_delivery_size / 2),
            )
            yield


def foreach_batch_sink(process_batch: Callable[[Warehouse, DataFrame], None]) -> Sink:
    """Create a sink that calls ``process_batch`` on each micro-batch."""
    return foreach_batch_sink_with_id(
        lambda warehouse, df, batch_id: process_batch(warehouse, df)
    )


def foreach_batch_sink_with_id(
    process_batch: Callable[[Warehouse, DataFrame, int], None],
) -> Sink:
    """Create a ``foreachBatch`` sink that also passes the batch ID, which is stable on retry."""
    return lambda warehouse, df: df.writeStream.foreachBatch(
        partial(process_batch, warehouse)
    )
