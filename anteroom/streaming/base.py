"""Base class for streaming jobs: startup, checkpoint recovery and micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from anteroom.scale.lineage import materialize_to_disk, new_scratch_path, scratch_scope
from anteroom.session import settings
from anteroom.sources.outputs import Output, Run, side_by_side
from anteroom.streaming.tables import (
    CHECKPOINT,
    ID_RANGE,
    AppendOnlyTable,
    StoredTable,
    count_committed_batches,
)

type Writes = dict[AppendOnlyTable | StoredTable, DataFrame]

# Late or duplicate rows can arrive after any delay, so state never expires. RocksDB keeps it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job whose micro-batches write rows to append-only tables and changes to stored tables.

    Spark's checkpoint in the output directory is the single source of truth for which batches are committed.
    All stored tables therefore advance together, and an interrupted batch is simply rerun.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None):
        self.output = Output(spark, folder)
        self._tables: dict[str, StoredTable] = {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query in the background.

        ``every`` is a trigger interval such as ``1 minute``. If omitted, process all available input and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        if self.output.names_in() and not self.output.has(CHECKPOINT):
            raise FileExistsError(
                f"{self.output.folder} is not empty, but has no checkpoint to resume from"
            )
        writer = (
            self._prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.folder}/_checkpoint")
            .foreachBatch(self._publish)
            .trigger(**trigger)
        )
        with settings(self.output.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all input that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()
        return self

    def snapshot(self, folder: str | None = None, names: Sequence[str] = ()) -> Run:
        """Publish a snapshot of the named stored tables (default: all) as plain tables with one row per key.

        All tables are read as of the same micro-batch, even while the stream is running. The run number is the
        committed batch count, so calling this again before the next commit writes nothing. ``folder`` must be
        used only for these snapshots.
        """
        tables = {name: self._tables[name] for name in names or self._tables}
        target = Output(self.output.spark, folder)
        batch_count = count_committed_batches(self.output)
        if batch_count not in target.numbers():
            with target.new_run(batch_count) as run:
                run.write(
                    **{name: table.read(batch_count) for name, table in tables.items()}
                )
        run = target.run(batch_count)
        if not all(map(run.has, tables)):
            raise FileExistsError(f"{run.folder} was published with other tables")
        return run

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_process``."""
        return stream_df

    @abstractmethod
    def _process(self, batch_df: DataFrame) -> Writes:
        """Return the rows or changes to write to each table for one micro-batch."""

    def _read_once(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful batch and read it back in the job's session, where adaptive execution applies."""
        scratch_path = new_scratch_path(self.output.spark)
        return self.output.spark.read.schema(
            materialize_to_disk(batch_df, scratch_path).schema
        ).parquet(scratch_path)

    def _stored(
        self,
        name: str,
        keys: Sequence[str],
        initial: DataFrame | str,
        ranges: str = ID_RANGE,
    ) -> StoredTable:
        """Register a stored table. Its initial rows are written by the first micro-batch."""
        self._tables[name] = StoredTable(self.output, name, keys, initial, ranges)
        return self._tables[name]

    def _publish(self, batch_df: DataFrame, number: int) -> None:
        with scratch_scope(self.output.spark):
            batch_writes = [
                partial(table.add, df, number)
                for table, df in self._process(batch_df).items()
            ]
            initial_writes = [
                table.store_initial for table in self._tables.values() if number == 0
            ]
            side_by_side(self.output.spark, [*batch_writes, *initial_writes])
