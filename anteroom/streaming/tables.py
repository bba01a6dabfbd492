"""Parquet tables for streaming jobs, where each micro-batch appends a ``batch=<number>`` partition.

Files are never overwritten, renamed or deleted. Retries are idempotent: a batch reads state only from earlier batches,
so a retry produces the same rows and appends only those that the interrupted attempt did not write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anteroom.operators.tables import (
    apply_changes,
    filter_by_record_keys,
    align_columns,
)
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import top_n_per_group
from anteroom.sources.outputs import Output
from anteroom.sources.schemas import create_empty_df

CHECKPOINT = "_checkpoint"
ID_RANGE = "id DIV 1024"

RANGES_PER_FOLDER = 256
BATCHES_PER_ROLLUP = 16
_MAX_LISTED_RANGES = 10_000


def week_number_sql(time_col: str) -> str:
    """Return SQL for the week number since the epoch, used as the range id of tables where recent rows change."""
    return f"unix_date(date({time_col})) DIV 7"


def count_committed_batches(output: Output) -> int:
    """Return the number of committed micro-batches, which is also the id of the next or running batch."""
    return max(
        (
            int(name) + 1
            for name in output.names_in(f"{CHECKPOINT}/commits")
            if name.isdigit()
        ),
        default=0,
    )


class AppendOnlyTable:
    """An append-only table in ``<output>/<name>``. Each row corresponds to one log entry and is keyed by its ``seq``."""

    def __init__(self, output: Output, name: str, schema: str):
        self._output = output
        self._name = name
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._output.read_all(self._schema, self._name)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's rows."""
        self._output.append(
            f"{self._name}/batch={batch_id}", df.to(self._schema), ["seq"]
        )


class StoredTable:
    """A keyed merge-on-read table in ``<output>/<name>``: an ``initial`` snapshot plus each micro-batch's ``changes``.

    Reads return the latest row per key unless it is ``_deleted``, so a batch writes only changed rows, however scattered
    they are. ``ranges`` is a SQL expression for a numeric range id that is constant for a key and shared by adjacent
    keys. Files are sorted by range id, and the snapshot is range-partitioned on it, so the partition count grows with
    the table. Pass a schema string as ``initial`` to start with an empty table.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        keys: Sequence[str],
        initial: DataFrame | str,
        ranges: str = ID_RANGE,
    ):
        self._output = output
        self._name = name
        self._keys = list(keys)
        self._range = F.expr(f"bigint({ranges})").alias("_range")
        self._starts_empty = isinstance(initial, str)
        self._initial = (
            create_empty_df(output.spark, initial) if self._starts_empty else initial
        )

    def read(self, num_batches: int | None = None) -> DataFrame:
        """Return the table after the first ``num_batches`` committed micro-batches (default: all)."""
        return self._current(
            (
                count_committed_batches(self._output)
                if num_batches is None
                else num_batches
            ),
            None,
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Return a superset of the current rows in ``df``'s ranges. Prunes partitions unless there are too many ranges."""
        if not (num_batches := count_committed_batches(self._output)):
            return self._initial
        ranges = [
            range_id
            for (range_id,) in df.select(self._range)
            .dropna()
            .distinct()
            .take(_MAX_LISTED_RANGES + 1)
        ]
        return self._current(
            num_batches, ranges if len(ranges) <= _MAX_LISTED_RANGES else None
        )

    def read_records(self, record_keys: DataFrame) -> DataFrame:
        """Materialize and return the current rows for the given record keys."""
        return materialize_to_disk(
            filter_by_record_keys(self.around(record_keys), record_keys)
        )

    def store_initial(self) -> None:
        """Write the initial snapshot so that the table no longer depends on its source."""
        if not self._starts_empty:
            partition_expr = F.expr(f"_range DIV {RANGES_PER_FOLDER}")
            snapshot = self._initial.select("*", self._range).withColumn(
                "key_range", partition_expr
            )
            sorted_snapshot = snapshot.hint(
                "rebalance", "key_range"
            ).sortWithinPartitions("key_range", "_range")
            self._output.append(
                f"{self._name}/initial", sorted_snapshot, self._keys, ["key_range"]
            )

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes, one row per key. Must be called for every batch if the table ever changes.

        Every 16th batch also compacts the last 16 batches into a rollup, every 256th the last 256, and so on. This
        keeps the number of directories to read logarithmic in the number of batches.
        """
        df = align_columns(changes, self._initial, "_deleted").select(
            "*", self._range, F.lit(batch_id).alias("_batch")
        )
        self._write(df.to(self._change_schema), range(batch_id, batch_id + 1))
        if len(rollup_span := _get_batch_ranges(batch_id + 1)[-1]) > 1:
            input_spans = [
                span
                for span in _get_batch_ranges(batch_id)
                if span.start >= rollup_span.start
            ]
            self._write(
                self._latest(
                    self._changes_in(*input_spans, range(batch_id, batch_id + 1))
                ),
                rollup_span,
            )

    @property
    def _change_schema(self) -> StructType:
        return (
            self._initial.schema.toNullable()
            .add("_deleted", "boolean")
            .add("_range", "long")
            .add("_batch", "long")
        )

    def _current(self, num_batches: int, ranges: list[int] | None) -> DataFrame:
        if not num_batches:
            return self._initial
        predicate, paths = "true", [f"{self._name}/initial"]
        if ranges is not None:
            predicate = f"_range IN ({', '.join(f'{range_id}L' for range_id in ranges) or 'NULL'})"
            paths = sorted(
                {
                    f"{paths[0]}/key_range={_get_range_partition(range_id)}"
                    for range_id in ranges
                }
            )
        initial = self._output.read_all(
            self._initial.schema.toNullable().add("_range", "long"), *paths
        )
        changes = self._latest(
            self._changes_in(*_get_batch_ranges(num_batches)).filter(predicate)
        )
        return apply_changes(
            initial.filter(predicate).drop("_range"), changes, self._keys
        )

    def _changes_in(self, *spans: range) -> DataFrame:
        return self._output.read_all(self._change_schema, *map(self._folder, spans))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return top_n_per_group(changes, self._keys, [F.desc("_batch")]).drop("_rank")

    def _write(self, changes: DataFrame, span: range) -> None:
        sorted_changes = changes.hint("rebalance", "_range").sortWithinPartitions(
            "_range"
        )
        self._output.append(self._folder(span), sorted_changes, self._keys)

    def _folder(self, span: range) -> str:
        if len(span) == 1:
            return f"{self._name}/changes/batch={span.start}"
        return f"{self._name}/rollups/batches={span.start}-{span[-1]}"


def _get_range_partition(range_id: int) -> int:
    """Return the partition for a range id, truncating towards zero to match SQL's ``DIV``."""
    return abs(range_id) // RANGES_PER_FOLDER * (-1 if range_id < 0 else 1)


def _get_batch_ranges(num_batches: int) -> list[range]:
    """Return the fewest rollups and single batches that cover the first ``num_batches`` batches, oldest first."""
    spans, size = [], 1
    while num_batches:
        while num_batches % (size * BATCHES_PER_ROLLUP) == 0:
            size *= BATCHES_PER_ROLLUP
        spans.insert(0, range(num_batches - size, num_batches))
        num_batches -= size
    return spans
