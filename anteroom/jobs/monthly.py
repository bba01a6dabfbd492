"""Incrementally update a flat table with one run per month of received commands."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.times import month_start
from anteroom.operators.flat_replay import replay_commands, tracked, tracked_after
from anteroom.operators.tables import align_columns, union_tables, upsert
from anteroom.rules import COMMAND_COLUMNS, KEY, SCORES, STATES
from anteroom.scale.lineage import (
    materialize_to_disk,
    checkpoint_with_partitioning,
    new_scratch_path,
    scratch_scope,
)
from anteroom.scale.skew import HeavyKeys
from anteroom.sources import schemas
from anteroom.sources.outputs import Output, Run, PartitionedTable

type _ByMonth = dict[date, DataFrame]

_PROGRESS_SCHEMA = """run_month date, run_number int, received bigint,
    approved bigint, unapproved bigint, spam bigint, deleted bigint"""

# Target rows per partition, small enough for a task to sort full records in memory.
_PARTITION_ROWS = 250_000


class MonthlyReplay:
    """Incremental command replay in monthly batches.

    Each run's ``records`` match a full replay, in ``seq`` order, of all commands received through its month.
    A run resumes from the ``scores`` written by the previous run. Only records with out-of-order commands are
    replayed from their original row in ``records``, so that input must not change between runs.
    """

    def __init__(self, records: DataFrame, types: ContentTypes, folder: str | None):
        self._original = schemas.validate_schema(records, schemas.RECORDS, "records")
        self._types = types
        self._output = Output(records.sparkSession, folder)

    def catch_up(self, commands: DataFrame, through: date = date.max) -> None:
        """Process pending months, oldest first, up to and including ``through``.

        A month that has received more commands since its run is reprocessed, along with all later months.
        """
        schemas.validate_schema(
            commands, f"{schemas.COMMANDS}, received_at timestamp_ntz", "commands"
        )
        # Both results have only one row per month, so they are safe to collect to the driver.
        command_counts = dict(
            commands.groupBy(month_start("received_at"))
            .agg(F.count_distinct("seq"))
            .collect()
        )
        completed = {row.run_month: row for row in self.progress().collect()}
        stale_months = [
            month
            for month, count in command_counts.items()
            if month not in completed or count > completed[month].received
        ]
        start_month = min(stale_months, default=date.max)
        up_to_date_months = [month for month in completed if month < start_month]
        previous_run = (
            self._output.run(completed[max(up_to_date_months)].run_number)
            if up_to_date_months
            else None
        )
        months = sorted(
            month for month in command_counts if start_month <= month <= through
        )
        if not months:
            return

        log = self._types.unversioned(commands).select(
            *COMMAND_COLUMNS, month_start("received_at").alias("_month")
        )
        heavy_keys = HeavyKeys(log, KEY)
        record_count = self._original.count()
        base_records = self._by_key(record_count) if len(months) > 1 else self._original
        scores = (
            previous_run.read("scores") if previous_run else tracked(self._original)
        )
        with scratch_scope(self._output.spark):
            commands_by_month, resets_by_month = self._divided(
                scores, log, months, heavy_keys
            )
            for month in months:
                with scratch_scope(self._output.spark), self._output.new_run() as run:
                    score_updates = self._decided(
                        scores,
                        commands_by_month[month],
                        resets_by_month[month],
                        heavy_keys,
                    )
                    merged_scores = align_columns(
                        upsert(scores, score_updates, KEY), scores
                    )
                    counts = self._store_scores(
                        run, merged_scores, record_count
                    ).selectExpr(
                        f"DATE '{month}' AS run_month",
                        f"{run.number} AS run_number",
                        f"{command_counts[month]}L AS received",
                        "*",
                    )
                    progress = (
                        previous_run.read("progress").unionByName(counts)
                        if previous_run
                        else counts
                    )
                    run.write(
                        records=PartitionedTable(
                            self._records(base_records, run.read("scores"))
                        ),
                        progress=progress.coalesce(1),
                    )
                previous_run, scores = run, run.read("scores")

    def records(self) -> DataFrame:
        """Return the records as of the last completed run."""
        return (
            self._output.read("records") if self._output.numbers() else self._original
        )

    def progress(self) -> DataFrame:
        """Return counts for each completed month: commands received, records per state and cumulative deletions."""
        if self._output.numbers():
            return self._output.read("progress")
        return schemas.create_empty_df(self._output.spark, _PROGRESS_SCHEMA)

    def _divided(
        self,
        scores: DataFrame,
        log: DataFrame,
        months: list[date],
        heavy_keys: HeavyKeys,
    ) -> tuple[_ByMonth, _ByMonth]:
        """Return, by month, the commands to replay and the original rows of records that need a full replay."""
        new_commands = log.filter(F.col("_month").between(months[0], months[-1]))
        out_of_order = materialize_to_disk(
            _find_out_of_order_records(scores, new_commands)
        )
        affected_commands = heavy_keys.join(
            log.withColumnRenamed("_month", "_received"), out_of_order, "inner", ["seq"]
        )
        pending_commands = new_commands.unionByName(
            align_columns(affected_commands.filter("_received < _month"), new_commands)
        )
        return _materialize_by_month(pending_commands, months), _materialize_by_month(
            tracked(self._original).join(out_of_order, KEY), months
        )

    def _decided(
        self,
        scores: DataFrame,
        commands: DataFrame,
        reset_scores: DataFrame,
        heavy_keys: HeavyKeys,
    ) -> DataFrame:
        """Replay one month's commands and return the resulting tracked rows of the records they target."""
        incremental_keys = (
            commands.select(KEY).distinct().join(reset_scores, KEY, "left_anti")
        )
        initial_scores = materialize_to_disk(
            scores.join(incremental_keys, KEY, "left_semi").unionByName(reset_scores)
        )
        steps = replay_commands(
            initial_scores.filter("_present"), commands, self._types, heavy_keys
        )
        return materialize_to_disk(tracked_after(initial_scores, steps, self._types))

    def _by_key(self, record_count: int) -> DataFrame:
        """Repartition and sort the original records by key once, so that each run only shuffles its scores."""
        parallelism = self._output.spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, ceil(record_count / _PARTITION_ROWS))
        return checkpoint_with_partitioning(
            self._original.repartition(num_partitions, *KEY).sortWithinPartitions(*KEY)
        )

    def _records(self, base_records: DataFrame, scores: DataFrame) -> DataFrame:
        """Build the full records table, joining in scores only for records affected by commands."""
        score_updates = scores.filter("_last_seq IS NOT NULL").select(
            *KEY, F.struct("_present", *SCORES).alias("_now")
        )
        joined = base_records.join(score_updates.hint("merge"), KEY, "left").filter(
            "_now._present IS NOT FALSE"
        )
        current_scores = {
            score: F.expr(f"nvl2(_now, _now.{score}, {score})") for score in SCORES
        }
        return align_columns(joined.withColumns(current_scores), self._original)

    def _store_scores(
        self, run: Run, scores: DataFrame, record_count: int
    ) -> DataFrame:
        """Write a run's scores and return the per-state counts observed during the write, plus ``deleted``."""
        observation = Observation()
        state_metrics = (
            F.expr(f"count_if(_present AND state = '{state}')").alias(state)
            for state in STATES
        )
        run.write(
            scores=align_columns(
                self._types.classify(scores).observe(observation, *state_metrics),
                scores,
            )
        )
        counts = {state: observation.get[state] for state in STATES}
        counts["deleted"] = record_count - sum(counts.values())
        return run.spark.range(1).selectExpr(
            *(f"{count}L AS {name}" for name, count in counts.items())
        )


def _find_out_of_order_records(scores: DataFrame, new_commands: DataFrame) -> DataFrame:
    """Return each record key and ``_month`` with a ``seq`` at or below the record's high-water mark.

    The high-water mark is the record's highest ``seq`` in ``scores`` or any earlier month.
    """
    seq_ranges = new_commands.groupBy(*KEY, "_month").agg(
        F.expr("min(seq) AS _first_seq"), F.expr("max(seq) AS _last_seq")
    )
    stored_seqs = scores.filter("_last_seq IS NOT NULL").select(*KEY, "_last_seq")
    prior_months_window = (
        Window.partitionBy(KEY)
        .orderBy(F.asc_nulls_first("_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = union_tables([seq_ranges, stored_seqs]).withColumn(
        "_reached", F.max("_last_seq").over(prior_months_window)
    )
    return high_water_marks.filter("_reached >= _first_seq").select(*KEY, "_month")


def _materialize_by_month(df: DataFrame, months: list[date]) -> _ByMonth:
    """Write rows to scratch storage in one pass, partitioned by ``_month``, and return a DataFrame per month."""
    scratch = Output(df.sparkSession, new_scratch_path(df.sparkSession))
    schema = df.drop("_month").schema
    scratch.append("rows", df, partition_by=["_month"])
    return {month: scratch.read_all(schema, f"rows/_month={month}") for month in months}
