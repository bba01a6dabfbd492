"""Streaming job that applies commands to flat records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.jobs.handlers import Handlers, dispatch_calls
from anteroom.operators import flat_replay
from anteroom.operators.tables import to_upsert_changes, align_columns, union_tables
from anteroom.rules import KEY, SCORES
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import OrderedGroups, max_agg
from anteroom.scale.skew import HeavyKeys, broadcast_or_salted_join
from anteroom.sources import schemas
from anteroom.streaming.base import StreamJob, Writes
from anteroom.streaming.tables import AppendOnlyTable


class CommandStream(StreamJob):
    """Applies each command once, keeps the flat table up to date, and records outcomes and state changes.

    A command is marked ``late`` and quarantined if one with a higher ``seq`` arrived first for the same record,
    either in an earlier micro-batch or earlier by ``arrival_order`` in the same one. Record state is kept in a
    stored table because Spark's state store would send all commands for a hot key to a single task. Commands
    update only ``scores``, so the other columns are stored once, in ``content``, and read only for handlers.

    Handlers are called before the micro-batch commits, so they may receive the same ``seq`` again after a crash.
    """

    def __init__(
        self,
        records: DataFrame,
        content_types: ContentTypes,
        folder: str | None,
        arrival_order: Sequence[str] = ("received_at", "seq"),
        handlers: Handlers | None = None,
    ):
        super().__init__(records.sparkSession, folder)
        self._types = content_types
        self._arrival_order = list(arrival_order)
        self._handlers = handlers
        self._initial = schemas.validate_schema(records, schemas.RECORDS, "records")
        self._scores = self._stored("scores", KEY, flat_replay.tracked(records))
        self._content = self._stored("content", KEY, records.drop(*SCORES))
        base_schema = f"seq bigint, {schemas.KEYS}"
        self._outcomes = AppendOnlyTable(
            self.output, "outcomes", f"{base_schema}, outcome string"
        )
        self._state_changes = AppendOnlyTable(
            self.output,
            "state_changes",
            f"{base_schema}, old_state string, new_state string",
        )
        self._late = AppendOnlyTable(
            self.output, "late", schemas.SITE_TABLES["commands"]
        )

    def records(self) -> DataFrame:
        """Return the flat table as of the last committed micro-batch."""
        return align_columns(
            self._content.read().join(self._scores.read().filter("_present"), KEY),
            self._initial,
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every command processed so far."""
        return self._outcomes.read()

    def state_changes(self) -> DataFrame:
        """Return all state changes recorded so far."""
        return self._state_changes.read()

    def late_commands(self) -> DataFrame:
        """Return the late commands quarantined for manual review."""
        return self._late.read()

    def _prepare(self, commands_df: DataFrame) -> DataFrame:
        return self._types.unversioned(commands_df).dropDuplicates(["seq"])

    def _process(self, batch_df: DataFrame) -> Writes:
        commands_df = self._read_once(batch_df)
        scores_df = self._scores.read_records(commands_df)
        outcomes_df = materialize_to_disk(self._answer(commands_df, scores_df))
        steps_df = outcomes_df.filter("outcome <> 'late'")
        if self._handlers:
            records_df = broadcast_or_salted_join(
                self._content.around(scores_df),
                scores_df.select(*KEY, *SCORES),
                KEY,
                "inner",
                KEY,
            )
            dispatch_calls(
                materialize_to_disk(
                    flat_replay.handler_calls(records_df, steps_df, self._types)
                ),
                self._handlers,
            )
        return {
            self._outcomes: outcomes_df,
            self._late: outcomes_df.filter("outcome = 'late'"),
            self._state_changes: flat_replay.state_change_steps(steps_df),
            self._scores: to_upsert_changes(
                flat_replay.tracked_after(scores_df, steps_df, self._types)
            ),
        }

    def _answer(self, commands_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        heavy_keys = HeavyKeys(commands_df, KEY)
        joined_df = heavy_keys.join(
            commands_df, scores_df.select(*KEY, "_last_seq"), "left", ["seq"]
        )
        if self._arrival_order != ["seq"]:
            ordered_groups = OrderedGroups(
                joined_df, KEY, self._arrival_order, like=commands_df
            )
            joined_df = ordered_groups.running(
                _last_seq=max_agg("greatest(seq, _last_seq)")
            ).rows
        on_time_df = align_columns(
            joined_df.filter("(_last_seq > seq) IS NOT TRUE"), commands_df
        )
        late_df = align_columns(
            joined_df.filter("_last_seq > seq"), commands_df
        ).withColumn("outcome", F.lit("late"))
        return union_tables(
            [
                flat_replay.replay_commands(
                    scores_df.filter("_present"), on_time_df, self._types, heavy_keys
                ),
                late_df,
            ]
        )
