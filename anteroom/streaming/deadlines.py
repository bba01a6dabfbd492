"""Match each new version with the first command on the same record within 24 hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.functions.text import sql_list
from anteroom.functions.times import seconds_between
from anteroom.operators.tables import to_upsert_changes, union_tables
from anteroom.rules import COMMANDS, KEY
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import OrderedGroups, min_agg
from anteroom.scale.skew import broadcast_or_salted_join
from anteroom.sources import schemas
from anteroom.streaming.base import StreamJob, Writes
from anteroom.streaming.tables import (
    StoredTable,
    count_committed_batches,
    week_number_sql,
)

_EVENT_SCHEMA = (
    f"seq bigint, {schemas.KEYS}, ts timestamp_ntz, is_command boolean, command string"
)
_RESPONSE_SCHEMA = f"edit_seq bigint, {schemas.KEYS}, ts timestamp_ntz, command_seq bigint, command string, wait_seconds bigint"


class ReviewDeadlines(StreamJob):
    """Reads the edit and command streams and stores each new version with its first response, if any.

    A stream-stream join would pair every edit of a hot key with every command for that key, and would need a
    watermark that drops late rows. Instead, the streams are merged in event-time order, and a response is
    recomputed whenever a command arrives that could be an earlier match.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self._answers = self._stored(
            "answers", ["edit_seq"], _RESPONSE_SCHEMA, week_number_sql("ts")
        )
        self._commands = self._stored(
            "commands", ["seq"], _EVENT_SCHEMA, week_number_sql("ts")
        )

    def answers(self) -> DataFrame:
        """Return every new version so far with its earliest known response, or nulls if it has none."""
        return self._answers.read()

    def _prepare(self, edits: DataFrame, commands: DataFrame) -> DataFrame:
        new_versions = edits.filter("action = 'new_version'").selectExpr(
            "seq", *KEY, "ts", "false AS is_command"
        )
        valid_commands = commands.filter(f"command IN ({sql_list(COMMANDS)})")
        return union_tables(
            [
                new_versions,
                valid_commands.selectExpr(
                    "seq", *KEY, "ts", "true AS is_command", "command"
                ),
            ]
        )

    def _process(self, batch: DataFrame) -> Writes:
        new_events = materialize_to_disk(batch.distinct())
        events = (
            self._with_stored_neighbours(new_events)
            if count_committed_batches(self.output)
            else new_events
        )
        commands = new_events.filter("is_command")
        return {
            self._answers: to_upsert_changes(_find_first_responses(events)),
            self._commands: to_upsert_changes(commands),
        }

    def _with_stored_neighbours(self, new_events: DataFrame) -> DataFrame:
        """Add stored edits that may match a new command, and stored commands that may match those or the new edits."""
        commands = new_events.filter("is_command")
        stored_edits = _filter_by_event_days(self._answers, commands, -1)
        stored_edits = stored_edits.selectExpr(
            "edit_seq AS seq", *KEY, "ts", "false AS is_command"
        )
        edits = materialize_to_disk(
            union_tables([new_events.filter("NOT is_command"), stored_edits])
        )
        stored_commands = _filter_by_event_days(self._commands, edits, 1)
        return materialize_to_disk(
            union_tables([edits, commands, stored_commands]).distinct()
        )


def _filter_by_event_days(
    table: StoredTable, events: DataFrame, day_offset: int
) -> DataFrame:
    """Return rows that match an event's record key and fall on its date or on that date plus ``day_offset``."""
    lookup_keys = events.selectExpr(
        *KEY, f"explode(array(date(ts), date_add(date(ts), {day_offset}))) AS day"
    ).distinct()
    candidates = table.around(lookup_keys.selectExpr("day AS ts")).selectExpr(
        "*", "date(ts) AS day"
    )
    return broadcast_or_salted_join(
        candidates, lookup_keys, [*KEY, "day"], "left_semi", ["ts"]
    ).drop("day")


def _find_first_responses(events: DataFrame) -> DataFrame:
    return (
        OrderedGroups(events, KEY, ["ts", "is_command", "seq"])
        .after(following=min_agg("IF(is_command, struct(ts, seq, command), NULL)"))
        .rows.filter("NOT is_command")
        .withColumn(
            "answer",
            F.expr("IF(following.ts <= ts + INTERVAL 24 HOURS, following, NULL)"),
        )
        .selectExpr("seq AS edit_seq", *KEY, "ts", "answer")
        .withColumn("wait_seconds", seconds_between("ts", "answer.ts"))
        .selectExpr("* EXCEPT (answer)", "answer.seq AS command_seq", "answer.command")
    )
