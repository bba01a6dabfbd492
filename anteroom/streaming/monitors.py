"""Streaming aggregations that monitor endpoint, moderator and author activity.

Rows can arrive weeks late and must still be counted, so no watermark is used. Spark's state store holds
the aggregates, and each micro-batch upserts only the changed ones into the stored table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.requests import MALFORMED_CONDITION, parse_requests
from anteroom.operators.tables import to_upsert_changes, upsert
from anteroom.streaming.base import StreamJob, Writes
from anteroom.streaming.tables import StoredTable, week_number_sql


class _Monitor(StreamJob):
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        name: str,
        keys: Sequence[str],
        schema: str,
        ranges: str,
    ):
        super().__init__(spark, folder)
        self._table = self._stored(name, keys, schema, ranges)

    def table(self) -> DataFrame:
        """Return the result table as of the last committed micro-batch."""
        return self._table.read()

    def _process(self, batch: DataFrame) -> Writes:
        return {self._table: to_upsert_changes(self._read_once(batch))}


class RequestRates(_Monitor):
    """Counts requests per hourly tumbling window and category: a command, ``invalid_command`` or ``malformed``."""

    def __init__(self, spark: SparkSession, folder: str | None):
        schema = "hour_start timestamp_ntz, category string, requests bigint, last_ts timestamp_ntz"
        super().__init__(
            spark,
            folder,
            "hourly_counts",
            ["hour_start", "category"],
            schema,
            week_number_sql("hour_start"),
        )

    def _prepare(self, requests: DataFrame) -> DataFrame:
        category_sql = f"CASE WHEN {MALFORMED_CONDITION} THEN 'malformed' WHEN status = 'ok' THEN command ELSE status END"
        categorized = parse_requests(requests).selectExpr(
            "request_id", "ts", f"{category_sql} AS category"
        )
        return (
            categorized.dropDuplicates(["request_id"])
            .groupBy(F.window("ts", "1 hour"), "category")
            .agg(F.expr("count(*) AS requests"), F.expr("max(ts) AS last_ts"))
            .selectExpr("window.start AS hour_start", "category", "requests", "last_ts")
        )


class SpamBursts(_Monitor):
    """Emits an alert per author and 1-hour window (15-minute slide) with at least ``min_spam`` spam records."""

    def __init__(
        self,
        spark: SparkSession,
        types: ContentTypes,
        folder: str | None,
        min_spam: int = 3,
    ):
        schema = "author_id bigint, window_start timestamp_ntz, spam_records bigint, records bigint"
        super().__init__(
            spark,
            folder,
            "alerts",
            ["author_id", "window_start"],
            schema,
            week_number_sql("window_start"),
        )
        self._types = types
        self._least_spam = min_spam

    def _prepare(self, records: DataFrame) -> DataFrame:
        return (
            self._types.classify(
                records.filter("author_id IS NOT NULL AND created IS NOT NULL")
            )
            .groupBy("author_id", F.window("created", "1 hour", "15 minutes"))
            .agg(
                F.expr("count_if(state = 'spam') AS spam_records"),
                F.expr("count(*) AS records"),
            )
            .filter(f"spam_records >= {self._least_spam}")
            .selectExpr(
                "author_id", "window.start AS window_start", "spam_records", "records"
            )
        )


class ModeratorSessions(_Monitor):
    """Sessionizes each moderator's commands, starting a new session after a gap longer than ``gap_minutes``.

    Commands are pre-aggregated into tumbling windows (slots) of that length, which cannot span two sessions. Slots
    are then merged into sessions, so even the most active moderator costs one row per slot rather than per command.
    """

    _TOTALS = "session_start timestamp_ntz, session_end timestamp_ntz, sent bigint, spam_marks bigint"
    _SLOT_KEY = ["moderator_id", "slot"]
    _SESSION_KEY = ["moderator_id", "session_start"]

    def __init__(self, spark: SparkSession, folder: str | None, gap_minutes: int = 30):
        range_sql = "moderator_id DIV 64"
        super().__init__(
            spark,
            folder,
            "sessions",
            self._SESSION_KEY,
            f"moderator_id bigint, {self._TOTALS}",
            range_sql,
        )
        slot_schema = f"moderator_id bigint, slot timestamp_ntz, {self._TOTALS}"
        self._slots = self._stored("slots", self._SLOT_KEY, slot_schema, range_sql)
        self._gap = f"{gap_minutes} minutes"

    def _prepare(self, commands: DataFrame) -> DataFrame:
        moderator_commands = commands.select(
            "seq", "ts", "moderator_id", "command"
        ).dropna(subset="moderator_id")
        return (
            moderator_commands.dropDuplicates(["seq"])
            .groupBy("moderator_id", F.window("ts", self._gap))
            .agg(
                F.expr("min(ts) AS session_start"),
                F.expr("max(ts) AS session_end"),
                F.expr("count(*) AS sent"),
                F.expr("count_if(command = 'isspam') AS spam_marks"),
            )
            .selectExpr("* EXCEPT (window)", "window.start AS slot")
        )

    def _process(self, batch: DataFrame) -> Writes:
        slots = self._read_once(batch)

        def read_for_active_moderators(table: StoredTable) -> DataFrame:
            return table.around(slots).join(
                slots.select("moderator_id").distinct(), "moderator_id", "left_semi"
            )

        existing = read_for_active_moderators(self._table)
        sessions = self._chained(
            upsert(read_for_active_moderators(self._slots), slots, self._SLOT_KEY)
        )
        # A late command can shift a session's start or merge two sessions, so delete the stale keys.
        tombstones = existing.join(sessions, self._SESSION_KEY, "left_anti").withColumn(
            "_deleted", F.lit(True)
        )
        changes = to_upsert_changes(
            sessions.join(existing, existing.columns, "left_anti")
        ).unionByName(tombstones)
        return {self._slots: to_upsert_changes(slots), self._table: changes}

    def _chained(self, slots: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("moderator_id").orderBy("slot")
        gap_count = F.expr(
            f"count_if(session_start > previous_end + INTERVAL {self._gap})"
        )
        return (
            slots.withColumn("previous_end", F.lag("session_end").over(window_spec))
            .withColumn("session", gap_count.over(window_spec))
            .groupBy("moderator_id", "session")
            .agg(
                F.expr("min(session_start) AS session_start"),
                F.expr("max(session_end) AS session_end"),
                F.expr("sum(sent) AS sent"),
                F.expr("sum(spam_marks) AS spam_marks"),
            )
            .drop("session")
        )
