"""Maintain version histories from streams of edits and commands.

Live falls back to an older version when the current one is deleted or loses approval, so the latest versions are
not enough state. These jobs store the full ``history`` and a narrow ``scores`` table of version keys and scores. Each
micro-batch is replayed on ``scores`` and reads full rows only for the key ranges of versions it changes or publishes.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.stages import (
    get_head_versions,
    get_live_versions,
    get_stage_versions,
)
from anteroom.operators.tables import (
    apply_changes,
    to_upsert_changes,
    filter_by_record_keys,
    align_columns,
    union_tables,
)
from anteroom.operators.version_replay import (
    VersionReplay,
    command_entries,
    edit_entries,
    replay_versions,
)
from anteroom.rules import KEY, SCORES, VERSION_KEY
from anteroom.scale.lineage import materialize_to_disk, parked_and_counted
from anteroom.scale.skew import broadcast_or_salted_join
from anteroom.sources import schemas
from anteroom.streaming.base import StreamJob, Writes
from anteroom.streaming.tables import ID_RANGE, AppendOnlyTable


class _HistoryStream(StreamJob):
    """Applies log entries that arrive in ascending ``seq`` order, skipping duplicates.

    An entry is rejected as ``late`` if an earlier micro-batch contained a higher ``seq`` for the same record.
    """

    def __init__(self, history: DataFrame, types: ContentTypes, folder: str | None):
        super().__init__(history.sparkSession, folder)
        schemas.validate_schema(history, schemas.HISTORY, "history")
        self._types = types
        self._history = self._stored(
            "history", VERSION_KEY, history, f"{ID_RANGE} + version DIV 1024"
        )
        self._scores = self._stored(
            "scores", VERSION_KEY, history.select(*VERSION_KEY, *SCORES)
        )
        self._progress = self._stored(
            "progress", KEY, f"{schemas.KEYS}, last_seq bigint"
        )
        self._outcomes = AppendOnlyTable(
            self.output,
            "outcomes",
            f"seq bigint, {schemas.VERSION_KEYS}, outcome string",
        )

    def history(self) -> DataFrame:
        """Return the history as of the last committed micro-batch."""
        return self._history.read()

    def outcomes(self) -> DataFrame:
        """Return the outcome of every entry processed so far."""
        return self._outcomes.read()

    @abstractmethod
    def _consequences(self, replay: VersionReplay, changes: DataFrame) -> Writes:
        """Return the writes to derived tables, given the replay on the affected records' scores and the changed rows."""

    def _process(self, batch: DataFrame) -> Writes:
        entries = self._read_once(batch)
        with_last_seq = broadcast_or_salted_join(
            entries, self._progress.read_records(entries), KEY, "left", ["seq"]
        )
        rejected = with_last_seq.filter("last_seq > seq").selectExpr(
            "seq", *KEY, "'late' AS outcome"
        )
        late_outcomes, (late_count,) = parked_and_counted(rejected, "true")
        on_time = entries
        if late_count:
            on_time = materialize_to_disk(
                align_columns(
                    with_last_seq.filter("(last_seq > seq) IS NOT TRUE"), entries
                )
            )

        replay = replay_versions(
            self._scores.read_records(on_time), on_time, self._types, all_named=True
        ).computed()
        source_versions = self._history.around(
            replay.patches.selectExpr("id", "source_version AS version")
        )
        changes = materialize_to_disk(replay.changes(source_versions))
        return {
            self._outcomes: union_tables([replay.steps, late_outcomes]),
            self._history: changes,
            self._scores: changes,
            self._progress: to_upsert_changes(
                on_time.groupBy(KEY).agg(F.max("seq").alias("last_seq"))
            ),
            **self._consequences(replay, changes),
        }


class VersionCommandStream(_HistoryStream):
    """Applies commands to versioned records and reports each change of the live version."""

    def __init__(self, history: DataFrame, types: ContentTypes, folder: str | None):
        super().__init__(history, types, folder)
        schema = f"seq bigint, {schemas.KEYS}, old_live bigint, new_live bigint"
        self._live_changes = AppendOnlyTable(self.output, "live_changes", schema)

    def live_changes(self) -> DataFrame:
        """Return every command so far that changed its record's live version."""
        return self._live_changes.read()

    def _prepare(self, commands: DataFrame) -> DataFrame:
        return command_entries(commands, self._types).dropDuplicates(["seq"])

    def _consequences(self, replay: VersionReplay, changes: DataFrame) -> Writes:
        return {
            self._live_changes: replay.steps.filter(
                "old_live IS DISTINCT FROM new_live"
            )
        }


class EditStream(_HistoryStream):
    """Applies edits and keeps the history, Stage and Live tables in sync after every micro-batch."""

    def __init__(self, history: DataFrame, types: ContentTypes, folder: str | None):
        super().__init__(history, types, folder)
        self._stores = {
            "stage": self._stored("stage", KEY, get_stage_versions(history)),
            "live": self._stored("live", KEY, get_live_versions(history, types)),
        }

    def stage(self) -> DataFrame:
        """Return the Stage table as of the last committed micro-batch."""
        return self._stores["stage"].read()

    def live(self) -> DataFrame:
        """Return the Live table as of the last committed micro-batch."""
        return self._stores["live"].read()

    def _prepare(self, edits: DataFrame) -> DataFrame:
        return edit_entries(edits).dropDuplicates(["seq"])

    def _consequences(self, replay: VersionReplay, changes: DataFrame) -> Writes:
        changed_heads = materialize_to_disk(self._moved_heads(replay.history, changes))
        # Rewritten versions are already in `changes`, so read the history only for heads that fell back to an unchanged one.
        lookup_keys = changed_heads.filter("NOT _rewritten").select(VERSION_KEY)
        fallbacks = broadcast_or_salted_join(
            self._history.around(lookup_keys),
            lookup_keys,
            VERSION_KEY,
            "left_semi",
            VERSION_KEY,
        )
        full_rows = changed_heads.join(
            union_tables([changes, fallbacks]), VERSION_KEY, "left"
        )
        head_changes = materialize_to_disk(
            full_rows.withColumn("_deleted", F.expr("version IS NULL"))
        )
        return {
            table: head_changes.filter(F.col("_store") == store)
            for store, table in self._stores.items()
        }

    def _moved_heads(self, scores: DataFrame, changes: DataFrame) -> DataFrame:
        """Return, per ``_store``, records whose head was ``_rewritten`` or changed ``version`` (null if none remains)."""
        existing = scores.withColumn("_rewritten", F.lit(False))
        updates = changes.withColumn("_rewritten", F.lit(True))
        new_heads = get_head_versions(
            apply_changes(existing, updates.dropna(subset=KEY), VERSION_KEY),
            self._types,
        )
        old_heads = get_head_versions(scores, self._types).selectExpr(
            *KEY, "_store", "version AS _old_version"
        )
        return (
            new_heads.join(old_heads, [*KEY, "_store"], "full")
            .filter("_rewritten OR NOT version <=> _old_version")
            .select(*VERSION_KEY, "_store", "_rewritten")
        )
