"""Segmented scan for replaying the logs of skewed records, which have too many entries or versions for one task.

An entry that deletes Stage exposes an older version, which makes later entries depend on all preceding ones. In logs
with commands, so does an edit that changes an older version's approval, since that may change Live. The segment up to
the next such entry is processed in parallel, regardless of its length: state transitions are composed in blocks, and
prefix sums number the new versions and identify the live one. At a segment boundary, a bounded batch is folded
sequentially using only the versions it could need, and then the scan resumes with the next segment.

Each log is also split after every ``delete_all`` into independent generations (the ``life`` column). All generations
of all skewed records are processed together, aligned by each entry's ``_offset`` within its generation.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.functions.standings import APPROVED, DELETED, apply_transition_sql
from anteroom.operators.tables import union_tables, upsert
from anteroom.operators.version_fold import fold_logs
from anteroom.rules import KEY
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.machines import run_state_machine
from anteroom.scale.ordered import OrderedGroups, max_agg, sum_agg
from anteroom.scale.skew import HeavyKeys, broadcast_or_salted_join, lookup_join

ITERATION_ROWS_SETTING = "spark.anteroom.replayTurnRows"
DEFAULT_ITERATION_ROWS = 50_000
GROWTH_FACTOR = 8

_GENERATION_KEY = [*KEY, "life"]
_GENERATION_VERSION_KEY = [*_GENERATION_KEY, "version"]
_CURRENT_STAGE_EXPR = "coalesce(_stage + _added, nullif(_added, 0))"
_IDENTITY_TRANSITION = "".join(map(str, range(DELETED + 1)))


def scan_logs(
    versions: DataFrame,
    entries: DataFrame,
    order_cols: Sequence[str],
    has_commands: bool,
) -> list[DataFrame]:
    """Return the ``fold_logs`` result as several DataFrames, with each entry's ``position`` in its record's log.

    Scanning is wasted work when a segment turns out to be short. While that keeps happening, the range folded before
    the next scan doubles, and lookahead is capped at ``GROWTH_FACTOR`` times the last segment or fold length.
    """
    batch_size = int(
        entries.sparkSession.conf.get(
            ITERATION_ROWS_SETTING, str(DEFAULT_ITERATION_ROWS)
        )
    )
    log = materialize_to_disk(_assign_positions(entries, order_cols))
    max_offset, has_named_versions = log.selectExpr(
        "coalesce(max(_offset), 0)", "bool_or(aim = 'named')"
    ).first()
    scan_segment = _scan_edit_segment
    if has_commands:
        scan_segment = (
            _scan_mixed_segment if has_named_versions else _scan_command_segment
        )
    progress = _ScanProgress(versions.withColumn("life", F.lit(0).cast("long")), 0)
    lookahead, fold_length = max_offset, 0
    while progress.done < max_offset:
        start = progress.done
        if max_offset - start > batch_size:
            stop = min(start + lookahead, max_offset)
            steps = materialize_to_disk(
                scan_segment(
                    progress.versions(), _filter_offset_range(log, start, stop)
                )
            )
            stop = steps.selectExpr(
                f"coalesce(min(_offset) FILTER (WHERE _falls_back) - 1, {stop})"
            ).first()[0]
            if stop > start:
                progress.advance(
                    _filter_offset_range(steps, start, stop).drop("_falls_back"), stop
                )
        segment_length = progress.done - start
        if segment_length < lookahead and progress.done < max_offset:
            fold_length = (
                batch_size if segment_length >= fold_length else 2 * fold_length
            )
            progress.fold(log, min(progress.done + fold_length, max_offset), batch_size)
        lookahead = GROWTH_FACTOR * max(segment_length, fold_length)
    return progress.traces


class _ScanProgress:
    """Tracks the replay ``traces`` up to offset ``done`` and the resulting version states."""

    def __init__(self, versions: DataFrame, start_offset: int):
        self.traces: list[DataFrame] = []
        self.done = start_offset
        self._versions, self._applied = versions, 0

    def advance(self, steps: DataFrame, stop: int) -> None:
        self.traces.append(steps)
        self.done = stop

    def versions(self) -> DataFrame:
        for steps in self.traces[self._applied :]:
            latest_state = F.expr(
                f"max_by({apply_transition_sql('found')}, position) AS standing"
            )
            updates = (
                steps.filter("version IS NOT NULL")
                .groupBy(_GENERATION_VERSION_KEY)
                .agg(latest_state)
            )
            self._versions = materialize_to_disk(
                upsert(self._versions, updates, _GENERATION_VERSION_KEY).filter(
                    f"standing <> {DELETED}"
                )
            )
        self._applied = len(self.traces)
        return self._versions

    def fold(self, log: DataFrame, stop: int, batch_size: int) -> None:
        """Fold the log in batches up to offset ``stop``.

        Searching the full history for each batch's candidate versions would take quadratic time. Long ranges are
        therefore split recursively into a few chunks, each of which searches only its parent range's candidates.
        """
        pending = _filter_offset_range(log, self.done, stop)
        candidates = _select_candidate_versions(self.versions(), pending)
        if stop - self.done <= batch_size:
            self.advance(
                materialize_to_disk(
                    fold_logs(candidates, pending, _GENERATION_KEY, ["position"]).drop(
                        "_index"
                    )
                ),
                stop,
            )
            return
        sub_scan = _ScanProgress(materialize_to_disk(candidates), self.done)
        chunk_size = batch_size * ceil((stop - self.done) / batch_size / GROWTH_FACTOR)
        while sub_scan.done < stop:
            sub_scan.fold(log, min(sub_scan.done + chunk_size, stop), batch_size)
        self.advance(materialize_to_disk(union_tables(sub_scan.traces)), stop)


def _assign_positions(entries: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate entries and assign each a ``position``. ``life`` is the position of the preceding ``delete_all``."""
    ordered = OrderedGroups(
        materialize_to_disk(entries.dropDuplicates(["kind", "seq"])), KEY, order_cols
    )
    numbered = (
        ordered.numbered().before(life=max_agg("IF(aim = 'all', position, NULL)")).rows
    )
    return numbered.fillna({"life": 0}).withColumn("_offset", F.expr("position - life"))


def _filter_offset_range(log: DataFrame, start: int, stop: int) -> DataFrame:
    return log.filter(f"_offset > {start} AND _offset <= {stop}")


def _scan_mixed_segment(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Extend ``_scan_command_segment`` to handle edits that target any version.

    Results are valid until ``_falls_back`` is set, which also happens when an edit changes an older version's approval.
    Until then, edits to older versions do not affect commands, so they are deferred while the other entries are
    scanned. Each version they target is then replayed as an independent state machine.
    """
    deferred_expr = f"IF(aim = 'named' AND NOT named <=> {_CURRENT_STAGE_EXPR}, move, NULL) AS _aside"
    noop_cols = {
        "aim": F.expr("nvl2(_aside, 'stage', aim)"),
        "move": F.expr(f"nvl2(_aside, '{_IDENTITY_TRANSITION}', move)"),
    }
    masked_entries = materialize_to_disk(
        _with_stage_version(versions, entries)
        .selectExpr(*entries.columns, deferred_expr)
        .withColumns(noop_cols)
    )
    steps = materialize_to_disk(
        _scan_command_segment(versions, masked_entries).withColumn(
            "version", F.expr("nvl2(_aside, named, version)")
        )
    )
    deferred_edits = steps.filter("_aside IS NOT NULL")

    # The other steps' resulting states are already known, so model them as constant transitions.
    transition_expr = f"coalesce(_aside, repeat(string({apply_transition_sql('found')}), {DELETED + 1})) AS _move"
    transitions = steps.selectExpr(*_GENERATION_VERSION_KEY, "_offset", transition_expr)
    events = materialize_to_disk(
        broadcast_or_salted_join(
            transitions,
            deferred_edits.select(_GENERATION_VERSION_KEY).distinct(),
            _GENERATION_VERSION_KEY,
            "left_semi",
            ["_offset"],
        )
    )
    initial_states = versions.selectExpr(*_GENERATION_VERSION_KEY, "standing AS _start")
    replayed = run_state_machine(
        events,
        initial_states,
        _GENERATION_VERSION_KEY,
        "_offset",
        DELETED,
        HeavyKeys(events, _GENERATION_VERSION_KEY),
    )
    resolved_edits = (
        deferred_edits.join(
            replayed.select(*_GENERATION_KEY, "_offset", "_before"),
            [*_GENERATION_KEY, "_offset"],
            "left",
        )
        .withColumns(
            {
                "aim": F.lit("named"),
                "move": F.col("_aside"),
                "found": F.expr(f"coalesce(_before, {DELETED})"),
            }
        )
        .withColumn(
            "_falls_back",
            F.expr(
                f"(found = {APPROVED}) <> ({apply_transition_sql('found')} = {APPROVED})"
            ),
        )
    )
    return union_tables([steps.filter("_aside IS NULL"), resolved_edits]).drop(
        "_aside", "_before"
    )


def _scan_command_segment(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute replay steps for commands, new versions and edits to Stage.

    Results are valid until an entry deletes Stage, which sets ``_falls_back``. Until then, Stage is an independent
    state machine whose version number follows from a running count of new versions. Older approved versions form a
    stack. Adding a version pushes the previous Stage if it was approved. While Stage is not approved, a command on
    Live targets the top of the stack and may pop it.
    """
    stage_exprs = "max(version) AS _stage", "max_by(standing, version) AS _start"
    stage_versions = materialize_to_disk(
        versions.groupBy(_GENERATION_KEY).agg(*map(F.expr, stage_exprs))
    )
    heavy_keys = HeavyKeys(entries, _GENERATION_KEY)
    replayed = run_state_machine(
        entries.withColumn("_move", F.col("move")),
        stage_versions.drop("_stage"),
        _GENERATION_KEY,
        "_offset",
        DELETED,
        heavy_keys,
    )
    targets_older = f"aim = 'live' AND _before <> {APPROVED}"
    stack_delta_expr = f"""CASE WHEN aim = 'new' AND _before = {APPROVED} THEN 1
                      WHEN {targets_older} AND {apply_transition_sql(str(APPROVED))} <> {APPROVED} THEN -1 ELSE 0 END"""
    with_deltas = materialize_to_disk(
        heavy_keys.join(replayed, stage_versions, "left", ["_offset"]).withColumn(
            "_growth", F.expr(stack_delta_expr)
        )
    )
    with_levels = materialize_to_disk(
        OrderedGroups(with_deltas, _GENERATION_KEY, ["_offset"])
        .before(_added=sum_agg("int(aim <=> 'new')"), _grown=sum_agg("_growth"))
        .rows.withColumn("_top", F.expr(_CURRENT_STAGE_EXPR))
        .withColumn("_level", F.expr(f"_grown - int(_start <=> {APPROVED})"))
    )
    version_expr = f"CASE WHEN aim = 'new' THEN coalesce(_top, 0) + 1 WHEN {targets_older} THEN _older ELSE _top END"
    deletes_stage = f"aim <> 'all' AND _before <> {DELETED} AND _after = {DELETED}"
    return with_levels.join(
        _track_older_approved_versions(versions, with_levels),
        [*_GENERATION_KEY, "_offset"],
    ).selectExpr(
        *entries.columns,
        f"{version_expr} AS version",
        f"IF({targets_older}, nvl2(_older, {APPROVED}, {DELETED}), _before) AS found",
        f"_before <> {DELETED} AS existed",
        f"IF(_before = {APPROVED}, _top, _older) AS old_live",
        f"IF(_after = {APPROVED}, {version_expr}, _older_after) AS new_live",
        f"{deletes_stage} AS _falls_back",
    )


def _track_older_approved_versions(
    versions: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the top of the approved-version stack before and after the entry at each ``_offset``.

    ``_level`` is the stack pointer before the entry, and ``_growth`` is its change. Each level holds the last version
    pushed to it, or else a stored version: the highest at level 0, the others at negative levels. Levels below those
    are empty, so popping an empty stack needs no special case. Levels are computed independently.
    """
    approved = OrderedGroups(
        versions.filter(f"standing = {APPROVED}"), _GENERATION_KEY, ["version"]
    ).after(_newer=sum_agg("1"))
    initial_stack = approved.rows.selectExpr(
        *_GENERATION_KEY, "-_newer AS _level", "0L AS _offset", "version AS _pushed"
    )
    stack_accesses = entries.withColumn(
        "_shift", F.expr("explode(array_distinct(array(0, _growth)))")
    ).selectExpr(
        *_GENERATION_KEY,
        "_level + _shift AS _level",
        "_offset",
        "IF(_shift = 1, _top, NULL) AS _pushed",
        "_shift",
        "_growth",
    )
    # Version numbers only increase within a segment, so the last one pushed is the maximum.
    return (
        OrderedGroups(
            materialize_to_disk(union_tables([initial_stack, stack_accesses])),
            [*_GENERATION_KEY, "_level"],
            ["_offset"],
        )
        .running(_held=max_agg("_pushed"))
        .rows.filter("_offset > 0")
        .groupBy(*_GENERATION_KEY, "_offset")
        .agg(
            F.expr("max(_held) FILTER (WHERE _shift = 0) AS _older"),
            F.expr("max(_held) FILTER (WHERE _shift = _growth) AS _older_after"),
        )
    )


def _scan_edit_segment(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute replay steps for a log that contains only edits.

    Results are valid until an edit deletes the highest version, which sets ``_falls_back``. Until then, version numbers
    are never reused, so a version exists from its creation until the first delete that targets it.
    """
    numbered = materialize_to_disk(
        _with_stage_version(versions, entries)
        .withColumn("_top", F.expr("coalesce(_stage, 0) + _added"))
        .withColumn(
            "version",
            F.expr("CASE WHEN aim = 'new' THEN _top WHEN named <= _top THEN named END"),
        )
    )
    events = numbered.selectExpr(
        *_GENERATION_VERSION_KEY,
        "aim = 'new' AS _made",
        "IF(action = 'delete_version', _offset, NULL) AS _deleted_at",
    )
    lifespans = (
        union_tables(
            [events, versions.selectExpr(*_GENERATION_VERSION_KEY, "true AS _made")]
        )
        .groupBy(_GENERATION_VERSION_KEY)
        .agg(
            F.expr("bool_or(_made) AS _made"), F.expr("min(_deleted_at) AS _deleted_at")
        )
    )
    exists_expr = "IF(aim = 'new', _stage IS NOT NULL OR _added > 1, _made AND _offset <= coalesce(_deleted_at, _offset))"
    return lookup_join(
        numbered, lifespans, _GENERATION_VERSION_KEY, "left", ["_offset"]
    ).selectExpr(
        *entries.columns,
        "version",
        f"IF({exists_expr}, {APPROVED}, {DELETED}) AS found",
        "boolean(NULL) AS existed",
        "bigint(NULL) AS old_live",
        "bigint(NULL) AS new_live",
        "action = 'delete_version' AND named = _top AS _falls_back",
    )


def _with_stage_version(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the generation's initial Stage version (``_stage``) and a running count of new versions (``_added``)."""
    stage_versions = versions.groupBy(_GENERATION_KEY).agg(
        F.expr("max(version) AS _stage")
    )
    with_counts = (
        OrderedGroups(entries, _GENERATION_KEY, ["_offset"])
        .running(_added=sum_agg("int(aim = 'new')"))
        .rows
    )
    return HeavyKeys(entries, _GENERATION_KEY).join(
        with_counts, stage_versions, "left", ["_offset"]
    )


def _select_candidate_versions(versions: DataFrame, pending: DataFrame) -> DataFrame:
    """Select the versions that the pending entries reference, or that could become Stage or Live during their replay.

    Except for ``delete_all``, each entry affects one version. After d deletes, Stage is therefore new or among the
    d + 1 highest versions. After c changes, Live is new, changed, or among the c + 1 highest approved versions.
    """
    change_counts = pending.groupBy(_GENERATION_KEY).agg(
        F.expr("count_if(action IN ('delete', 'delete_version')) AS _deletes"),
        F.expr("count_if(aim <> 'new') AS _changes"),
    )
    with_counts = materialize_to_disk(
        lookup_join(versions, change_counts, _GENERATION_KEY, "inner", ["version"])
    )
    referenced = (
        pending.filter("aim = 'named'")
        .selectExpr(*_GENERATION_KEY, "named AS version", "true AS _named")
        .distinct()
    )
    return (
        OrderedGroups(with_counts, _GENERATION_KEY, ["version"])
        .after(
            _newer=sum_agg("1"), _newer_approved=sum_agg(f"int(standing = {APPROVED})")
        )
        .rows.join(referenced, _GENERATION_VERSION_KEY, "left")
        .filter(
            f"_named OR _newer <= _deletes OR (standing = {APPROVED} AND _newer_approved <= _changes)"
        )
        .select(*_GENERATION_VERSION_KEY, "standing")
    )
