"""Run a finite state machine over each key's ordered events in parallel.

A state is a single digit. An event's ``_move`` is a transition table encoded as a string: the digit at each
state's index is the next state. Transitions compose, so a long event log can use a parallel prefix scan instead
of a single task: the log is split into blocks by sequence number, each block is reduced to one transition, the
much shorter log of blocks is scanned recursively, and then each block is replayed from its initial state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.functions.text import quoted
from anteroom.scale.ordered import reorder_keys_for_sort
from anteroom.scale.skew import HeavyKeys, get_max_group_rows

_MAX_BLOCK_BITS = 12


def run_state_machine(
    events: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    default_state: int,
    heavy_keys: HeavyKeys,
) -> DataFrame:
    """Return each distinct event with ``_move`` replaced by its ``_before`` and ``_after`` states.

    ``seq_col`` is the integer column that orders a key's events; rows that share a value are duplicates.
    ``initial_states`` holds each key's initial state in ``_start``. Missing keys start in ``default_state``.
    """
    if not heavy_keys:
        return _fold_events(events, initial_states, keys, seq_col, default_state)
    regular_events, skewed_events = heavy_keys.split(events, [seq_col])
    min_seq, max_seq = skewed_events.agg(F.min(seq_col), F.max(seq_col)).first()
    seq_span = 0 if min_seq is None else max_seq - min_seq
    _, skewed_initial_states = heavy_keys.split(initial_states, keys)
    skewed_result = _fold_events_in_blocks(
        skewed_events, skewed_initial_states, keys, seq_col, default_state, seq_span
    )
    return _fold_events(
        regular_events, initial_states, keys, seq_col, default_state
    ).unionByName(skewed_result)


def _fold_events(
    events: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    default_state: int,
) -> DataFrame:
    """Replay event logs that are known to be short. ``_trail`` holds the state history, latest first."""
    state_history_expr = f"""aggregate(_events, string(coalesce(_start, {default_state})),
        (trail, event) -> concat(substr(event._move, int(substr(trail, 1, 1)) + 1, 1), trail))"""
    return (
        _collect_sorted_events(events, keys, seq_col)
        .join(initial_states, list(keys), "left")
        .selectExpr(*keys, "_events", f"binary({state_history_expr}) AS _trail")
        .selectExpr(*keys, "_trail", "posexplode(_events) AS (_index, _event)")
        .selectExpr(
            *keys,
            "_event.*",
            "int(string(substr(_trail, -1 - _index, 1))) AS _before",
            "int(string(substr(_trail, -2 - _index, 1))) AS _after",
        )
        .drop("_move")
    )


def _fold_events_in_blocks(
    events: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    default_state: int,
    seq_span: int,
) -> DataFrame:
    """Replay event logs of any length in blocks. Sequence numbers must differ by at most ``seq_span``."""
    block_bits = max(
        1,
        min(_MAX_BLOCK_BITS, get_max_group_rows(events.sparkSession).bit_length() - 1),
    )
    if seq_span <= 2**block_bits:
        return _fold_events(events, initial_states, keys, seq_col, default_state)
    block_keys = [*keys, "_block"]
    events = events.withColumn("_block", F.shiftright(seq_col, block_bits))
    block_transition_expr = """aggregate(_events, substr('0123456789', 1, length(_events[0]._move)),
        (move, event) -> translate(move, '0123456789', event._move))"""
    blocks = _collect_sorted_events(
        events.select(*block_keys, seq_col, "_move"), block_keys, seq_col
    ).selectExpr(*keys, "_block AS _serial", f"{block_transition_expr} AS _move")
    block_initial_states = _fold_events_in_blocks(
        blocks,
        initial_states,
        keys,
        "_serial",
        default_state,
        (seq_span >> block_bits) + 1,
    ).selectExpr(*keys, "_serial AS _block", "_before AS _start")
    return _fold_events(
        events, block_initial_states, block_keys, seq_col, default_state
    ).drop("_block")


def _collect_sorted_events(
    events: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Collect each key's events into a sorted ``_events`` array, deduplicating map-side before the shuffle."""
    payload_cols = [
        quoted(column) for column in events.columns if column not in (*keys, seq_col)
    ]
    event_fields = ", ".join([seq_col, *payload_cols])
    return events.groupBy(reorder_keys_for_sort(events, keys)).agg(
        F.expr(f"sort_array(collect_set(struct({event_fields}))) AS _events")
    )
