"""Reports on record and moderator activity over time, derived from a command replay.

``steps`` is the output of ``replay_commands`` for a log with ``ts`` and ``moderator_id``. Where a function
accepts ``like``, pass that log to sample group sizes without running the replay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import is_visible_in_view
from anteroom.functions.text import sql_list
from anteroom.functions.times import seconds_between, week_start
from anteroom.operators.flat_replay import state_change_steps
from anteroom.rules import COMMANDS, KEY, STATES
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.ordered import OrderedGroups, max_agg, min_agg, sum_agg

_STATE_CHANGED = "found_state IS DISTINCT FROM new_state"


def state_periods(
    records: DataFrame,
    steps: DataFrame,
    types: ContentTypes,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return each record's contiguous state periods, numbered from 1. An open period has a null ``valid_to``."""
    initial_df = types.classify(records).selectExpr(
        *KEY, "bigint(NULL) AS seq", "state", "created AS ts"
    )
    transitions_df = steps.filter(_STATE_CHANGED).selectExpr(
        *KEY, "seq", "new_state AS state", "ts"
    )
    return (
        OrderedGroups(initial_df.unionByName(transitions_df), KEY, ["seq"], like)
        .numbered("period")
        .after(next_move=min_agg("struct(seq, ts)"))
        .rows.filter("state IS NOT NULL")
        .selectExpr(
            *KEY, "period", "state", "ts AS valid_from", "next_move.ts AS valid_to"
        )
    )


def daily_flow(records: DataFrame, steps: DataFrame, types: ContentTypes) -> DataFrame:
    """Count the records entering and leaving each state per day, with a running ``balance``."""
    creations_df = types.classify(records).selectExpr(
        "date(created) AS day", "state", "true AS enters"
    )
    transitions_df = steps.filter(_STATE_CHANGED).selectExpr(
        "date(ts) AS day",
        "stack(2, found_state, false, new_state, true) AS (state, enters)",
    )
    # After aggregation each state has one row per day, so the date range bounds the window partition size.
    running_window = Window.partitionBy("state").orderBy("day")
    return (
        creations_df.unionByName(transitions_df.filter("state IS NOT NULL"))
        .groupBy("day", "state")
        .agg(
            F.expr("count_if(enters) AS entered"),
            F.expr("count_if(NOT enters) AS departed"),
        )
        .withColumn("balance", F.expr("sum(entered - departed)").over(running_window))
    )


def weekly_scorecards(steps: DataFrame) -> DataFrame:
    """Count commands sent and applied, their effects, and the distinct records targeted, per moderator and week."""
    return steps.groupBy("moderator_id", week_start("ts").alias("week")).agg(
        F.expr("count(*) AS sent"),
        F.expr("count_if(outcome = 'applied') AS applied"),
        F.expr("count_if(outcome = 'applied' AND command = 'delete') AS deleted"),
        *(
            F.expr(
                f"count_if(found_state <> new_state AND new_state = '{state}') AS to_{state}"
            )
            for state in STATES
        ),
        F.expr("count(DISTINCT item_type, id) AS records"),
    )


def reverted_changes(steps: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return state changes that were reverted by the record's next state change, with the reverting command."""
    return (
        OrderedGroups(state_change_steps(steps), KEY, ["seq"], like)
        .after(undo=min_agg("struct(seq, moderator_id, new_state)"))
        .rows.filter("undo.new_state = old_state")
        .selectExpr(
            "* EXCEPT (undo)",
            "undo.seq AS undo_seq",
            "undo.moderator_id AS undo_moderator_id",
        )
    )


def stale_commands(steps: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return commands rejected for a state mismatch, each with the latest prior state change as its likely cause."""
    relevant_df = steps.filter("outcome = 'state_mismatch' OR found_state <> new_state")
    return (
        OrderedGroups(relevant_df, KEY, ["seq"], like)
        .before(
            cause=max_agg("IF(outcome = 'applied', struct(seq, moderator_id), NULL)")
        )
        .rows.filter("outcome = 'state_mismatch'")
        .selectExpr(
            "* EXCEPT (cause)",
            "cause.seq AS cause_seq",
            "cause.moderator_id = moderator_id AS same_moderator",
        )
    )


def waiting_times(
    records: DataFrame, commands: DataFrame, types: ContentTypes
) -> DataFrame:
    """Compute exact quantiles of the seconds until a record's first effective command, per type and stored state.

    That command applies to the record's stored state, so no replay is needed: the log is reduced to the
    first command per record for each possible state.
    """
    valid_df = commands.filter(f"command IN ({sql_list(COMMANDS)})")
    seq = F.col("seq")
    first_commands_df = valid_df.groupBy(KEY).agg(
        *(
            F.min_by(
                "ts", F.when(is_visible_in_view("expected_state", f"'{state}'"), seq)
            ).alias(state)
            for state in STATES
        )
    )
    decided_at_sql = (
        "CASE state "
        + " ".join(f"WHEN '{state}' THEN {state}" for state in STATES)
        + " END"
    )
    group_cols = ["item_type", "state"]
    histogram_df = (
        types.classify(records)
        .join(first_commands_df, KEY, "left")
        .groupBy(*group_cols, seconds_between("created", decided_at_sql).alias("wait"))
        .agg(
            F.expr("count(*) AS records"), F.expr(f"count({decided_at_sql}) AS decided")
        )
    )
    wait_count = sum_agg("nvl2(wait, records, 0)")
    return (
        OrderedGroups(checkpoint_rows(histogram_df), group_cols, ["wait"])
        .running(up_to=wait_count)
        .after(longer=wait_count)
        .rows.groupBy(group_cols)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(decided) AS decided"),
            F.expr(
                "min(wait) FILTER (WHERE 2 * up_to >= up_to + longer) AS median_wait"
            ),
            F.expr(
                "min(wait) FILTER (WHERE 10 * up_to >= 9 * (up_to + longer)) AS p90_wait"
            ),
            F.expr("max(wait) AS max_wait"),
        )
    )
