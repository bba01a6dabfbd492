"""DuckDB SQL reference implementations of the queries in ``decisions``."""

from anteroom.plans.shared_sql import (
    FLAT_CTE,
    FLAT_COMMANDS,
    REQUESTS_CTE,
    VERSIONED_TYPES,
    build_flat_replay_cte,
    state,
    build_version_replay_cte,
)


def _build_bulk_decision_sql(
    command: str, spam_score: str, moderation_score: str
) -> str:
    return f"""
WITH {FLAT_CTE}
SELECT * EXCLUDE (s, m), {state()} AS new_state
FROM (SELECT item_type, id, command IS NOT NULL AS targeted,
             if(targeted, {spam_score}, spam_score) AS spam_score,
             if(targeted, {moderation_score}, moderation_score) AS moderation_score, state AS old_state, s, m
      FROM flat LEFT JOIN (SELECT DISTINCT item_type, id, command FROM commands WHERE command = '{command}')
      USING (item_type, id))
"""


BULK_APPROVE = _build_bulk_decision_sql("approve", "0", "m")
BULK_UNAPPROVE = _build_bulk_decision_sql("unapprove", "spam_score", "0")
BULK_MARK_SPAM = _build_bulk_decision_sql("isspam", "s", "0")
BULK_MARK_HAM = _build_bulk_decision_sql("isham", "0", "moderation_score")

BULK_DELETE = """
SELECT item_type, id, parent_id, created, author_id, title
FROM submissions ANTI JOIN (FROM commands WHERE command = 'delete') USING (item_type, id)
"""

APPLY_COMMANDS = f"WITH RECURSIVE {build_flat_replay_cte()} FROM survivors"

COMMAND_OUTCOMES = f"WITH RECURSIVE {build_flat_replay_cte()} SELECT seq, item_type, id, outcome, found_state FROM steps"

STATE_CHANGES = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT seq, item_type, id, ts, moderator_id, command, found_state AS old_state, new_state
FROM steps WHERE found_state <> new_state
"""

NOTIFY_STATE_HANDLERS = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT seq, item_type, id, new_state, steps.spam_score, steps.moderation_score, author_id, title
FROM steps JOIN flat USING (item_type, id) WHERE found_state <> new_state AND has_handler
"""

# Each monthly snapshot is a full replay of all commands received by the end of that month.
RESUME_COMMAND_REPLAY = f"""
WITH RECURSIVE months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS run_month FROM commands),
received AS (FROM {FLAT_COMMANDS} JOIN months ON date_trunc('month', received_at) <= run_month),
{build_flat_replay_cte("received", "(SELECT *, unnest(ARRAY(FROM months)) AS run_month FROM flat)", "run_month, item_type, id")}
SELECT run_month, count(*) FILTER (state = 'approved') AS approved,
       count(*) FILTER (state = 'unapproved') AS unapproved, count(*) FILTER (state = 'spam') AS spam,
       (SELECT count(*) FROM submissions) - count(state) AS deleted
FROM months LEFT JOIN survivors USING (run_month)
GROUP BY run_month
"""

PARSE_COMMAND_PATHS = f"WITH {REQUESTS_CTE} FROM requests"

MODERATE_REQUEST_LOG = f"""
WITH RECURSIVE {REQUESTS_CTE},
sound AS (SELECT request_id AS seq, item_type, id, expected_state, command FROM requests WHERE id IS NOT NULL),
{build_flat_replay_cte(f"(FROM sound WHERE item_type NOT IN {VERSIONED_TYPES})")},
{build_version_replay_cte(f"FROM sound WHERE item_type IN {VERSIONED_TYPES}")}
SELECT seq AS request_id, outcome, old_state, new_state FROM version_steps
UNION ALL
SELECT seq, outcome, if(outcome = 'applied', found_state, NULL), if(outcome = 'applied', new_state, NULL) FROM steps
UNION ALL
SELECT request_id, 'malformed', NULL, NULL FROM requests WHERE id IS NULL
"""
