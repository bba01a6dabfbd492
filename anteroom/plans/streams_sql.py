"""DuckDB SQL for the expected results of the queries in ``streams`` after all input has been processed."""

from anteroom.plans.shared_sql import (
    COMMAND_NAMES,
    EDIT_LOG,
    FLAT_CTE,
    FLAT_COMMANDS,
    REQUESTS_CTE,
    VERSION_COMMAND_LOG,
    WRITES_CTE,
    build_flat_replay_cte,
    build_heads_sql,
    scored,
    state,
    build_version_replay_cte,
)

STREAM_STATE_CHANGES = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT seq, item_type, id, found_state AS old_state, new_state FROM steps WHERE found_state <> new_state
"""

STREAM_LATE_COMMANDS = f"""
WITH RECURSIVE arrivals AS (
    SELECT *, seq < max(seq) OVER (PARTITION BY item_type, id ORDER BY received_at, seq) AS late FROM {FLAT_COMMANDS}),
{build_flat_replay_cte("(FROM arrivals WHERE NOT late)")}
SELECT seq, item_type, id, outcome FROM steps
UNION ALL
SELECT seq, item_type, id, 'late' FROM arrivals WHERE late
"""

STREAM_RECONCILE = f"""
WITH RECURSIVE {build_version_replay_cte(EDIT_LOG)}
SELECT store, item_type, id, version, title, spam_score, moderation_score FROM {build_heads_sql('replayed')}
"""

STREAM_VERSIONED_DECISIONS = f"""
WITH RECURSIVE {build_version_replay_cte(VERSION_COMMAND_LOG)}
SELECT seq, item_type, id, old_live, new_live FROM version_steps WHERE old_live IS DISTINCT FROM new_live
"""

STREAM_SUBMISSION_INTAKE = f"""
WITH {WRITES_CTE}
SELECT item_type, state, count(*) AS records, count(*) FILTER (is_new) AS new_records
FROM {scored('written')} GROUP BY ALL
"""

STREAM_DECISION_RATES = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', ts) AS hour_start,
       CASE WHEN id IS NULL THEN 'malformed' WHEN status = 'ok' THEN command ELSE 'invalid_command' END AS category,
       count(*) AS requests, max(ts) AS last_ts
FROM requests GROUP BY ALL
"""

STREAM_MODERATOR_SESSIONS = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY moderator_id ORDER BY ts, seq) > INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM commands WHERE moderator_id IS NOT NULL))
SELECT moderator_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS sent,
       count(*) FILTER (command = 'isspam') AS spam_marks
FROM (SELECT *, count(nullif(opens, false)) OVER (PARTITION BY moderator_id ORDER BY ts, seq) AS session FROM gaps)
GROUP BY moderator_id, session
"""

STREAM_REVIEW_DEADLINES = f"""
SELECT e.seq AS edit_seq, e.item_type, e.id, c.seq AS command_seq, command,
       (epoch_us(c.ts) - epoch_us(e.ts)) // 1000000 AS wait_seconds
FROM (FROM revision_edits WHERE action = 'new_version') e
LEFT JOIN (FROM commands WHERE command IN {COMMAND_NAMES}) c
    ON c.item_type = e.item_type AND c.id = e.id AND c.ts BETWEEN e.ts AND e.ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY c.ts, c.seq) = 1
"""

STREAM_SPAM_BURSTS = f"""
WITH {FLAT_CTE}
SELECT author_id, window_start, count(*) FILTER (state = 'spam') AS spam_records, count(*) AS records
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, created) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM flat WHERE author_id IS NOT NULL AND created IS NOT NULL)
GROUP BY ALL HAVING spam_records >= 3
"""

STREAM_USER_VOTES = f"""
WITH {FLAT_CTE},
standing AS (
    SELECT item_type, id, arg_max(vote, vote_id) AS vote
    FROM user_votes WHERE user_id IS NOT NULL AND vote IN (1, -1, 0) GROUP BY item_type, id, user_id),
counted AS (
    SELECT item_type, id, count(*) FILTER (vote = 1) AS votes_for, count(*) FILTER (vote = -1) AS votes_against
    FROM standing GROUP BY ALL)
SELECT item_type, id, votes_for, votes_against, voted AS moderation_score, state AS old_state,
       {state(moderation_score="voted")} AS new_state
FROM (SELECT *, coalesce(moderation_score, 0) + (votes_for - votes_against) AS voted
      FROM flat JOIN counted USING (item_type, id))
"""
