"""DuckDB SQL reference implementations of the queries in ``activity``."""

from anteroom.plans.shared_sql import COMMAND_NAMES, FLAT_CTE, build_flat_replay_cte

_PERIODS_CTE = f"""{build_flat_replay_cte()},
periods AS (
    SELECT item_type, id, row_number() OVER record AS period, state, ts AS valid_from, lead(ts) OVER record AS valid_to
    FROM (SELECT item_type, id, 0 AS n, state, created AS ts FROM flat
          UNION ALL SELECT item_type, id, n, new_state, ts FROM steps WHERE found_state IS DISTINCT FROM new_state)
    WINDOW record AS (PARTITION BY item_type, id ORDER BY n)
    QUALIFY state IS NOT NULL)"""

STATE_HISTORY = f"WITH RECURSIVE {_PERIODS_CTE} FROM periods"

DAILY_QUEUE_FLOW = f"""
WITH RECURSIVE {_PERIODS_CTE}
SELECT *, (sum(entered - departed) OVER (PARTITION BY state ORDER BY day NULLS FIRST))::BIGINT AS balance
FROM (SELECT day, state, count(*) FILTER (enters) AS entered, count(*) FILTER (NOT enters) AS departed
      FROM (SELECT valid_from::DATE AS day, state, true AS enters FROM periods
            UNION ALL SELECT valid_to::DATE, state, false FROM periods WHERE valid_to IS NOT NULL)
      GROUP BY ALL)
"""

TIME_TO_FIRST_DECISION = f"""
WITH {FLAT_CTE},
firsts AS (
    SELECT item_type, id, arg_min(ts, seq) AS decided_at
    FROM commands JOIN flat USING (item_type, id)
    WHERE command IN {COMMAND_NAMES}
      AND if(expected_state = 'approved_if_latest', 'approved', expected_state) IN ('any', state)
    GROUP BY ALL)
SELECT item_type, state, records, decided, waits[(len(waits) + 1) // 2] AS median_wait,
       waits[(9 * len(waits) + 9) // 10] AS p90_wait, waits[-1] AS max_wait
FROM (SELECT item_type, state, count(*) AS records, count(decided_at) AS decided,
             list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
      FROM (SELECT *, floor((epoch_us(decided_at) - epoch_us(created)) / 1e6)::BIGINT AS wait
            FROM flat LEFT JOIN firsts USING (item_type, id))
      GROUP BY ALL)
"""

MODERATOR_SCORECARD = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT moderator_id, date_trunc('week', ts)::DATE AS week, count(*) AS sent,
       count(*) FILTER (outcome = 'applied') AS applied,
       count(*) FILTER (outcome = 'applied' AND command = 'delete') AS deleted,
       count(*) FILTER (found_state <> new_state AND new_state = 'approved') AS to_approved,
       count(*) FILTER (found_state <> new_state AND new_state = 'unapproved') AS to_unapproved,
       count(*) FILTER (found_state <> new_state AND new_state = 'spam') AS to_spam,
       count(DISTINCT (item_type, id)) AS records
FROM steps GROUP BY ALL
"""

OVERTURNED_DECISIONS = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT seq, item_type, id, moderator_id, found_state AS old_state, new_state,
       lead(seq) OVER record AS undo_seq, lead(moderator_id) OVER record AS undo_moderator_id
FROM steps WHERE found_state <> new_state
WINDOW record AS (PARTITION BY item_type, id ORDER BY seq)
QUALIFY lead(new_state) OVER record = found_state
"""

STALE_COMMAND_CAUSES = f"""
WITH RECURSIVE {build_flat_replay_cte()}
SELECT stale.seq, stale.item_type, stale.id, stale.expected_state, stale.found_state,
       cause.seq AS cause_seq, cause.moderator_id = stale.moderator_id AS same_moderator
FROM (FROM steps WHERE outcome = 'state_mismatch') stale
ASOF LEFT JOIN (FROM steps WHERE found_state <> new_state) cause
    ON cause.item_type = stale.item_type AND cause.id = stale.id AND cause.seq < stale.seq
"""
