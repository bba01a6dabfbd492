"""DuckDB SQL reference implementations of the queries in ``edits``."""

from anteroom.plans.shared_sql import (
    EDIT_LOG,
    HEADS_CTE,
    HISTORY_CTE,
    VERSION_COMMAND_LOG,
    state,
    build_version_replay_cte,
)

_RESET_SCORE_EXPRS = (
    f"if(list_contains(set_fields, '{name}'), v.{name}, 0)"
    for name in ("spam_score", "moderation_score")
)

APPEND_VERSIONS = f"""
WITH RECURSIVE {build_version_replay_cte(f"{EDIT_LOG} WHERE action = 'new_version'")},
tops AS (
    SELECT item_type, id, max(version) AS top, arg_max_null(created, version) AS created FROM revisions GROUP BY ALL)
SELECT e.item_type, e.id, v.version, seq, author_id,
       if(top IS NULL, first(ts) OVER (PARTITION BY e.item_type, e.id ORDER BY seq), created) AS created,
       last_edited, v.title, v.body, v.spam_score, v.moderation_score, state, {state(*_RESET_SCORE_EXPRS)} AS reset_state
FROM (SELECT * EXCLUDE (s, m) FROM version_log LEFT JOIN tops USING (item_type, id)) e
JOIN replayed v ON v.item_type = e.item_type AND v.id = e.id AND v.version = coalesce(top, 0) + n
"""

UPDATE_VERSIONS = f"""
WITH RECURSIVE {build_version_replay_cte(f"{EDIT_LOG} WHERE action = 'update'")}
SELECT item_type, id, version, title, body, spam_score, moderation_score, last_edited, updates,
       old_state, state AS new_state
FROM replayed
JOIN (SELECT item_type, id, version, count(*) AS updates FROM version_log GROUP BY ALL) USING (item_type, id, version)
JOIN (SELECT item_type, id, version, state AS old_state FROM history) USING (item_type, id, version)
"""

DELETE_VERSIONS = f"""
WITH {HISTORY_CTE}
SELECT item_type, id, count(*) FILTER (gone) AS versions_deleted, count(*) FILTER (NOT gone) AS versions_left,
       max(version) AS old_stage, max(version) FILTER (state = 'approved') AS old_live,
       max(version) FILTER (NOT gone) AS new_stage, max(version) FILTER (state = 'approved' AND NOT gone) AS new_live
FROM (SELECT *, EXISTS (FROM revision_edits e WHERE e.item_type = h.item_type AND e.id = h.id
                        AND (action = 'delete_all' OR (action = 'delete_version' AND e.version = h.version))) AS gone
      FROM history h)
GROUP BY ALL HAVING bool_or(gone)
"""

BULK_APPROVE_DRAFTS = f"""
WITH {HEADS_CTE}
SELECT item_type, id, version, old_live, author_id, title, 0::DOUBLE AS spam_score, m AS moderation_score
FROM heads
SEMI JOIN (FROM commands WHERE command = 'approve') USING (item_type, id)
LEFT JOIN (SELECT item_type, id, version AS old_live FROM heads WHERE store = 'live') USING (item_type, id)
WHERE store = 'stage' AND state = 'unapproved' AND kind = 'versioned'
"""

APPLY_REVISION_EDITS = f"""
WITH RECURSIVE {build_version_replay_cte(EDIT_LOG)}
SELECT item_type, id, version, title, body, spam_score, moderation_score, last_edited, is_stage, is_live FROM replayed
"""

APPLY_VERSIONED_COMMANDS = f"""
WITH RECURSIVE {build_version_replay_cte(VERSION_COMMAND_LOG)}
SELECT item_type, id, version, spam_score, moderation_score, state, is_stage, is_live FROM replayed
"""

REPLAY_EDITS_AND_DECISIONS = f"""
WITH RECURSIVE {build_version_replay_cte(f"{EDIT_LOG} UNION ALL BY NAME {VERSION_COMMAND_LOG}", "ts, action IS NULL, seq")}
SELECT item_type, id, version, title, spam_score, moderation_score, state, is_stage, is_live FROM replayed
"""

VERSIONED_COMMAND_OUTCOMES = f"""
WITH RECURSIVE {build_version_replay_cte(VERSION_COMMAND_LOG)}
SELECT seq, item_type, id, outcome, version, old_state, new_state, new_live AS live_version FROM version_steps
"""

NOTIFY_VERSIONED_HANDLERS = f"""
WITH RECURSIVE {build_version_replay_cte(VERSION_COMMAND_LOG)}
SELECT seq, item_type, id, version, new_state, decided.spam_score, decided.moderation_score, author_id, title
FROM version_steps JOIN history USING (item_type, id, version) WHERE old_state <> new_state AND has_handler
"""
