"""DuckDB common table expressions (CTEs) shared by several SQL queries.

They apply the rules row by row and step by step, without the optimizations that Spark needs at scale.
"""

COMMAND_NAMES = "('approve', 'unapprove', 'isspam', 'isham', 'delete')"
VERSIONED_TYPES = "(SELECT item_type FROM content_types WHERE kind = 'versioned')"

# Effective spam (s) and moderation (m) thresholds for a row joined to content_types.
THRESHOLDS = """if(spam_threshold <> 0 AND NOT isnan(spam_threshold), spam_threshold, 10) AS s,
    if(moderation_threshold <> 0 AND NOT isnan(moderation_threshold), moderation_threshold, 1) AS m"""

_NAN_AS_NULL = """REPLACE (if(isnan(spam_score), NULL, spam_score) AS spam_score,
    if(isnan(moderation_score), NULL, moderation_score) AS moderation_score)"""


def state(
    spam_score: str = "spam_score", moderation_score: str = "moderation_score"
) -> str:
    return f"CASE WHEN {spam_score} >= s THEN 'spam' WHEN {moderation_score} >= m THEN 'approved' ELSE 'unapproved' END"


def scored(table: str) -> str:
    """Build a subquery that replaces NaN scores with null and adds content type settings and moderation state."""
    return f"""(
    SELECT *, {state()} AS state
    FROM (SELECT r.* {_NAN_AS_NULL}, kind, menu_order, has_handler, {THRESHOLDS}
          FROM {table} r LEFT JOIN content_types t ON r.item_type = t.item_type))"""


def build_heads_sql(history_table: str) -> str:
    """Build a subquery for the latest (Stage) and latest approved (Live) versions in a scored history."""
    latest_version_filter = (
        "QUALIFY version = max(version) OVER (PARTITION BY item_type, id)"
    )
    return f"""(
    SELECT 'stage' AS store, * FROM {history_table} {latest_version_filter}
    UNION ALL
    SELECT 'live' AS store, * FROM {history_table} WHERE state = 'approved' {latest_version_filter})"""


FLAT_CTE = f"flat AS {scored('submissions')}"
HISTORY_CTE = f"history AS {scored('revisions')}"
HEADS_CTE = f"{HISTORY_CTE}, heads AS {build_heads_sql('history')}"

ENTRIES_CTE = f"""{FLAT_CTE}, {HEADS_CTE},
entries AS (
    SELECT state AS queue, * FROM flat WHERE kind = 'flat'
    UNION ALL BY NAME
    SELECT state AS queue, * FROM heads WHERE kind = 'versioned' AND (store = 'live' OR state <> 'approved'))"""

VERDICTS_CTE = f"""{FLAT_CTE},
judged AS (
    SELECT * FROM flat JOIN (
        SELECT item_type, id, arg_max(command, seq) = 'isspam' AS is_spam
        FROM commands WHERE command IN ('isspam', 'isham', 'approve') GROUP BY ALL) USING (item_type, id))"""

REQUESTS_CTE = f"""requests AS (
    SELECT request_id, ts, moderator_id,
           CASE WHEN NOT coalesce(regexp_full_match(head, '[^/]+/[^/]+/[^/]+/[^/]+'), false) THEN 'bad_shape'
                WHEN NOT regexp_full_match(part[2], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN part[4] NOT IN {COMMAND_NAMES} THEN 'invalid_command'
                ELSE 'ok' END AS status,
           CASE WHEN status NOT LIKE 'bad%' THEN part[1] END AS item_type,
           CASE WHEN status NOT LIKE 'bad%' THEN try_cast(part[2] AS BIGINT) END AS id,
           CASE WHEN status NOT LIKE 'bad%' THEN part[3] END AS expected_state,
           CASE WHEN status NOT LIKE 'bad%' THEN part[4] END AS command
    FROM (SELECT DISTINCT *, regexp_extract(path, '^[^?&]*') AS head, string_split(head, '/') AS part
          FROM request_log))"""

# Submissions after upserting all valid writes.
WRITES_CTE = """valid_writes AS (
    SELECT write_id, ts, doc ->> 'item_type' AS item_type, try_cast(doc ->> 'id' AS BIGINT) AS id, doc
    FROM (SELECT DISTINCT write_id, ts, CASE WHEN json_valid(line) THEN line END AS doc FROM submission_writes)
    WHERE json_type(doc, '$.item_type') = 'VARCHAR'
      AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
      AND coalesce(json_type(doc, '$.title'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, '$.body'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, '$.spam_score'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(doc, '$.moderation_score'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')),
last_writes AS (
    SELECT item_type, id, count(*) AS writes, arg_min(ts, write_id) AS first_ts,
           arg_max(doc, write_id) FILTER (json_exists(doc, '$.title')) AS for_title,
           arg_max(doc, write_id) FILTER (json_exists(doc, '$.body')) AS for_body,
           arg_max(doc, write_id) FILTER (json_exists(doc, '$.spam_score')) AS for_spam,
           arg_max(doc, write_id) FILTER (json_exists(doc, '$.moderation_score')) AS for_moderation
    FROM valid_writes GROUP BY ALL),
written AS (
    SELECT item_type, id, stored IS NULL AS is_new, if(is_new, first_ts, created) AS created,
           if(for_title IS NULL, title, for_title ->> 'title') AS title,
           if(for_body IS NULL, body, for_body ->> 'body') AS body,
           if(for_spam IS NULL, if(is_new, 0, spam_score), (for_spam ->> 'spam_score')::DOUBLE) AS spam_score,
           if(for_moderation IS NULL, if(is_new, 0, moderation_score),
              (for_moderation ->> 'moderation_score')::DOUBLE) AS moderation_score,
           coalesce(writes, 0) AS writes
    FROM (SELECT *, true AS stored FROM submissions) FULL JOIN last_writes USING (item_type, id))"""

FLAT_COMMANDS = (
    f"(SELECT DISTINCT * FROM commands WHERE item_type NOT IN {VERSIONED_TYPES})"
)


def build_flat_replay_cte(
    commands: str = FLAT_COMMANDS, records: str = "flat", key: str = "item_type, id"
) -> str:
    """Build CTEs that replay deduplicated commands on submissions.

    ``steps`` holds each command's outcome, and ``survivors`` the final state of each non-deleted record.
    """
    return f"""{FLAT_CTE},
flat_log AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq) AS n FROM {commands}),
flat_walk AS (
    SELECT {key}, 0::BIGINT AS n, s, m, NULL::VARCHAR AS found_state, false AS applied,
           spam_score, moderation_score, state
    FROM {records}
    UNION ALL
    SELECT {key}, n, s, m, state,
           state IS NOT NULL AND command IN {COMMAND_NAMES}
               AND if(expected_state = 'approved_if_latest', 'approved', expected_state) IN ('any', state) AS hit,
           CASE WHEN NOT hit OR command = 'unapprove' THEN spam_score
                WHEN command = 'isspam' THEN s ELSE 0 END AS next_spam,
           CASE WHEN NOT hit OR command = 'isham' THEN moderation_score
                WHEN command = 'approve' THEN m ELSE 0 END AS next_moderation,
           CASE WHEN state IS NOT NULL AND NOT (hit AND command = 'delete')
                THEN {state('next_spam', 'next_moderation')} END
    FROM (SELECT * REPLACE (n + 1 AS n) FROM flat_walk) JOIN flat_log USING ({key}, n)),
steps AS (
    SELECT c.*, found_state, state AS new_state, spam_score, moderation_score,
           CASE WHEN command NOT IN {COMMAND_NAMES} THEN 'invalid_command'
                WHEN found_state IS NULL THEN 'not_found'
                WHEN NOT applied THEN 'state_mismatch' ELSE 'applied' END AS outcome
    FROM flat_log c LEFT JOIN flat_walk USING ({key}, n)),
survivors AS (
    SELECT {key}, spam_score, moderation_score, state, count(nullif(applied, false)) OVER record AS applied
    FROM flat_walk
    WINDOW record AS (PARTITION BY {key})
    QUALIFY n = max(n) OVER record AND state IS NOT NULL)"""


EDIT_LOG = "SELECT DISTINCT * FROM revision_edits"
VERSION_COMMAND_LOG = (
    f"SELECT DISTINCT * FROM commands WHERE item_type IN {VERSIONED_TYPES}"
)


def build_version_replay_cte(log_sql: str, order_by: str = "seq") -> str:
    """Build CTEs that replay a log of edits, commands or both on the version history.

    ``version_steps`` holds each step's outcome, and ``replayed`` the resulting history.
    """

    def is_approved(version: str) -> str:
        return f"{state(f'{version}.spam_score', f'{version}.moderation_score')} = 'approved'"

    def build_update_expr(column: str) -> str:
        return f"if(list_contains(set_fields, '{column}'), {column}, target.{column})"

    return f"""{HISTORY_CTE},
version_log AS (
    SELECT e.* {_NAN_AS_NULL}, {THRESHOLDS}, row_number() OVER (PARTITION BY e.item_type, id ORDER BY {order_by}) AS n
    FROM ({log_sql} UNION ALL BY NAME (FROM revision_edits LIMIT 0) UNION ALL BY NAME (FROM commands LIMIT 0)) e
    LEFT JOIN content_types t ON e.item_type = t.item_type),
version_walk AS (
    SELECT item_type, id, 0::BIGINT AS n, NULL::BIGINT AS hit, NULL::VARCHAR AS old_state, NULL::VARCHAR AS new_state,
           coalesce(list(struct_pack(version, title, body, spam_score, moderation_score, last_edited) ORDER BY version)
                    FILTER (version IS NOT NULL), []) AS versions
    FROM (FROM history UNION ALL BY NAME SELECT item_type, id FROM version_log) GROUP BY item_type, id
    UNION ALL
    SELECT item_type, id, n, target.version,
           CASE WHEN target IS NOT NULL THEN {state('target.spam_score', 'target.moderation_score')} END,
           CASE WHEN target IS NOT NULL AND command <> 'delete'
                THEN {state('result.spam_score', 'result.moderation_score')} END,
           CASE WHEN action = 'delete_all' THEN []
                WHEN target IS NULL THEN versions
                WHEN action = 'new_version' THEN list_append(versions, result)
                WHEN action = 'delete_version' OR command = 'delete'
                    THEN list_filter(versions, lambda v: v.version <> target.version)
                ELSE list_transform(versions, lambda v: if(v.version = target.version, result, v)) END
    FROM (
        SELECT *, struct_pack(
                   version := target.version + if(action = 'new_version', 1, 0),
                   title := {build_update_expr('title')},
                   body := {build_update_expr('body')},
                   spam_score := CASE WHEN command IN ('approve', 'isham') THEN 0 WHEN command = 'isspam' THEN s
                                      ELSE {build_update_expr('spam_score')} END,
                   moderation_score := CASE WHEN command IN ('unapprove', 'isspam') THEN 0
                                            WHEN command = 'approve' THEN m ELSE {build_update_expr('moderation_score')} END,
                   last_edited := if(action IS NULL, target.last_edited, ts)) AS result
        FROM (
            SELECT e.*, versions,
                   CASE WHEN action = 'new_version' THEN coalesce(versions[-1], struct_pack(
                            version := 0, title := NULL, body := NULL, spam_score := 0, moderation_score := 0,
                            last_edited := NULL))
                        WHEN action IN ('update', 'delete_version')
                            THEN list_filter(versions, lambda v: v.version = e.version)[1]
                        WHEN command IS NULL OR command NOT IN {COMMAND_NAMES} THEN NULL
                        WHEN expected_state = 'approved' THEN list_filter(versions, lambda v: {is_approved('v')})[-1]
                        WHEN if(expected_state = 'approved_if_latest', 'approved', expected_state)
                            IN ('any', {state('versions[-1].spam_score', 'versions[-1].moderation_score')})
                            THEN versions[-1] END AS target
            FROM version_walk w
            JOIN version_log e ON e.item_type = w.item_type AND e.id = w.id AND e.n = w.n + 1))),
version_steps AS (
    SELECT seq, item_type, id,
           CASE WHEN command NOT IN {COMMAND_NAMES} THEN 'invalid_command'
                WHEN len(earlier) = 0 THEN 'not_found'
                WHEN hit IS NULL THEN 'state_mismatch' ELSE 'applied' END AS outcome,
           hit AS version, old_state, new_state, list_filter(versions, lambda v: v.version = hit)[1] AS decided,
           list_filter(earlier, lambda v: {is_approved('v')})[-1].version AS old_live,
           list_filter(versions, lambda v: {is_approved('v')})[-1].version AS new_live
    FROM version_log
    JOIN version_walk USING (item_type, id, n)
    JOIN (SELECT item_type, id, n + 1 AS n, versions AS earlier FROM version_walk) USING (item_type, id, n)),
last_versions AS (
    SELECT item_type, id, unnest(versions, recursive := true)
    FROM version_walk
    SEMI JOIN (SELECT item_type, id, max(n) AS n FROM version_walk GROUP BY ALL) USING (item_type, id, n)),
replayed AS (
    SELECT *, version = max(version) OVER record AS is_stage,
           version IS NOT DISTINCT FROM max(if(state = 'approved', version, NULL)) OVER record AS is_live
    FROM {scored('last_versions')}
    WINDOW record AS (PARTITION BY item_type, id))"""
