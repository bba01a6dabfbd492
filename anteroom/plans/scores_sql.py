"""DuckDB SQL reference implementations of the exact queries in ``scores``."""

from anteroom.plans.shared_sql import FLAT_CTE, HISTORY_CTE, VERDICTS_CTE, state

THRESHOLD_CHANGE_IMPACT = f"""
WITH {FLAT_CTE}, {HISTORY_CTE},
tried AS (
    SELECT *, unnest([0.5, 1.0, 2.0]) AS s_factor
    FROM (SELECT *, unnest([0.5, 1.0, 2.0]) AS m_factor
          FROM (SELECT 'submissions' AS source, 1 AS version, * FROM flat
                UNION ALL BY NAME SELECT 'revisions' AS source, * FROM history))),
shown AS (
    SELECT source, item_type, id, m_factor, s_factor, max(version) FILTER (state = 'approved') AS present,
           max(version) FILTER (moderation_score >= m * m_factor AND (spam_score IS NULL OR spam_score < s * s_factor))
               AS candidate
    FROM tried GROUP BY ALL)
SELECT source, item_type, m_factor, s_factor, count(candidate) AS visible,
       count(candidate) FILTER (present IS NULL) AS appearing,
       count(present) FILTER (candidate IS NULL) AS disappearing,
       count(*) FILTER (present <> candidate) AS switching
FROM shown GROUP BY ALL
"""

SPAM_THRESHOLD_ACCURACY = f"""
WITH {VERDICTS_CTE}
SELECT *, caught / nullif(caught + false_alarms, 0) AS spam_precision,
       caught / nullif(caught + missed, 0) AS spam_recall
FROM (SELECT item_type, date_trunc('month', created)::DATE AS created_month,
             count(*) FILTER (is_spam AND state = 'spam') AS caught,
             count(*) FILTER (is_spam AND state <> 'spam') AS missed,
             count(*) FILTER (NOT is_spam AND state = 'spam') AS false_alarms,
             count(*) FILTER (NOT is_spam AND state <> 'spam') AS passed
      FROM judged GROUP BY ALL)
"""

MIGRATE_THRESHOLDS = f"""
WITH {FLAT_CTE}, {HISTORY_CTE},
moved AS (
    SELECT * REPLACE (if(spam_score = s, 2 * s, spam_score) AS spam_score, 2 * s AS s,
                      if(moderation_score = m, 2 * m, moderation_score) AS moderation_score, 2 * m AS m)
    FROM (SELECT 'submissions' AS source, * FROM flat UNION ALL BY NAME SELECT 'revisions' AS source, * FROM history))
SELECT source, item_type, id, version, spam_score, moderation_score, state AS old_state, new_state,
       state = 'approved' AND version IS NOT DISTINCT FROM max(version) OVER (PARTITION BY source, item_type, id, state)
           AS was_live,
       new_state = 'approved'
           AND version IS NOT DISTINCT FROM max(version) OVER (PARTITION BY source, item_type, id, new_state) AS is_live
FROM (SELECT *, {state()} AS new_state FROM moved)
"""

MODERATOR_AGREEMENT = """
WITH verdicts AS (
    SELECT item_type, id, arg_max(command, seq) = 'isspam' AS is_spam
    FROM commands SEMI JOIN submissions USING (item_type, id)
    WHERE command IN ('isspam', 'isham', 'approve') AND moderator_id IS NOT NULL GROUP BY item_type, id, moderator_id),
judged AS (
    SELECT item_type, count(*) FILTER (is_spam) AS a, count(*) FILTER (NOT is_spam) AS b
    FROM verdicts GROUP BY item_type, id HAVING count(*) > 1)
SELECT item_type, count(*) AS records, count(*) FILTER (a * b > 0) AS disputed,
       coalesce(sum(a), 0)::BIGINT AS spam_verdicts, coalesce(sum(b), 0)::BIGINT AS ham_verdicts,
       round(1 - (sum(a + b) - 1) * sum(a * b / (a + b - 1)) / nullif(sum(a) * sum(b), 0), 9) AS alpha
FROM judged GROUP BY ROLLUP (item_type)
"""
