"""DuckDB SQL reference implementations of the queries in ``records``."""

from anteroom.plans.shared_sql import (
    ENTRIES_CTE,
    FLAT_CTE,
    HEADS_CTE,
    WRITES_CTE,
    scored,
)

ENABLE_MODERATION = f"""
WITH enabled AS (
    SELECT 'submissions' AS source, item_type, id, spam_score, moderation_score, length(body) AS content_length
    FROM submissions
    UNION ALL SELECT 'documents', 'document', doc_id, 0, 0, length(text) FROM documents
    UNION ALL SELECT 'pages', 'page', page_id, 0, 0, length(html) FROM pages)
SELECT source, item_type, id, spam_score, moderation_score, state, content_length FROM {scored('enabled')}
"""

INGEST_SUBMISSION_WRITES = f"""
WITH {WRITES_CTE}
SELECT item_type, id, created, title, body, spam_score, moderation_score, writes FROM {scored('written')}
"""

PUBLISH_APPROVED_CONTENT = f"""
WITH {ENTRIES_CTE}
SELECT item_type, id, version, created, author_id, title, body FROM entries WHERE queue = 'approved'
"""

SCAN_MANAGED_TYPES = f"""
WITH {FLAT_CTE}, {HEADS_CTE}
SELECT item_type, id, kind, version, created, author_id, title, tags, spam_score, moderation_score
FROM (FROM flat WHERE kind = 'flat' UNION ALL BY NAME FROM heads WHERE kind = 'versioned' AND store = 'stage')
"""

CLASSIFY_SUBMISSIONS = f"""
WITH {FLAT_CTE}
SELECT item_type, id, m AS moderation_threshold, s AS spam_threshold, state,
       state = 'approved' AS is_approved, state = 'unapproved' AS is_unapproved, state = 'spam' AS is_spam
FROM flat
"""

READ_FLAT_VIEWS = f"""
WITH {FLAT_CTE}
SELECT view_name, item_type, id, created, spam_score, moderation_score
FROM (SELECT state AS view_name, * FROM flat
      UNION ALL SELECT 'approved_if_latest', * FROM flat WHERE state = 'approved'
      UNION ALL SELECT 'any', * FROM flat)
"""

LOOKUP_IN_STATE = f"""
WITH {FLAT_CTE}, {HEADS_CTE},
newest AS (
    FROM flat WHERE kind IS DISTINCT FROM 'versioned'
    UNION ALL BY NAME FROM heads WHERE kind = 'versioned' AND store = 'stage'),
shown AS (
    SELECT 'any' AS expected_state, * FROM newest
    UNION ALL BY NAME SELECT if(state = 'approved', 'approved_if_latest', state) AS expected_state, * FROM newest
    UNION ALL BY NAME SELECT state AS expected_state, * FROM newest WHERE state = 'approved' AND version IS NULL
    UNION ALL BY NAME SELECT state AS expected_state, * FROM heads WHERE kind = 'versioned' AND store = 'live')
SELECT item_type, id, expected_state, version, author_id, title
FROM shown SEMI JOIN commands USING (item_type, id, expected_state)
"""
